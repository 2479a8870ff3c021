"""Helpers for parsing file names and building zone ids and output names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    format_string,
    get,
    lower,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from gridfold.catalog import FILE_PREFIXES, ZONE_TYPES
from gridfold.functions.values import lookup

NON_ALPHANUMERIC = "[^A-Za-z0-9]+"

# Fields encoded in a climate model file name.
RUN_FIELDS = ("model", "scenario", "member", "variable")


def file_name(path: Column | str) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def file_stem(path: Column | str) -> Column:
    """Return the file name without its last extension."""
    return regexp_replace(file_name(path), r"\.[^.]*\z", "")


def parse_filename_fields(
    path: Column | str, field_names: tuple[str, ...], separator: str
) -> Column:
    """Split a file stem on a regex into a struct. Return null unless there is exactly one non-empty field per name."""
    fields = split(file_stem(path), separator)
    is_valid = (size(fields) == len(field_names)) & ~array_contains(fields, "")
    return when(
        is_valid,
        struct(*(get(fields, i).alias(name) for i, name in enumerate(field_names))),
    )


def parse_model_run(path: Column | str) -> Column:
    """Parse the model, scenario, member and variable from a climate model file name; null if it is malformed."""
    return parse_filename_fields(path, RUN_FIELDS, "_")


def is_model_output(path: Column) -> Column:
    """Return false for the sidecar files and derived rasters stored alongside the climate model files."""
    return ~path.contains("/derived") & ~path.endswith(".json")


def zone_type_from_prefix(prefix: Column) -> Column:
    """Map a staged file prefix to its zone type, or null if it is unknown."""
    zone_type_by_prefix = {
        file_prefix: zone_type for zone_type, file_prefix in FILE_PREFIXES.items()
    }
    return lookup(prefix, zone_type_by_prefix, when(prefix.isin(*ZONE_TYPES), prefix))


def staged_file_name(zone_type: Column, product: Column) -> Column:
    """Build the name of the staged observations file for a zone type and product."""
    return format_string(
        "%s_%s.csv", lookup(zone_type, FILE_PREFIXES, zone_type), product
    )


def zone_slug(name: Column | str, all_apostrophes: bool = False) -> Column:
    """Slugify a zone name: lower-case it, replace spaces with hyphens, and remove the first or all apostrophes."""
    slug = translate(lower(name), " ", "-")
    return (
        translate(slug, "'", "")
        if all_apostrophes
        else regexp_replace(slug, r"\A([^']*)'", "$1")
    )


def extract_zone_id(source_id: Column | str) -> Column:
    """Return the second underscore-separated field of a source id, or null if it has no underscore."""
    return get(split(source_id, "_"), 1)
