"""Readers for incoming GeoJSON feature collections: zone boundaries and exported zonal means."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    schema_of_variant,
    split,
    substring_index,
    transform,
    try_element_at,
    when,
)

from gridfold.catalog import PRODUCTS, ZONE_TYPES
from gridfold.functions.names import zone_type_from_prefix, zone_slug
from gridfold.functions.values import with_optimizer_barrier, lookup
from gridfold.schemas import GEOMETRY_TYPE
from gridfold.sources.inbox import select_batch_files, decode_content, with_content

FEATURES_PER_BLOCK = 100

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parser stops after the first JSON value and returns partial results for malformed input. The envelope
# only parses without error and reaches its end marker if the document is complete and has no trailing content.
_ENVELOPE_SCHEMA = (
    "document struct<features: array<string>>, end_mark boolean, error string"
)

_ZONE_FEATURE_SCHEMA = "properties struct<id: string, name: string>, geometry struct<type: string, coordinates: string>"
_EXPORT_LABELS_SCHEMA = "properties struct<date: string, id: string, name: string>"
_EXPORT_BANDS_SCHEMA = "properties map<string, variant>"


class FeatureScan(NamedTuple):
    """The rows read from feature collections, and the ``path`` of each file that isn't valid JSON."""

    rows: DataFrame
    unreadable_files: DataFrame


def scan_features(files_df: DataFrame) -> FeatureScan:
    """Return one row per ``feature`` as raw JSON, with its 1-based ``position`` and its file's columns.

    Features are repartitioned in blocks, so downstream work on a large file isn't done by a single task.
    """
    envelope_json = concat(
        lit('{"document": '), decode_content(), lit(', "end_mark": true}')
    )
    parsed = from_json(
        envelope_json,
        _ENVELOPE_SCHEMA,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )
    files_df = with_content(files_df).withColumn(
        "parsed", with_optimizer_barrier(parsed)
    )
    is_valid_json = expr("parsed.end_mark IS TRUE AND parsed.error IS NULL")
    features_df = (
        files_df.filter(is_valid_json)
        .select(
            "*", posexplode("parsed.document.features").alias("position", "feature")
        )
        .withColumn("position", expr("position + 1"))
        .drop("content", "parsed")
        .repartition("path", expr(f"position div {FEATURES_PER_BLOCK}"))
    )
    return FeatureScan(features_df, files_df.filter(~is_valid_json).select("path"))


def scan_zone_files(inbox_df: DataFrame) -> FeatureScan:
    """Read ``zones/<batch>/<zone_type>.geojson``. A tribal zone's ``id`` is derived from its name, not ``source_id``."""
    files_df = select_batch_files(inbox_df, "zones", "geojson").filter(
        col("stem").isin(*ZONE_TYPES)
    )
    features_df, unreadable_df = scan_features(files_df)
    source_id = col("feature.properties.id")
    name = col("feature.properties.name")
    zones_df = features_df.withColumn(
        "feature", from_json("feature", _ZONE_FEATURE_SCHEMA)
    ).select(
        "path",
        "position",
        col("stem").alias("zone_type"),
        when(expr("stem = 'tribes'"), zone_slug(name)).otherwise(source_id).alias("id"),
        name.alias("name"),
        _parse_geometry(
            col("feature.geometry.type"), col("feature.geometry.coordinates")
        ).alias("geometry"),
        source_id.alias("source_id"),
    )
    return FeatureScan(zones_df, unreadable_df)


def scan_export_files(inbox_df: DataFrame) -> FeatureScan:
    """Read ``exports/<batch>/<prefix>_<product>.geojson`` into one observation per feature and product band."""
    bands = lookup(
        col("product"),
        {product.name: lit(list(product.exported_bands)) for product in PRODUCTS},
    )
    files_df = (
        select_batch_files(inbox_df, "exports", "geojson")
        .withColumn("zone_type", zone_type_from_prefix(substring_index("stem", "_", 1)))
        .withColumn("product", get(split("stem", "_", 2), 1))
        .withColumn("bands", bands)
        .filter("zone_type IS NOT NULL AND bands IS NOT NULL")
    )
    features_df, unreadable_df = scan_features(files_df)
    observations_df = (
        features_df.withColumn(
            "labels", from_json("feature", _EXPORT_LABELS_SCHEMA)["properties"]
        )
        .withColumn("numbers", from_json("feature", _EXPORT_BANDS_SCHEMA)["properties"])
        .withColumn("variable", explode("bands"))
        .withColumn("value", _number(try_element_at("numbers", "variable")))
        .select(
            "path", "position", "zone_type", "product", "labels.*", "variable", "value"
        )
    )
    return FeatureScan(observations_df, unreadable_df)


def _parse_geometry(geometry_type: Column, coordinates: Column) -> Column:
    """Parse a Polygon or MultiPolygon into an array of 2D polygons. Returns null for other geometry types."""
    polygons_json = lookup(
        geometry_type,
        {
            "MultiPolygon": coordinates,
            "Polygon": concat(lit("["), coordinates, lit("]")),
        },
    )

    def drop_elevation(ring: Column) -> Column:
        return transform(ring, lambda point: F.slice(point, 1, 2))

    return transform(
        from_json(polygons_json, GEOMETRY_TYPE),
        lambda polygon: transform(polygon, drop_elevation),
    )


def _number(json_value: Column) -> Column:
    """Cast a JSON number to double. Returns null for anything else, including numeric strings."""
    is_number = schema_of_variant(json_value).rlike(r"\A(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, json_value.try_cast("double"))
