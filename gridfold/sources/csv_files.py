"""Readers for incoming CSV files: staged observations and bulk loads.

Spark's CSV source applies one column order to all files, and exposes neither a record's line number nor its
field count. These files have one record per line, so they are parsed with column expressions instead.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    concat,
    explode,
    expr,
    isnotnull,
    left,
    length,
    lit,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from gridfold.catalog import ZONE_TYPES
from gridfold.functions.dates import parse_iso_date
from gridfold.functions.names import file_name
from gridfold.functions.values import with_optimizer_barrier, parse_decimal
from gridfold.operators.observations import STAGED_COLUMNS, filter_loadable_rows
from gridfold.operators.screening import has_long_label
from gridfold.runtime import get_shuffle_partitions, materialize
from gridfold.schemas import HISTORICAL, TableFamily
from gridfold.sources.inbox import (
    may_have_loose_files,
    select_batch_files,
    decode_content,
    with_content,
)
from gridfold.sources.loose_files import read_line_range

# Matches a field and its trailing comma. The field is either quoted, with inner quotes doubled, or unquoted.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_NA_VALUE = "NA"

LINES_PER_BLOCK = 5000
RANGE_BYTES = 8 * 1024 * 1024


class StagedScan(NamedTuple):
    """The typed rows of staged observation files, and the validation errors found in them."""

    rows: DataFrame
    files_lacking_columns: DataFrame
    bad_values: DataFrame


def split_csv_fields(line: Column) -> Column:
    """Split a record into an array of unquoted, untrimmed fields."""

    def unquote(field: Column) -> Column:
        inner = substr(field, lit(2), length(field) - 2)
        return when(field.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(
            field
        )

    quote_aware_fields = transform(
        regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN)), unquote
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def parse_csv_records(files_df: DataFrame) -> DataFrame:
    """Return one row per non-empty ``line`` after each file's header, with its ``line_number`` and ``fields``.

    Lines are repartitioned in blocks before parsing, so a large file isn't processed by a single task.
    """
    return (
        _read_in_splits(files_df)
        .withColumn("lines", split(decode_content(), r"\r?\n"))
        .withColumn(
            "first_line", explode(expr(f"sequence(1, size(lines), {LINES_PER_BLOCK})"))
        )
        .withColumn("lines", F.slice("lines", col("first_line"), LINES_PER_BLOCK))
        .drop("content")
        .repartition("path", "lines_before", "first_line")
        .select("*", posexplode("lines").alias("offset", "line"))
        .withColumn("line_number", expr("lines_before + first_line + offset"))
        .filter("line_number > 1 AND line != ''")
        .withColumn("fields", with_optimizer_barrier(split_csv_fields(col("line"))))
        .drop("lines", "lines_before", "first_line", "offset")
    )


def _read_in_splits(files_df: DataFrame) -> DataFrame:
    """Populate ``content`` and the line offset ``lines_before``, reading loose files as one row per line-aligned split.

    Splits are read in separate tasks. All but the last split of a file are read a second time to count their lines.
    """
    if not may_have_loose_files(files_df):
        return files_df.withColumn("lines_before", lit(0).cast("bigint"))
    num_partitions = get_shuffle_partitions(files_df.sparkSession)
    start = col("start")
    content = read_line_range(start, start + RANGE_BYTES)
    splits_df = (
        files_df.filter("root IS NOT NULL")
        .drop("content")
        .withColumn("start", explode(expr(f"sequence(0L, bytes, {RANGE_BYTES}L)")))
        .repartition(num_partitions, "path", "start")
    )
    has_next_split = start + RANGE_BYTES <= col("bytes")
    line_counts_df = splits_df.filter(has_next_split).withColumn(
        "count", regexp_count(content.cast("string"), lit("\n")) - 1
    )
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_offsets_df = materialize(
        line_counts_df.unionByName(
            splits_df.filter(~has_next_split), allowMissingColumns=True
        )
        .withColumn(
            "lines_before", coalesce(F.sum("count").over(preceding_window), lit(0))
        )
        .drop("count")
    )
    loose_df = (
        line_offsets_df.repartition(num_partitions, "path", "start")
        .withColumn("content", content)
        .drop("start", "root")
    )
    return loose_df.unionByName(
        _read_in_splits(files_df.filter("root IS NULL").drop("root"))
    )


def scan_staged_files(inbox_df: DataFrame) -> StagedScan:
    """Read the loadable ``staged/<batch>/<prefix>_<product>.csv`` files, resolving columns by header name."""
    header = split_csv_fields(
        regexp_replace(substring_index(decode_content(), "\n", 1), r"\r\z", "")
    )
    loadable_df = filter_loadable_rows(
        select_batch_files(inbox_df, "staged", "csv").withColumn(
            "file_name", file_name("path")
        )
    )
    files_df = (
        with_content(loadable_df, first_line_only=True)
        .withColumn("header", header)
        .withColumn("lacking", array_except(lit(list(STAGED_COLUMNS)), "header"))
    )
    raw_cols = {
        name: expr(
            f"nullif(nullif(get(fields, int(array_position(header, '{name}')) - 1), ''), '{_NA_VALUE}')"
        )
        for name in STAGED_COLUMNS
    }
    records_df = parse_csv_records(files_df.filter("size(lacking) = 0")).withColumns(
        raw_cols
    )
    parsed_value = parse_decimal(col("value"))
    return StagedScan(
        rows=records_df.withColumn("value", parsed_value).select(
            "path", "zone_type", "product", *STAGED_COLUMNS
        ),
        files_lacking_columns=files_df.filter("size(lacking) > 0").select(
            "path", "lacking"
        ),
        bad_values=records_df.filter(isnotnull("value") & parsed_value.isNull()).select(
            "path", "line_number", "value"
        ),
    )


def scan_load_files(inbox_df: DataFrame, family: TableFamily) -> DataFrame:
    """Read a family's bulk-load files by column position into one typed row per line.

    ``fault`` holds the line's first validation error, or null if it is valid.
    """
    stem = col("stem")
    files_df = (
        select_batch_files(inbox_df, "load", "csv")
        .filter(stem.endswith(HISTORICAL.csv_suffix) == (family is HISTORICAL))
        .withColumn("zone_type", left(stem, length(stem) - len(family.csv_suffix)))
    )
    raw_cols = {
        name: expr(f"nullif(get(fields, {i}), '')")
        for i, name in enumerate(family.csv_columns)
    }
    raw_cols["value"] = nullif(raw_cols["value"], lit(_NA_VALUE))
    parsed_date = parse_iso_date(col("date"))
    parsed_value = parse_decimal(col("value"))
    error_code = (
        when(~col("zone_type").isin(*ZONE_TYPES), "unknown_zone_type")
        .when(size("fields") != len(family.csv_columns), "field_count")
        .when(has_long_label(family), "long_label")
        .when(isnotnull("date") & parsed_date.isNull(), "bad_date")
        .when(isnotnull("value") & parsed_value.isNull(), "bad_value")
    )
    return (
        parse_csv_records(files_df)
        .withColumns(raw_cols)
        .withColumns({"fault": error_code, "date": parsed_date, "value": parsed_value})
        .select("path", "line_number", "line", "fault", *family.columns)
    )
