"""Incoming files, as rows of ``path``, ``modified_at``, ``bytes`` and ``content``.

Files are stored individually under ``inbox/`` (loose), in the ``inbox_files`` table (packed), or both. Packing scales
better to millions of small files. A loose file has a ``root`` instead of its content, which is read on demand.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    when,
)

from gridfold.functions.names import (
    NON_ALPHANUMERIC,
    parse_filename_fields,
    is_model_output,
    parse_model_run,
)
from gridfold.runtime import materialize
from gridfold.sources.loose_files import read_line_range, list_files
from gridfold.sources.tables import read_table
from gridfold.storage import Folder

PACKED_FILES_TABLE = "inbox_files"


def read_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all incoming files. A path that is both loose and packed is deduplicated in favor of the packed copy."""
    loose_df = loose_files(spark, data_dir)
    if loose_df is not None and not has_packed_files(spark, data_dir):
        return loose_df
    packed_df = read_table(spark, data_dir, PACKED_FILES_TABLE).withColumn(
        "bytes", length("content").cast("bigint")
    )
    return (
        packed_df
        if loose_df is None
        else packed_df.unionByName(loose_df, allowMissingColumns=True)
    )


def has_packed_files(spark: SparkSession, data_dir: str) -> bool:
    """Return whether the packed files table exists."""
    return Folder(spark, data_dir).holds(f"{PACKED_FILES_TABLE}.parquet")


def loose_files(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Return the loose files that aren't also packed, or None if the inbox directory doesn't exist."""
    inbox_dir = Folder(spark, f"{data_dir}/inbox")
    if not inbox_dir.exists():
        return None
    files_df = list_files(spark, inbox_dir.uri()).withColumn(
        "content", lit(None).cast("binary")
    )
    if has_packed_files(spark, data_dir):
        files_df = files_df.join(
            read_table(spark, data_dir, PACKED_FILES_TABLE), "path", "left_anti"
        )
    return materialize(files_df)


def may_have_loose_files(files_df: DataFrame) -> bool:
    """Return whether the DataFrame may contain loose files."""
    return "root" in files_df.columns


def with_content(files_df: DataFrame, first_line_only: bool = False) -> DataFrame:
    """Populate ``content`` for loose files, reading either the whole file or just its first line."""
    if not may_have_loose_files(files_df):
        return files_df
    end = lit(0) if first_line_only else col("bytes")
    return files_df.withColumn(
        "content", coalesce("content", read_line_range(lit(0), end))
    )


def decode_content() -> Column:
    """Decode ``content`` as UTF-8, stripping the byte order mark and replacing invalid bytes."""
    body = expr("if(startswith(content, X'EFBBBF'), substring(content, 4), content)")
    return make_valid_utf8(body.cast("string"))


def select_batch_files(inbox_df: DataFrame, folder: str, extension: str) -> DataFrame:
    """Select the files matching ``<folder>/<batch>/<stem>.<extension>`` and add their ``stem``."""
    path = col("path")
    pattern = rf"\A{folder}/[^/]+/([^/]*)\.{extension}\z"
    matched_df = inbox_df.filter(path.startswith(f"{folder}/") & path.rlike(pattern))
    return matched_df.withColumn("stem", regexp_extract(path, pattern, 1))


def build_manifest(inbox_df: DataFrame) -> DataFrame:
    """List the source files of the weather, projection and satellite jobs, with the fields parsed from their names."""
    path, source = col("path"), col("source")
    source_from_path = (
        when(path.startswith("weather/") & path.endswith(".nc"), "weather")
        .when(path.startswith("projections/") & is_model_output(path), "projection")
        .when(
            path.startswith("staged/")
            & path.endswith(".csv")
            & ~path.endswith("preprocess.csv"),
            "satellite",
        )
    )
    filename_fields = {
        "run": when(source == "projection", parse_model_run(path)),
        "weather": when(
            source == "weather",
            parse_filename_fields(path, ("variable", "year"), NON_ALPHANUMERIC),
        ),
        "staged": when(
            source == "satellite",
            parse_filename_fields(path, ("prefix", "product"), NON_ALPHANUMERIC),
        ),
    }
    return (
        inbox_df.withColumn("source", source_from_path)
        .filter(source.isNotNull())
        .withColumns(filename_fields)
        .selectExpr(
            "path",
            "source",
            "run IS NOT NULL OR weather IS NOT NULL OR staged IS NOT NULL AS well_named",
            "run.model",
            "run.scenario",
            "run.member",
            "coalesce(run.variable, weather.variable) AS variable",
            "weather.year",
            "staged.prefix",
            "staged.product",
            "bytes",
        )
    )
