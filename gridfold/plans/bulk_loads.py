"""CSV bulk load and export jobs for the series tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by

from gridfold.catalog import ZONE_TYPES
from gridfold.functions.values import lookup
from gridfold.runtime import (
    materialize,
    materialize_for_join,
    run_concurrently,
    union_all,
)
from gridfold.schemas import FAMILIES, FUTURE, HISTORICAL, TableFamily
from gridfold.sinks.outputs import Outputs
from gridfold.sinks.series_tables import SeriesTables
from gridfold.sources.csv_files import scan_load_files
from gridfold.sources.inbox import read_inbox
from gridfold.sources.tables import read_table, read_tables


def future_bulk_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exported: bool = False,
) -> DataFrame:
    """Load ``load/<batch>/<zone_type>.csv`` into the future tables and return the inserted rows.

    A single malformed line or key conflict rejects the whole file. With ``exported``, load the datasets that an
    earlier job exported to ``data_dir`` instead, without importing any stored rows.
    """
    return _bulk_load_family(spark, data_dir, Outputs(spark, out_dir), FUTURE, exported)


def historical_bulk_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    exported: bool = False,
) -> DataFrame:
    """Load ``load/<batch>/<zone_type>_historical.csv`` into the historical tables and return the inserted rows.

    A single malformed line or key conflict rejects the whole file. With ``exported``, load the datasets that an
    earlier job exported to ``data_dir`` instead, without importing any stored rows.
    """
    return _bulk_load_family(
        spark, data_dir, Outputs(spark, out_dir), HISTORICAL, exported
    )


def load_file_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each line of the bulk-load files against the tables' types and limits, and quarantine invalid lines."""
    inbox = read_inbox(spark, data_dir)
    line_dfs = [
        scan_load_files(inbox, family).selectExpr(
            "path", "line_number", "fault AS reason", "line"
        )
        for family in FAMILIES
    ]
    return Outputs(spark, out_dir).save(
        "quarantine", union_all(line_dfs).filter("reason IS NOT NULL")
    )


def table_csv_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the eight tables as CSV in bulk-load column order, and return the rows read back from the files.

    The round trip is lossless, except that NaN and empty labels become null.
    """
    future, historical = read_tables(
        spark, data_dir, "stored_future", "stored_historical"
    )
    outputs = Outputs(spark, out_dir)
    is_known_zone_type = col("zone_type").isin(*ZONE_TYPES)
    future, historical = run_concurrently(
        spark,
        lambda: outputs.export(FUTURE, future.filter(is_known_zone_type)).read(),
        lambda: outputs.export(
            HISTORICAL, historical.filter(is_known_zone_type)
        ).read(),
    )
    return future.unionByName(historical, allowMissingColumns=True).select(
        "dataset", *FUTURE.labels, "date", "value"
    )


def read_exported_rows(
    exports: Outputs, family: TableFamily, *zone_types: str
) -> DataFrame:
    """Read the exported datasets of the given zone types (all by default), with the dataset name as ``path``."""
    zone_type_by_dataset = {
        zone_type + family.csv_suffix: zone_type
        for zone_type in zone_types or ZONE_TYPES
    }
    df = (
        exports.csv(family.name)
        .read(lambda name: name in zone_type_by_dataset)
        .withColumnRenamed("dataset", "path")
    )
    return materialize(
        df.withColumn("zone_type", lookup(col("path"), zone_type_by_dataset))
    )


def _bulk_load_family(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs,
    family: TableFamily,
    exported: bool,
) -> DataFrame:
    if exported:
        return _load_parsed_rows(
            outputs,
            outputs.series(family),
            read_exported_rows(Outputs(spark, data_dir), family),
        )
    inbox = read_inbox(spark, data_dir)
    stored = read_table(spark, data_dir, family.input_table)

    def parse_files() -> tuple[DataFrame, DataFrame]:
        lines = materialize(scan_load_files(inbox, family).drop("line"))
        first_errors = (
            lines.filter("fault IS NOT NULL")
            .groupBy("path")
            .agg(min_by("fault", "line_number").alias("reason"))
        )
        malformed = materialize_for_join(first_errors)
        return (
            lines.join(malformed, "path", "left_anti").select("path", *family.columns),
            malformed,
        )

    (parsed_df, malformed_files), tables = run_concurrently(
        spark, parse_files, lambda: outputs.series(family).adopt(stored)
    )
    return _load_parsed_rows(outputs, tables, parsed_df, malformed_files)


def _load_parsed_rows(
    outputs: Outputs,
    tables: SeriesTables,
    parsed_df: DataFrame,
    *malformed_files: DataFrame,
) -> DataFrame:
    batch_results, inserted_df = outputs.load_batches(tables, parsed_df, ["path"])
    conflicting_files = batch_results.filter("reason IS NOT NULL").select(
        "path", "reason"
    )
    outputs.report(
        f"{tables.family.name}_refused_files",
        union_all([conflicting_files, *malformed_files]),
    )
    return inserted_df.select(*tables.family.columns)
