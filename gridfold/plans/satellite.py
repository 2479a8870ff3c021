"""Jobs that load staged satellite observations into the historical tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridfold.catalog import SATELLITE_CUTOFF, SATELLITE_VARIABLES
from gridfold.functions.names import file_stem
from gridfold.operators.observations import (
    STAGED_COLUMNS,
    normalize_observations,
    filter_loadable_rows,
    merge_sensor_rows,
    merged_product,
    aggregate_monthly,
    unroutable_files,
)
from gridfold.operators.screening import key_clashes, validate_rows
from gridfold.runtime import materialize, run_concurrently
from gridfold.schemas import HISTORICAL
from gridfold.sinks.outputs import Outputs
from gridfold.sources.csv_files import scan_staged_files
from gridfold.sources.inbox import read_inbox
from gridfold.sources.tables import read_table, read_tables


def satellite_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: date = SATELLITE_CUTOFF,
) -> DataFrame:
    """Rename, rescale and aggregate the observations by month, and load the historical tables.

    Rows from both vegetation sensors are pooled with equal weight. Returns all rows, including those rejected by the
    load, such as the duplicate-key rows produced when a zone is renamed mid-month.
    """
    observations = read_table(spark, data_dir, "observations")
    outputs = Outputs(spark, out_dir)
    monthly_df, _ = run_concurrently(
        spark,
        lambda: _load_months(outputs, filter_loadable_rows(observations), before),
        lambda: outputs.report("unroutable_files", unroutable_files(observations)),
    )
    return monthly_df


def satellite_monthly_from_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    before: date = SATELLITE_CUTOFF,
    extracted: bool = False,
) -> DataFrame:
    """Run ``satellite_monthly`` on the inbox CSV files, or on those staged in ``data_dir`` if ``extracted`` is set."""
    outputs = Outputs(spark, out_dir)
    if extracted:
        return _load_months(outputs, Outputs(spark, data_dir).staged(), before)
    scan = scan_staged_files(read_inbox(spark, data_dir))
    monthly_df, _ = run_concurrently(
        spark,
        lambda: _load_months(outputs, scan.rows, before),
        lambda: outputs.report("files_lacking_columns", scan.files_lacking_columns),
    )
    return monthly_df


def clean_observations(
    spark: SparkSession, data_dir: str, before: date = SATELLITE_CUTOFF
) -> DataFrame:
    """Normalize the names and units of staged observations per image, to trace a monthly value back to its inputs."""
    normalized_df = normalize_observations(
        filter_loadable_rows(read_table(spark, data_dir, "observations")), before
    )
    return normalized_df.select(
        "zone_type", "product", "name", "id", "variable", "date", "value"
    )


def merge_sensors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Concatenate the staged rows of the two vegetation sensors into one CSV dataset per file prefix."""
    merged_df = merge_sensor_rows(read_table(spark, data_dir, "observations"))
    Outputs(spark, out_dir).csv("merged").replace(
        merged_df, file_stem("file_name"), STAGED_COLUMNS
    )
    return merged_df


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that would violate the unique constraint in a satellite load, without loading anything."""
    observations, stored_df = read_tables(
        spark, data_dir, "observations", "stored_historical"
    )
    return key_clashes(
        aggregate_monthly(filter_loadable_rows(observations)), HISTORICAL, stored_df
    )


def routed_append(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Atomically append each product's monthly rows to the table identified by its file name.

    All batches are validated before any is written. Returns each batch's ``status`` and row counts.
    """
    observations, stored_df = read_tables(
        spark, data_dir, "observations", "stored_historical"
    )
    outputs = Outputs(spark, out_dir)
    loadable_df = filter_loadable_rows(observations).withColumn(
        "product", merged_product(col("product"))
    )
    monthly_df, tables, _ = run_concurrently(
        spark,
        lambda: materialize(
            aggregate_monthly(loadable_df, apart=["product"], with_origin=True)
        ),
        lambda: outputs.series(HISTORICAL).adopt(stored_df),
        lambda: outputs.report("unroutable_files", unroutable_files(observations)),
    )
    batch_key = ["zone_type", "product"]
    batch_results, _ = outputs.load_batches(tables, monthly_df, batch_key)
    row_counts = tables.read().groupBy("zone_type").count()
    return batch_results.join(row_counts, "zone_type", "left").selectExpr(
        *batch_key,
        "coalesce(reason, 'loaded') AS status",
        "offered_rows",
        "if(reason IS NULL, offered_rows, 0) AS added_rows",
        "coalesce(count, 0) AS table_rows",
    )


def purge_satellite_variables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    zone_types: tuple[str, ...] = ("tribes",),
    variables: tuple[str, ...] = SATELLITE_VARIABLES,
) -> DataFrame:
    """Delete variables from the selected historical tables before a reload. Returns all tables' remaining rows."""
    stored_df = read_table(spark, data_dir, "stored_historical")
    tables = Outputs(spark, out_dir).series(HISTORICAL).adopt(stored_df)
    tables.delete_variables(variables, zone_types)
    return tables.read()


def satellite_purge_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace the satellite series in all historical tables with the staged data, leaving weather rows unchanged.

    New rows are validated first, and the delete and insert happen in a single commit. Returns the tables' contents.
    """
    observations, stored_df = read_tables(
        spark, data_dir, "observations", "stored_historical"
    )
    return reload_series(
        Outputs(spark, out_dir), filter_loadable_rows(observations), stored_df
    )


def reload_series(
    outputs: Outputs,
    observations: DataFrame,
    stored_df: DataFrame,
    zone_types: Collection[str] = (),
) -> DataFrame:
    """Overwrite the satellite series of ``zone_types`` (default: all) with the observations' monthly aggregates."""
    monthly_df = aggregate_monthly(observations).filter(
        col("variable").isin(*SATELLITE_VARIABLES)
    )
    validation_result, tables = run_concurrently(
        outputs.spark,
        lambda: validate_rows(materialize(monthly_df), HISTORICAL),
        lambda: outputs.series(HISTORICAL).adopt(stored_df),
    )
    run_concurrently(
        outputs.spark,
        lambda: tables.replace_variables(
            SATELLITE_VARIABLES, validation_result.accepted, zone_types
        ),
        lambda: outputs.report("satellite_refused_rows", validation_result.refused),
    )
    return tables.read()


def _load_months(outputs: Outputs, observations: DataFrame, before: date) -> DataFrame:
    monthly_df = materialize(aggregate_monthly(observations, before, with_origin=True))
    outputs.load("satellite", outputs.series(HISTORICAL), monthly_df)
    return monthly_df.drop("origin")
