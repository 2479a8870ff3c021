"""Jobs that rebuild, cluster and publish the series tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, lit, sort_array, struct

from gridfold.functions.values import nan_to_null, all_not_null
from gridfold.identity import fingerprint_files
from gridfold.operators.observations import filter_loadable_rows, aggregate_monthly
from gridfold.operators.screening import (
    conform_to_schema,
    validate_rows,
    validate_zone_types,
)
from gridfold.operators.weather import DailyWeather
from gridfold.plans.projections import compute_zonal_projections
from gridfold.plans.weather import compute_zonal_weather
from gridfold.runtime import materialize, run_concurrently, union_all
from gridfold.schemas import FAMILIES, FUTURE, HISTORICAL, SERIES_KEY, TableFamily
from gridfold.sinks.database import Database
from gridfold.sinks.outputs import Outputs
from gridfold.sinks.table import Step
from gridfold.sources.tables import read_table, read_tables

JDBC_CONF_PREFIX = "spark.gridfold.jdbc"

_REBUILD_STEP = Step("rebuild")


def database_rebuild(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build all eight tables from the rasters and staged observations, and summarise their contents.

    The three loads are staged before validation, since keys may conflict across loads and the result must not
    depend on load order. A restart with the same ``out_dir`` skips completed loads and table families, and
    raises ``InputChangedError`` if any input file has changed.
    """
    inputs = projections, files, weather, observations, grids, zones = read_tables(
        spark,
        data_dir,
        "projection_cells",
        "projection_files",
        "weather_cells",
        "observations",
        "grids",
        "zones",
    )
    future_loaders = {
        "projection": lambda: compute_zonal_projections(
            projections, files, grids, zones
        )
    }
    historical_loaders = {
        "weather": lambda: compute_zonal_weather(DailyWeather(weather), grids, zones),
        "satellite": lambda: aggregate_monthly(filter_loadable_rows(observations)),
    }
    outputs = Outputs(spark, out_dir)
    start_marker = outputs.table("loads/beginning")
    step = start_marker.step_for_input("rebuild", fingerprint_files(*inputs))
    if not start_marker.has_done(step):
        start_marker.replace(
            spark.sql("SELECT current_timestamp() AS begun_at"), step=step
        )
    summaries = run_concurrently(
        spark,
        lambda: _rebuild_family(outputs, FUTURE, future_loaders),
        lambda: _rebuild_family(outputs, HISTORICAL, historical_loaders),
    )
    return union_all(summaries)


def database_publish(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    url: str | None = None,
) -> DataFrame:
    """Append the stored tables to the serving database, and return the resulting row count of each table.

    The connection is configured by ``spark.gridfold.jdbc.url``, ``.user`` and ``.password``; ``url`` overrides the
    first. Without a URL, a local session does a trial run against an embedded database in the output directory.
    Rows that are already published are skipped.
    """
    stored_dfs = read_tables(
        spark, data_dir, *(family.input_table for family in FAMILIES)
    )
    outputs = Outputs(spark, out_dir)
    database = _get_serving_database(outputs, url)
    for family in FAMILIES:
        database.create_tables(family)
    publish_tasks = (
        partial(_publish_family, outputs, database, *pair)
        for pair in zip(FAMILIES, stored_dfs)
    )
    return union_all(run_concurrently(spark, *publish_tasks))


def series_layout(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cluster the historical tables for fast single-series lookups, and return each series, latest month first."""
    stored = read_table(spark, data_dir, "stored_historical")
    tables = Outputs(spark, out_dir).series(HISTORICAL)
    tables.cluster(stored)
    month_struct = struct("date", "name", nan_to_null("value").alias("value"))
    return (
        tables.read()
        .filter(all_not_null(HISTORICAL.key))
        .groupBy(*SERIES_KEY)
        .agg(sort_array(collect_set(month_struct), asc=False).alias("months"))
        .selectExpr(
            *SERIES_KEY,
            "months[0].name AS name",
            "months.date AS dates",
            "months.value AS series_values",
        )
    )


def _rebuild_family(
    outputs: Outputs, family: TableFamily, loaders: dict[str, Callable[[], DataFrame]]
) -> DataFrame:
    def stage_load(name: str) -> DataFrame:
        staging_table = outputs.table(f"loads/{name}")
        if not staging_table.exists():
            staging_table.replace(conform_to_schema(loaders[name](), family))
        return staging_table.read()

    tables = outputs.series(family)
    rejects_table = outputs.table(f"reports/{family.name}_refused_rows")
    if not tables.has_done(_REBUILD_STEP):
        zone_validation = validate_zone_types(
            union_all(
                run_concurrently(
                    outputs.spark, *(partial(stage_load, name) for name in loaders)
                )
            )
        )
        validation = zone_validation.then(
            validate_rows(
                zone_validation.accepted,
                family,
                tables.rivals_of(zone_validation.accepted),
            )
        )
        rejects_table.replace(validation.refused)
        tables.append(validation.accepted, _REBUILD_STEP)

    rejected_df = rejects_table.read().select("zone_type", "variable", "reason")
    return (
        tables.read()
        .unionByName(rejected_df, allowMissingColumns=True)
        .groupBy(lit(family.name).alias("family"), "zone_type", "variable")
        .agg(
            expr("count_if(reason IS NULL) AS stored_rows"),
            count("reason").alias("refused_rows"),
            expr("count_if(reason IS NULL AND value IS NULL) AS missing_values"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum("value").alias("value_sum"),
        )
    )


def _get_serving_database(outputs: Outputs, url: str | None) -> Database:
    spark = outputs.spark
    url = url or spark.conf.get(f"{JDBC_CONF_PREFIX}.url", None)
    if url is None:
        return Database.embedded(spark, f"{outputs.root}/trial_database")
    credentials = {
        name: spark.conf.get(f"{JDBC_CONF_PREFIX}.{name}", None)
        for name in ("user", "password")
    }
    return Database(
        spark, url, {name: value for name, value in credentials.items() if value}
    )


def _publish_family(
    outputs: Outputs, database: Database, family: TableFamily, stored: DataFrame
) -> DataFrame:
    has_complete_key = all_not_null(family.key)
    df = stored.withColumn("value", nan_to_null("value"))
    published_df = database.read(family)
    # Keys containing a null never conflict, so those rows are compared on all columns, respecting duplicate counts.
    null_key_df = df.filter(~has_complete_key).exceptAll(
        published_df.filter(~has_complete_key)
    )
    zone_validation = validate_zone_types(
        materialize(df.filter(has_complete_key).distinct().union(null_key_df))
    )
    validation = zone_validation.then(
        validate_rows(zone_validation.accepted, family, published_df)
    )
    outputs.report(f"{family.name}_unpublished_rows", validation.refused)
    database.append(family, validation.accepted)
    return (
        database.read(family)
        .groupBy(lit(family.name).alias("family"), "zone_type")
        .agg(
            count("*").alias("table_rows"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
