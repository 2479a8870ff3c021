"""Streaming jobs that update zonal satellite means and time series as pixels and staged observations arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnull, struct, when
from pyspark.sql.types import StructType

from gridfold.functions.dates import parse_date_prefix
from gridfold.functions.values import nan_to_null
from gridfold.operators.grids import get_referenced_grids
from gridfold.operators.imagery import ImageCollection, weighted_band_means
from gridfold.operators.observations import (
    TOTAL_COLUMNS,
    is_intermediate_file,
    observation_totals,
    with_zone_type_and_product,
    with_monthly_value,
)
from gridfold.operators.screening import Verdicts
from gridfold.operators.zonal import ZoneIndex
from gridfold.runtime import held, run_concurrently
from gridfold.schemas import HISTORICAL, ZONE_KEY
from gridfold.sinks.outputs import Outputs
from gridfold.sinks.table import Step
from gridfold.sources.tables import read_tables
from gridfold.streaming.feed import (
    make_append_writer,
    quarter_partitioning,
    run_available_now,
    make_merge_writer,
    read_table_stream,
)

Transform = Callable[[DataFrame], DataFrame]

_MEANS_SCHEMA = """
    zone_type string, id string, scene_id bigint, product string, ts timestamp_ntz, variable string,
    weight double, value double
"""


def stream_satellite_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mask incoming pixels and update their area-weighted zonal means, even if an image spans several batches."""
    scenes, grids, zones = read_tables(spark, data_dir, "scenes", "grids", "zones")
    outputs = Outputs(spark, out_dir)
    pixels, index = run_concurrently(
        spark,
        lambda: read_table_stream(outputs, data_dir, "scene_pixels"),
        lambda: ZoneIndex.by_coverage(zones, get_referenced_grids(grids, scenes)),
    )
    table = outputs.table("zonal_means", quarter_partitioning("ts"))
    table.create(StructType.fromDDL(_MEANS_SCHEMA))
    group_cols = (*ZONE_KEY, "scene_id", "product", "ts", "variable")
    agg_exprs = F.sum("weight").alias("weight"), expr(
        "sum(weight * value) / sum(weight)"
    ).alias("value")
    merge_batch = make_merge_writer(
        table, lambda means: means.groupBy(*group_cols).agg(*agg_exprs)
    )

    def process_batch(batch_df: DataFrame, step: Step) -> None:
        merge_batch(
            weighted_band_means(ImageCollection(batch_df, scenes), index).join(
                scenes, "scene_id"
            ),
            step,
        )

    run_available_now(outputs, "zonal_means", pixels, process_batch)
    return table.read()


def stream_satellite_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the monthly satellite series, quarantining rows with an unknown zone type or no valid date."""

    def merge_totals(totals: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in TOTAL_COLUMNS)
        return with_monthly_value(
            totals.groupBy("zone_type", *HISTORICAL.labels, "date").agg(*sum_exprs)
        )

    outputs = Outputs(spark, out_dir)
    return _merge_observation_stream(
        outputs, data_dir, "satellite_months", observation_totals, merge_totals
    ).drop(*TOTAL_COLUMNS)


def stream_observation_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert observations, keeping one per zone, product, date and band as duplicates and revisions arrive.

    The most recently received row is kept. Ties are broken by greatest value and then name, so the result does not
    depend on batch order. Rows with an incomplete key are quarantined.
    """
    key_cols = ("zone_type", "product", "id", "date", "variable")

    def normalise(observations: DataFrame) -> DataFrame:
        return observations.withColumns(
            {"date": parse_date_prefix("date"), "value": nan_to_null("value")}
        )

    def deduplicate(observations: DataFrame) -> DataFrame:
        latest_df = observations.groupBy(*key_cols).agg(
            F.max(struct("received_at", "value", "name")).alias("winner")
        )
        return latest_df.select(
            *key_cols, "winner.name", "winner.value", "winner.received_at"
        )

    outputs = Outputs(spark, out_dir)
    return _merge_observation_stream(
        outputs,
        data_dir,
        "current_observations",
        normalise,
        deduplicate,
        "id",
        "variable",
    )


def _merge_observation_stream(
    outputs: Outputs,
    data_dir: str,
    name: str,
    prepare: Transform,
    combine: Transform,
    *required_cols: str,
) -> DataFrame:
    """Merge the prepared observations into the named table and return it.

    Rows missing a zone type, a date or any of ``required_cols`` are quarantined in the ``<name>_set_aside`` report.
    """
    reason = when(isnull("zone_type"), "unknown_zone_type").when(
        isnull(parse_date_prefix("date")), "no_day"
    )
    for column in required_cols:
        reason = reason.when(isnull(column), f"no_{column}")
    stream = with_zone_type_and_product(
        read_table_stream(outputs, data_dir, "observations").filter(
            ~is_intermediate_file()
        )
    )
    table = outputs.table(name, quarter_partitioning())
    table.create(combine(prepare(stream)).schema)
    merge_batch = make_merge_writer(table, combine)
    quarantine = make_append_writer(outputs.table(f"reports/{name}_set_aside"))

    def process_batch(observations: DataFrame, step: Step) -> None:
        with held(observations):
            valid_df, rejected_df = Verdicts.by(observations, reason)
            run_concurrently(
                outputs.spark,
                lambda: merge_batch(prepare(valid_df), step),
                lambda: quarantine(rejected_df, step),
            )

    run_available_now(outputs, name, stream, process_batch)
    return table.read()
