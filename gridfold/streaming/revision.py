"""Zonal weather tables that are updated incrementally with each micro-batch.

The zonal means average cell values that are themselves aggregated over time, so one late reading can invalidate or
change a cell's contribution. Spark can't chain two streaming aggregations without a watermark, so cell-level data is
stored in a table, and the results affected by each batch are recomputed from it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, count, expr, shiftright, when
from pyspark.sql.types import StructType

from gridfold.operators.weather import (
    LAYER_KEY,
    DailyWeather,
    aggregate_monthly_totals,
    finalize_monthly_values,
)
from gridfold.operators.zonal import ZoneIndex
from gridfold.runtime import estimate_task_count
from gridfold.schemas import CELL_KEY, HISTORICAL, ZONE_KEY
from gridfold.sinks.outputs import Outputs
from gridfold.sinks.table import Step, Table
from gridfold.streaming.feed import month_partitioning

# Compact a month's per-batch partial sums once there are more than this many.
MAX_PARTIAL_SUMS = 4

# Partition each day's readings into tiles of 2 ** _SQUARE_SHIFT cells per side, so one task aggregates most of a zone.
_SQUARE_SHIFT = 6

_BALANCE_SCHEMA = "zone_type string, id string, date date, cells bigint, pr double, etr double, balance double"
_BALANCE_VARIABLES = ("pr", "etr")


class MonthlyWeather:
    """Maintains the named table of monthly weather for zones that have readings."""

    def __init__(self, outputs: Outputs, zones: DataFrame, name: str):
        self._names = zones.select(*ZONE_KEY, "name")
        self._sums = outputs.table(f"{name}_sums", month_partitioning())
        self.table = outputs.table(name, month_partitioning())
        self.table.create(StructType.fromDDL(HISTORICAL.schema))

    def add(self, readings: DataFrame, index: ZoneIndex, step: Step) -> None:
        """Ingest a batch of readings and recompute the affected months, unless the step is already committed."""
        if self.table.has_done(step):
            return
        months = _append_idempotent(
            self._sums, aggregate_monthly_totals(readings), step
        )
        if months_to_compact := {
            month
            for month in months
            if len(self._sums.folders([month])) > MAX_PARTIAL_SUMS
        }:
            self._sums.replace(self._totals(months_to_compact), months_to_compact)
        zone_cells = index.attach(finalize_monthly_values(self._totals(months)))
        means = zone_cells.groupBy(*ZONE_KEY, *LAYER_KEY).agg(
            avg("value").alias("value")
        )
        self.table.replace(
            means.join(self._names, list(ZONE_KEY)).select(*HISTORICAL.columns),
            months,
            step,
        )

    def _totals(self, months: set[str]) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in ("total", "readings", "missing")
        )
        return self._sums.read(months).groupBy(*CELL_KEY, *LAYER_KEY).agg(*sum_exprs)


class DailyWaterBalance:
    """Maintains each zone's daily precipitation minus evaporative demand, over cells that have both variables."""

    def __init__(self, outputs: Outputs):
        self._readings = outputs.table(
            "balance_readings", month_partitioning(), count_first=True
        )
        self.table = outputs.table("water_balance", month_partitioning())
        self.table.create(StructType.fromDDL(_BALANCE_SCHEMA))

    def add(self, weather: DailyWeather, index: ZoneIndex, step: Step) -> None:
        """Ingest a batch of layers and recompute the affected dates, unless the step is already committed."""
        if self.table.has_done(step):
            return
        months = _append_idempotent(
            self._readings,
            weather.readings(*_BALANCE_VARIABLES).select(
                *CELL_KEY, *LAYER_KEY, "value"
            ),
            step,
        )
        variable = col("variable")
        batch_dates = (
            weather.layers.filter(variable.isin(*_BALANCE_VARIABLES))
            .agg(collect_set("date"))
            .first()[0]
        )
        is_affected = col("date").isin(batch_dates)
        readings = self._readings.read(months).filter(is_affected)
        tile_hash = F.hash(*(shiftright(axis, _SQUARE_SHIFT) for axis in ("cx", "cy")))
        pivoted_df = (
            readings.withColumn("square", tile_hash)
            .repartition(
                estimate_task_count(readings.sparkSession, readings.count()),
                "grid_id",
                "square",
                "date",
            )
            .groupBy(*CELL_KEY, "square", "date")
            .agg(
                *(
                    avg(when(variable == name, col("value"))).alias(name)
                    for name in _BALANCE_VARIABLES
                )
            )
            .drop("square")
            .dropna()
        )
        updated_df = (
            index.attach(pivoted_df)
            .groupBy(*ZONE_KEY, "date")
            .agg(
                count("*").alias("cells"),
                *(avg(name).alias(name) for name in _BALANCE_VARIABLES),
            )
            .withColumn("balance", expr("pr - etr"))
        )
        self.table.replace(
            self.table.read(months).filter(~is_affected).unionByName(updated_df),
            months,
            step,
        )


def _append_idempotent(table: Table, batch_df: DataFrame, step: Step) -> set[str]:
    """Append a batch unless an interrupted run already committed it. Return the batch's partitions in either case."""
    return (
        table.partitions_of(batch_df)
        if table.has_done(step)
        else table.append(batch_df, step)
    )
