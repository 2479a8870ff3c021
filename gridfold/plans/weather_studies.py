"""Additional aggregations and completeness checks for daily weather."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    every,
    explode,
    expr,
    isnotnull,
    last_day,
    lit,
    sequence,
    sort_array,
    try_divide,
    when,
)

from gridfold.functions.cells import explode_range
from gridfold.functions.dates import day_of_month_bitmask, month_start
from gridfold.functions.values import lookup
from gridfold.functions.variables import is_summed_weather
from gridfold.operators.grids import get_referenced_grids
from gridfold.operators.spans import centre_spans, union_spans
from gridfold.operators.weather import (
    LAYER_KEY,
    DailyWeather,
    aggregate_cell_months,
    aggregate_zonal_months,
)
from gridfold.operators.zonal import ZoneIndex
from gridfold.plans.weather import WEATHER_INPUTS
from gridfold.runtime import materialize
from gridfold.schemas import CELL_KEY, HISTORICAL, SERIES_KEY, ZONE_KEY
from gridfold.sources.tables import read_table, read_tables

# Maps each variable to its indicator name and SQL predicate. Thresholds are in kelvin or millimetres.
EXTREMES = {
    "tmmx": ("hot_days", "value >= 305.15D"),
    "tmmn": ("frost_days", "value < 273.15D"),
    "pr": ("wet_days", "value >= 1"),
}


def zonal_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count, mean, minimum and maximum of the cell readings in each zone."""
    weather, index = _load_weather_and_index(spark, data_dir)
    return (
        index.attach(weather.readings().filter("value IS NOT NULL"))
        .groupBy(*ZONE_KEY, *LAYER_KEY)
        .agg(
            count("*").alias("readings"),
            avg("value").alias("value"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )


def historical_by_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly zonal weather weighted by cell coverage fraction, so very small zones also get values."""
    cells, grids, zones = read_tables(spark, data_dir, *WEATHER_INPUTS)
    weather = DailyWeather(cells)
    index = ZoneIndex.by_coverage(zones, get_referenced_grids(grids, weather.layers))
    cell_months = index.attach(aggregate_cell_months(weather.readings()))
    total_weight = expr("sum(weight) FILTER (WHERE value IS NOT NULL)")
    aggregates = [
        try_divide(expr("sum(weight * value)"), total_weight).alias("value"),
        total_weight.alias("weight"),
    ]
    series_df = aggregate_zonal_months(
        cell_months, weather.layers, zones.select(*ZONE_KEY, "name"), aggregates
    )
    return series_df.select(
        *HISTORICAL.columns, coalesce("weight", lit(0.0)).alias("weight")
    )


def historical_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly weather per zone name. Zones with the same type and name are merged, counting each cell once."""
    cells, grids, zones = read_tables(spark, data_dir, *WEATHER_INPUTS)
    weather = DailyWeather(cells)
    region_key = ("zone_type", "name")
    named_zones = zones.filter("name IS NOT NULL")
    used_grids = get_referenced_grids(grids, weather.layers)
    spans = centre_spans(named_zones, used_grids, carry=["name"])
    index = ZoneIndex(union_spans(spans, region_key), used_grids)
    regions = named_zones.groupBy(*region_key).agg(
        sort_array(collect_list("id")).alias("ids")
    )
    cell_months = index.attach(aggregate_cell_months(weather.readings()))
    series_df = aggregate_zonal_months(
        cell_months,
        weather.layers,
        regions,
        [avg("value").alias("value")],
        region_key=region_key,
    )
    return series_df.select(*region_key, "ids", *LAYER_KEY, "value")


def reduce_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly zonal weather aggregated over time first with that aggregated over space first.

    The two match on complete data, so any difference measures the impact of missing cells.
    """
    weather, index = _load_weather_and_index(spark, data_dir)
    readings = weather.readings()
    time_first = (
        index.attach(aggregate_cell_months(readings))
        .groupBy(*ZONE_KEY, *LAYER_KEY)
        .agg(
            avg("value").alias("time_first"), F.sum("missing").alias("missing_readings")
        )
    )
    monthly_agg = when(is_summed_weather(col("variable")), F.sum("value")).otherwise(
        avg("value")
    )
    space_first = (
        index.attach(readings)
        .groupBy(*ZONE_KEY, *LAYER_KEY)
        .agg(avg("value").alias("value"))
        .groupBy(*SERIES_KEY, month_start("date").alias("date"))
        .agg(monthly_agg.alias("space_first"))
    )
    joined_df = time_first.join(space_first.hint("merge"), [*ZONE_KEY, *LAYER_KEY])
    return joined_df.select(
        *ZONE_KEY, *LAYER_KEY, "time_first", "space_first", "missing_readings"
    )


def zonal_weather_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hot, frost and wet days per cell and month, and return their mean and maximum per zone.

    Duplicate days count once, and a cell is excluded for any month in which it has a null reading.
    """
    weather, index = _load_weather_and_index(spark, data_dir)
    variable = col("variable")
    is_extreme = lookup(
        variable, {name: expr(predicate) for name, (_, predicate) in EXTREMES.items()}
    )
    indicator = lookup(
        variable, {name: indicator for name, (indicator, _) in EXTREMES.items()}
    )
    day_counts = (
        weather.readings(*EXTREMES)
        .groupBy(*CELL_KEY, "variable", month_start("date").alias("date"))
        .agg(
            bit_count(
                bit_or(when(is_extreme, day_of_month_bitmask("date")).otherwise(0))
            ).alias("days"),
            every(isnotnull("value")).alias("sound"),
        )
    )
    return (
        index.attach(day_counts.filter("sound"))
        .groupBy(*ZONE_KEY, indicator.alias("indicator"), "date")
        .agg(
            count("*").alias("cells"),
            avg("days").alias("mean_days"),
            F.max("days").alias("most_days"),
        )
    )


def weather_layer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicated or incomplete daily layers, which would distort monthly sums.

    A variable is expected on every day of the full date range, in every cell where it occurs at least once.
    """
    weather = DailyWeather(read_table(spark, data_dir, "weather_cells"))
    min_date, max_date = (
        lit(day).cast("date")
        for day in weather.layers.agg(F.min("date"), F.max("date")).first()
    )
    cell_day_masks = materialize(
        weather.readings()
        .groupBy("variable", *CELL_KEY, month_start("date").alias("month"))
        .agg(bit_or(day_of_month_bitmask("date")).alias("days"))
    )
    expected_counts = (
        cell_day_masks.groupBy("variable")
        .agg(count_distinct(*CELL_KEY).alias("expected_cells"))
        .withColumn("date", explode_range(min_date, max_date))
    )
    # Most cells share the same day bitmask, so count cells per bitmask before exploding into days.
    cell_counts = (
        cell_day_masks.groupBy("variable", "month", "days")
        .count()
        .withColumn("date", explode(sequence("month", last_day("month"))))
        .filter(col("days").bitwiseAND(day_of_month_bitmask("date")) != 0)
        .groupBy(*LAYER_KEY)
        .agg(F.sum("count").alias("cells"))
    )
    reading_counts = weather.layers.groupBy(*LAYER_KEY).agg(
        F.sum("cells").alias("readings")
    )
    problem_sql = """
        CASE WHEN readings = 0 THEN 'absent'
             WHEN readings > cells THEN 'doubled'
             WHEN cells < expected_cells THEN 'incomplete' END AS problem
    """
    return (
        expected_counts.join(
            cell_counts.join(reading_counts, list(LAYER_KEY)), list(LAYER_KEY), "left"
        )
        .fillna(0, ["readings", "cells"])
        .selectExpr(*LAYER_KEY, problem_sql, "readings", "cells", "expected_cells")
        .filter("problem IS NOT NULL")
    )


def _load_weather_and_index(
    spark: SparkSession, data_dir: str
) -> tuple[DailyWeather, ZoneIndex]:
    cells, grids, zones = read_tables(spark, data_dir, *WEATHER_INPUTS)
    weather = DailyWeather(cells)
    return weather, ZoneIndex.by_centre(
        zones, get_referenced_grids(grids, weather.layers)
    )
