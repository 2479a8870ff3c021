"""Climate statistics of the stored historical series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    month,
    regr_slope,
    sort_array,
    stddev_samp,
    struct,
    when,
    year,
)

from gridfold.functions.dates import month_number
from gridfold.functions.variables import is_cumulative
from gridfold.operators.series import (
    with_consecutive_run_id,
    clean_historical_rows,
    sorted_quantile,
    pivot_variables,
)
from gridfold.schemas import SERIES_KEY, ZONE_KEY
from gridfold.sources.tables import read_table

NORMAL_PERIOD = (1991, 2020)
BALANCE_MONTHS = (3, 12)

# Pairwise slopes between a series' annual means, kept in a single array per row (435 elements for 30 years).
_PAIRWISE_SLOPES_SQL = """
    flatten(transform(levels, (one, n) ->
        transform(slice(levels, 1, n), other -> (one.level - other.level) / (one.year - other.year))))
"""


def climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean, standard deviation and range per calendar month over the normal period."""
    return (
        clean_historical_rows(
            read_table(spark, data_dir, "stored_historical").filter(_in_normal_period())
        )
        .groupBy(*SERIES_KEY, month("date").alias("month"))
        .agg(
            count("*").alias("years"),
            avg("value").alias("normal"),
            stddev_samp("value").alias("spread"),
            F.min("value").alias("lowest"),
            F.max("value").alias("highest"),
        )
    )


def monthly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's departure from normal, and its rank and percentile within the same calendar month."""
    ordered_window = Window.partitionBy(*SERIES_KEY, "month").orderBy("value")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "normal": avg(when(_in_normal_period(), col("value"))).over(full_window),
        "years": count("*").over(full_window),
        "no_greater": count("*").over(ordered_window),
    }
    return (
        _read_observed_months(spark, data_dir)
        .withColumn("month", month("date"))
        .withColumns(window_cols)
        .selectExpr(
            *(*SERIES_KEY, "date", "value", "normal"),
            "value - normal AS anomaly",
            "years",
            "years - no_greater + 1 AS rank_high",
            "100 * no_greater / years AS percentile",
        )
    )


def annual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the monthly series up to calendar years, summing cumulative variables and averaging the rest."""
    annual_value = when(is_cumulative(col("variable")), F.sum("value")).otherwise(
        avg("value")
    )
    return (
        _read_observed_months(spark, data_dir)
        .groupBy(*SERIES_KEY, year("date").alias("year"))
        .agg(count("*").alias("months"), annual_value.alias("value"))
    )


def series_trends(spark: SparkSession, data_dir: str, min_years: int = 10) -> DataFrame:
    """Estimate each series' trend per decade from its complete years, using least squares and Theil-Sen."""
    complete_years = (
        _read_observed_months(spark, data_dir)
        .groupBy(*SERIES_KEY, year("date").alias("year"))
        .agg(avg("value").alias("level"), count("*").alias("months"))
        .filter("months = 12")
    )
    return (
        complete_years.groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            (regr_slope("level", "year") * 10).alias("slope"),
            collect_list(struct("year", "level")).alias("levels"),
        )
        .filter(col("years") >= min_years)
        .withColumn("slopes", sort_array(expr(_PAIRWISE_SLOPES_SQL)))
        .withColumn("median_slope", sorted_quantile(col("slopes"), 0.5) * 10)
        .drop("levels", "slopes")
    )


def water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly precipitation minus evaporative demand, with rolling sums over windows that have no gaps."""
    monthly_df = (
        pivot_variables(read_table(spark, data_dir, "stored_historical"), "pr", "etr")
        .selectExpr(*ZONE_KEY, "date", "pr - etr AS balance")
        .filter("balance IS NOT NULL")
        .withColumn("month", month_number("date"))
    )
    rolling_sums = {}
    for num_months in BALANCE_MONTHS:
        window = (
            Window.partitionBy(*ZONE_KEY)
            .orderBy("month")
            .rangeBetween(1 - num_months, 0)
        )
        rolling_sums[f"balance_{num_months}"] = when(
            count("*").over(window) == num_months, F.sum("balance").over(window)
        )
    return monthly_df.withColumns(rolling_sums).drop("month")


def drought_spells(
    spark: SparkSession, data_dir: str, dry_quantile: float = 0.25, min_months: int = 3
) -> DataFrame:
    """Find droughts: consecutive months with precipitation in the lowest ``dry_quantile`` for their calendar month."""
    cume_dist = F.cume_dist().over(
        Window.partitionBy(*SERIES_KEY, month("date")).orderBy("value")
    )
    dry_months = (
        _read_observed_months(spark, data_dir)
        .filter("variable = 'pr'")
        .withColumn("standing", cume_dist)
        .filter(col("standing") <= dry_quantile)
    )
    return (
        with_consecutive_run_id(dry_months, SERIES_KEY)
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("date").alias("spell_start"),
            F.max("date").alias("spell_end"),
            count("*").cast("int").alias("months"),
            F.sum("value").alias("total_pr"),
        )
        .filter(col("months") >= min_months)
        .drop("variable", "run")
    )


def _read_observed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_historical_rows(read_table(spark, data_dir, "stored_historical"))


def _in_normal_period() -> Column:
    start_year, end_year = NORMAL_PERIOD
    return expr(
        f"date >= DATE '{start_year}-01-01' AND date <= DATE '{end_year}-12-31'"
    )
