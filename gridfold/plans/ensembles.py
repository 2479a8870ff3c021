"""Ensemble statistics for the stored climate model runs, and bias correction against observed weather."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    month,
    sort_array,
    try_divide,
    when,
)

from gridfold.catalog import OBSERVED_VARIABLES
from gridfold.functions.dates import month_start, season
from gridfold.functions.values import lookup
from gridfold.functions.variables import is_cumulative
from gridfold.operators.series import (
    clean_historical_rows,
    clean_future_rows,
    sorted_quantile,
)
from gridfold.runtime import estimate_task_count
from gridfold.schemas import SERIES_KEY, ZONE_KEY
from gridfold.sinks.outputs import Outputs
from gridfold.sources.tables import read_table, read_tables

BASELINE_PERIOD = (2015, 2034)
MID_CENTURY_PERIOD = (2040, 2069)

# Changes below this threshold are floating-point noise and don't count as an increase.
MIN_RISE = 1e-9

_ENSEMBLE_KEY = (*ZONE_KEY, "scenario", "variable")


def ensemble_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact quantiles across models per zone, scenario, variable and month.

    Models use different dates for the same month, so each is first averaged to one value per calendar month.
    """
    quantiles = {
        f"p{percent}": sorted_quantile(col("values"), percent / 100)
        for percent in (10, 50, 90)
    }
    stored = read_table(spark, data_dir, "stored_future")
    # Nearly every row starts as its own group, so each of the three aggregations holds all of a task's rows in memory.
    partitioned_df = stored.repartition(
        estimate_task_count(spark, 3 * stored.count()), *_ENSEMBLE_KEY
    )
    return (
        clean_future_rows(partitioned_df)
        .groupBy(*_ENSEMBLE_KEY, month_start("date").alias("date"), "model")
        .agg(avg("value").alias("value"))
        .groupBy(*_ENSEMBLE_KEY, "date")
        .agg(
            count("*").alias("models"),
            avg("value").alias("mean"),
            sort_array(collect_list("value")).alias("values"),
        )
        .withColumns(quantiles)
        .drop("values")
    )


def projected_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline to mid-century change per zone and season, and count the models projecting an increase."""
    in_baseline, in_mid_century = (
        col("date").between(date(start_year, 1, 1), date(end_year, 12, 31))
        for start_year, end_year in (BASELINE_PERIOD, MID_CENTURY_PERIOD)
    )
    baseline_mean, mid_century_mean = (
        avg(when(in_period, col("value")))
        for in_period in (in_baseline, in_mid_century)
    )
    return (
        clean_future_rows(
            read_table(spark, data_dir, "stored_future").filter(
                in_baseline | in_mid_century
            )
        )
        .groupBy(*_ENSEMBLE_KEY, season("date").alias("season"), "model")
        .agg(
            baseline_mean.alias("baseline"),
            (mid_century_mean - baseline_mean).alias("change"),
        )
        .filter("change IS NOT NULL")
        .groupBy(*_ENSEMBLE_KEY, "season")
        .agg(
            count("*").alias("models"),
            avg("baseline").alias("baseline"),
            avg("change").alias("mean_change"),
            F.min("change").alias("lowest_change"),
            F.max("change").alias("highest_change"),
            count_if(col("change") > MIN_RISE).alias("models_rising"),
        )
    )


def projection_bias_correction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate each model run's bias per zone and calendar month from overlapping observations, and correct it.

    The correction is multiplicative for precipitation, so that it can't become negative, and additive for temperature.
    The corrections are saved. Corrected values are null where there are no observations or the factor is undefined.
    """
    future, historical = read_tables(
        spark, data_dir, "stored_future", "stored_historical"
    )
    variable = col("variable")
    simulated = clean_future_rows(
        future.filter(variable.isin(*OBSERVED_VARIABLES))
    ).withColumn("month", month("date"))
    simulated_name = lookup(
        variable, {observed: name for name, observed in OBSERVED_VARIABLES.items()}
    )
    observed = clean_historical_rows(
        historical.filter(variable.isin(*OBSERVED_VARIABLES.values()))
    ).select(
        *ZONE_KEY,
        simulated_name.alias("variable"),
        "date",
        col("value").alias("observed"),
    )
    correction_key = [*_ENSEMBLE_KEY, "model", "month"]
    corrections = (
        simulated.withColumn("date", month_start("date"))
        .join(observed.hint("merge"), [*SERIES_KEY, "date"])
        .groupBy(*correction_key)
        .agg(
            count("*").alias("pairs"),
            when(is_cumulative(variable), try_divide(avg("observed"), avg("value")))
            .otherwise(1)
            .alias("factor"),
            when(is_cumulative(variable), 0)
            .otherwise(avg("observed") - avg("value"))
            .alias("shift"),
        )
    )
    saved_corrections = Outputs(spark, out_dir).save(
        "models/bias_corrections", corrections
    )
    return simulated.join(
        saved_corrections.hint("merge"), correction_key, "left"
    ).selectExpr(
        *(*ZONE_KEY, "model", "scenario", "variable", "date", "value"),
        "coalesce(pairs, 0) AS pairs",
        "value * factor + shift AS corrected",
    )
