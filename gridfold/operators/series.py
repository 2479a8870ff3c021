"""Building blocks for the analysis of stored monthly series.

After deduplication, a series has at most one row per month. Its length is bounded by its date range rather than
by data volume, so windows and arrays over one series stay small however skewed the table is.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    floor,
    get,
    inline,
    size,
    struct,
    when,
)

from gridfold.functions.dates import month_number
from gridfold.functions.values import is_present, all_not_null
from gridfold.schemas import FUTURE, HISTORICAL, SERIES_KEY, ZONE_KEY, TableFamily


def clean_historical_rows(df: DataFrame) -> DataFrame:
    """Return deduplicated historical rows that have a non-null key, a first-of-month date and a value."""
    return _deduplicate_by_series(_filter_valid_months(df), SERIES_KEY)


def clean_future_rows(df: DataFrame) -> DataFrame:
    """Return deduplicated future rows that have a non-null key and a value."""
    return _deduplicate_by_series(
        _filter_valid_rows(df, FUTURE), (*SERIES_KEY, "scenario")
    )


def pivot_variables(df: DataFrame, *variables: str) -> DataFrame:
    """Pivot the variables into columns, with one row per zone and month that has any of them."""
    variable = col("variable")
    value = col("value")
    return (
        _deduplicate_by_series(
            _filter_valid_months(df.filter(variable.isin(*variables))), ZONE_KEY
        )
        .groupBy(*ZONE_KEY, "date")
        .agg(*(F.max(when(variable == name, value)).alias(name) for name in variables))
    )


def with_consecutive_run_id(df: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Add ``run``, an ID shared by consecutive months within a series (gaps and islands)."""
    row_number = F.row_number().over(Window.partitionBy(*series_key).orderBy("date"))
    return df.withColumn("run", month_number("date") - row_number)


def sorted_quantile(sorted_values: Column, quantile: float) -> Column:
    """Return the exact quantile of a non-empty array sorted in ascending order, using linear interpolation."""
    position = (size(sorted_values) - 1) * quantile
    lower, upper = (
        get(sorted_values, index.cast("int"))
        for index in (floor(position), ceil(position))
    )
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (position % 1)
    )


def _deduplicate_by_series(df: DataFrame, series_key: Sequence[str]) -> DataFrame:
    """Drop duplicates before the shuffle, and leave the rows partitioned by series to avoid a second shuffle."""
    non_key_struct = struct(*(name for name in df.columns if name not in series_key))
    return df.groupBy(*series_key).agg(inline(collect_set(non_key_struct)))


def _filter_valid_rows(df: DataFrame, family: TableFamily) -> DataFrame:
    return df.filter(all_not_null(family.key) & is_present("value")).select(
        *family.key, "value"
    )


def _filter_valid_months(df: DataFrame) -> DataFrame:
    return _filter_valid_rows(df, HISTORICAL).filter("day(date) = 1")
