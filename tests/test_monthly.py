"""Tests for null handling in monthly aggregations."""

from datetime import date

import pytest

from gridfold.operators.observations import aggregate_monthly
from gridfold.operators.weather import aggregate_cell_months
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("skip_missing", "expected"),
    [(False, [None, None, None]), (True, [4.0, 2.0, None])],
)
def test_null_day_makes_month_null_unless_skip_missing(spark, skip_missing, expected):
    daily_values = {"pr": [1.0, 3.0, None], "tmmx": [1.0, 3.0, None], "tmmn": [None]}
    rows = [
        ("g", 0, 0, name, date(2020, 1, n + 1), value)
        for name in daily_values
        for n, value in enumerate(daily_values[name])
    ]
    readings_df = spark.createDataFrame(
        rows, "grid_id string, cx int, cy int, variable string, date date, value double"
    )
    assert_rows_equal(
        aggregate_cell_months(readings_df, skip_missing).select("variable", "value"),
        zip(daily_values, expected),
    )


@pytest.mark.parametrize("empty_sum", [0.0, None])
def test_fully_masked_month_has_configured_sum_and_null_mean(spark, empty_sum):
    rows = [("huc", "n", "1", band, "2020-06-01", None) for band in ("ET", "NDVI")]
    schema = "zone_type string, name string, id string, variable string, date string, value double"
    monthly_df = aggregate_monthly(
        spark.createDataFrame(rows, schema), empty_sum=empty_sum
    )
    assert_rows_equal(
        monthly_df.select("variable", "value"), [("et_m16", empty_sum), ("ndvi", None)]
    )
