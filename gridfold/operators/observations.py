"""Transformation of staged zonal satellite observations into monthly series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    substring_index,
    try_divide,
    when,
)

from gridfold import catalog
from gridfold.functions.dates import parse_date_prefix, month_start
from gridfold.functions.names import zone_type_from_prefix
from gridfold.functions.values import with_optimizer_barrier, nan_to_null
from gridfold.functions.variables import stored_variable_name, unit_scale
from gridfold.identity import content_digest
from gridfold.schemas import HISTORICAL

# The columns of a staged file, which is named <prefix>_<product>.csv.
STAGED_COLUMNS = ("date", "id", "name", "variable", "value")
_STAGED_NAME_PATTERN = r"\A[A-Za-z0-9]++_[A-Za-z0-9]++\.csv\z"
_INTERMEDIATE_FILE_SUFFIX = "_preprocess.csv"

TOTAL_COLUMNS = ("total", "values")
SENSOR_NAMES = tuple(sensor.name for sensor in catalog.VEGETATION_SENSORS)


def with_zone_type_and_product(df: DataFrame) -> DataFrame:
    """Parse ``zone_type`` and ``product`` from ``file_name``. ``zone_type`` is null if the file isn't loadable."""
    file_name = col("file_name")
    is_loadable = file_name.rlike(_STAGED_NAME_PATTERN) & ~is_intermediate_file()
    with_prefix = df.withColumn(
        "zone_type", with_optimizer_barrier(when(is_loadable, _file_prefix()))
    )
    return with_prefix.withColumns(
        {
            "zone_type": zone_type_from_prefix(col("zone_type")),
            "product": _file_product(),
        }
    )


def filter_loadable_rows(df: DataFrame) -> DataFrame:
    """Keep the rows of loadable files, adding ``zone_type`` and ``product``."""
    return with_zone_type_and_product(df).filter("zone_type IS NOT NULL")


def unroutable_files(df: DataFrame) -> DataFrame:
    """Return the non-intermediate files whose name maps to no known zone type, with their row count in ``rows``."""
    files = (
        df.filter(~is_intermediate_file())
        .groupBy("file_name")
        .agg(count("*").alias("rows"))
    )
    return (
        with_zone_type_and_product(files)
        .filter("zone_type IS NULL")
        .select("file_name", "rows")
    )


def is_intermediate_file() -> Column:
    """True for the intermediate files of an extraction, which are silently skipped."""
    return col("file_name").endswith(_INTERMEDIATE_FILE_SUFFIX)


def merged_product(product: Column) -> Column:
    """Return the product name used for loading, mapping both vegetation sensors to the merged product."""
    return when(product.isin(*SENSOR_NAMES), catalog.MERGED_SENSOR).otherwise(product)


def merge_sensor_rows(df: DataFrame) -> DataFrame:
    """Return the rows of both vegetation sensors under the merged product's file name, without deduplicating."""
    merged_name = concat(_file_prefix(), lit(f"_{catalog.MERGED_SENSOR}.csv"))
    return (
        df.filter(
            _file_product().isin(*SENSOR_NAMES)
            & col("file_name").rlike(_STAGED_NAME_PATTERN)
        )
        .withColumns({"file_name": merged_name, "value": nan_to_null("value")})
        .select("file_name", *STAGED_COLUMNS)
    )


def normalize_observations(
    observations: DataFrame, before: date = catalog.SATELLITE_CUTOFF
) -> DataFrame:
    """Convert to stored variable names and units, parse ``date``, and keep non-excluded rows before the cutoff."""
    variable = col("variable")
    return (
        observations.withColumn(
            "variable", with_optimizer_barrier(stored_variable_name(variable))
        )
        .withColumn("date", with_optimizer_barrier(parse_date_prefix("date")))
        .filter(~variable.isin(*catalog.EXCLUDED_VARIABLES) & (col("date") < before))
        .withColumn("value", nan_to_null("value") * unit_scale(variable))
    )


def aggregate_monthly(
    observations: DataFrame,
    before: date = catalog.SATELLITE_CUTOFF,
    apart: Sequence[str] = (),
    empty_sum: float | None = 0.0,
    with_origin: bool = False,
) -> DataFrame:
    """Aggregate observations into monthly rows for the historical tables.

    Each scene is assigned entirely to the month in which it starts. Missing values are ignored; a month with only
    missing values has a null mean and a sum of ``empty_sum``. Products are pooled unless separated by the extra
    grouping columns in ``apart``. ``with_origin`` adds a digest of each row's source observations, which unlike
    their sum is unaffected by floating-point rounding.
    """
    origin_aggs = (
        [content_digest(*HISTORICAL.columns).alias("origin")] if with_origin else []
    )
    return with_monthly_value(
        observation_totals(observations, before, apart, *origin_aggs), empty_sum
    ).drop(*TOTAL_COLUMNS)


def observation_totals(
    observations: DataFrame,
    before: date = catalog.SATELLITE_CUTOFF,
    apart: Sequence[str] = (),
    *measures: Column,
) -> DataFrame:
    """Compute each monthly row's sum (``total``) and non-null count (``values``). Both are additive across batches."""
    return (
        normalize_observations(observations, before)
        .groupBy(
            *apart,
            "zone_type",
            "name",
            "id",
            "variable",
            month_start("date").alias("date"),
        )
        .agg(F.sum("value").alias("total"), count("value").alias("values"), *measures)
    )


def with_monthly_value(totals: DataFrame, empty_sum: float | None = 0.0) -> DataFrame:
    """Add ``value`` to monthly totals: the mean for cover and vegetation indices, and the sum otherwise."""
    is_averaged = col("variable").isin(*catalog.AVERAGED_SATELLITE_VARIABLES)
    monthly_value = when(is_averaged, try_divide("total", "values")).otherwise(
        coalesce("total", lit(empty_sum))
    )
    return totals.withColumn("value", monthly_value)


def _file_prefix() -> Column:
    return substring_index("file_name", "_", 1)


def _file_product() -> Column:
    return substring_index(substring_index("file_name", "_", -1), ".", 1)
