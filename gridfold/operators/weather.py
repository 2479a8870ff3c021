"""Daily weather: parse layer dates, then aggregate over time first and over space second."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    when,
)

from gridfold.catalog import WEATHER_EPOCH
from gridfold.functions.dates import date_from_day_offset, month_start
from gridfold.functions.names import file_name
from gridfold.functions.values import nan_to_null, all_not_null
from gridfold.functions.variables import is_summed_weather
from gridfold.operators.zonal import ZoneIndex, fill_missing_zones
from gridfold.runtime import materialize_for_join
from gridfold.schemas import CELL_KEY, HISTORICAL, ZONE_KEY

# A weather file is named <variable>_<year>.nc, and each of its layers <text>=<days since the epoch>.
_FILE_NAME_PATTERN = r"\A([A-Za-z0-9]++)[^A-Za-z0-9]++[0-9]{4}\.nc\z"
_LAYER_NAME_PATTERN = r"\A[^=]*+=([0-9]{1,5})(?:\.[0-9]++)?\z"

LAYER_KEY = ("variable", "date")
_SOURCE_LAYER_KEY = ("path", "layer_name", "grid_id")


class DailyWeather:
    """A table of daily weather cells. Its readings are the rows with valid file and layer names.

    An initial scan of three low-cardinality columns lists the ``layers``. Names are therefore parsed once per layer
    rather than once per cell, and the grids, variables and dates are known before any value is read.
    """

    def __init__(self, cells: DataFrame):
        self._cells = cells
        self._all_layers = materialize_for_join(
            cells.groupBy(*_SOURCE_LAYER_KEY)
            .agg(count("*").alias("cells"))
            .withColumns(
                {
                    "variable": get(_extract_variable_matches(), 0),
                    "date": _offset_to_date(get(_extract_day_matches(), 0)),
                }
            )
        )
        self.layers = self._all_layers.filter(all_not_null(LAYER_KEY))

    def readings(self, *variables: str) -> DataFrame:
        """Return the readings of the given variables (all by default), with their ``variable`` and ``date``."""
        layers = (
            self.layers.filter(col("variable").isin(*variables))
            if variables
            else self.layers
        )
        readings = _prefilter_by_variables(self._cells, variables).join(
            layers.drop("cells"), list(_SOURCE_LAYER_KEY)
        )
        return readings.withColumn("value", nan_to_null("value"))

    def unread_layers(self) -> DataFrame:
        """Return the layers skipped for an invalid file or layer name, with their ``cells`` count and the ``reason``."""
        reason = "if(variable IS NULL, 'misnamed_file', 'undated_layer') AS reason"
        return self._all_layers.filter(~all_not_null(LAYER_KEY)).selectExpr(
            "path", "layer_name", "cells", reason
        )


def streaming_readings(cells: DataFrame) -> DataFrame:
    """Parse readings like ``DailyWeather.readings``, for a streaming aggregation whose layers can't be listed in advance.

    Exploding an array of zero or one matches both filters and extracts, so each regex is evaluated only once.
    """
    with_variable = cells.withColumn("variable", explode(_extract_variable_matches()))
    with_day_offset = with_variable.withColumn("date", explode(_extract_day_matches()))
    return with_day_offset.withColumns(
        {"date": _offset_to_date(col("date")), "value": nan_to_null("value")}
    )


def decoded_readings(cells: DataFrame) -> DataFrame:
    """Add ``variable`` to decoded raster rows, taken from the alphanumeric prefix of the file name."""
    return cells.withColumn(
        "variable", regexp_extract(file_name("path"), r"\A[A-Za-z0-9]*", 0)
    )


def aggregate_monthly_totals(readings: DataFrame) -> DataFrame:
    """Compute the value ``total`` and the counts of ``readings`` and ``missing`` values per cell, variable and month.

    All three are additive, so totals from separate deliveries can be merged later.
    """
    return readings.groupBy(
        *CELL_KEY, "variable", month_start("date").alias("date")
    ).agg(
        F.sum("value").alias("total"),
        count("*").alias("readings"),
        count_if(isnull("value")).alias("missing"),
    )


def finalize_monthly_values(totals: DataFrame, skip_missing: bool = False) -> DataFrame:
    """Convert monthly totals to a ``value``: the sum for cumulative variables, and the mean otherwise.

    Any missing reading makes the month null, unless ``skip_missing`` is set. Days with no row are always ignored.
    """
    mean = expr("try_divide(total, readings - missing)")
    monthly_value = when(is_summed_weather(col("variable")), col("total")).otherwise(
        mean
    )
    return totals.withColumn(
        "value",
        monthly_value if skip_missing else when(expr("missing = 0"), monthly_value),
    ).drop("total")


def aggregate_cell_months(readings: DataFrame, skip_missing: bool = False) -> DataFrame:
    """Aggregate each cell's readings to one ``value`` per variable and month."""
    return finalize_monthly_values(aggregate_monthly_totals(readings), skip_missing)


def aggregate_zonal_months(
    region_cell_months: DataFrame,
    layers: DataFrame,
    regions: DataFrame,
    aggregations: Sequence[Column],
    region_key: Sequence[str] = ZONE_KEY,
) -> DataFrame:
    """Aggregate monthly cell values by region, with a row for every region and each variable and month in ``layers``."""
    stats = region_cell_months.groupBy(*region_key, *LAYER_KEY).agg(*aggregations)
    variable_months = layers.select(
        "variable", month_start("date").alias("date")
    ).distinct()
    return fill_missing_zones(
        stats, regions, variable_months, (*region_key, *LAYER_KEY)
    )


def build_historical_series(
    readings: DataFrame, layers: DataFrame, zone_index: ZoneIndex, zones: DataFrame
) -> DataFrame:
    """Build rows for the historical tables by aggregating readings by month, then by zone."""
    return build_series_from_cell_months(
        aggregate_cell_months(readings), layers, zone_index, zones
    )


def build_series_from_cell_months(
    cell_months: DataFrame, layers: DataFrame, zone_index: ZoneIndex, zones: DataFrame
) -> DataFrame:
    """Build rows for the historical tables from each zone's unweighted mean of non-null monthly cell values."""
    series = aggregate_zonal_months(
        zone_index.attach(cell_months),
        layers,
        zones.select(*ZONE_KEY, "name"),
        [avg("value").alias("value")],
    )
    return series.select(*HISTORICAL.columns)


def _prefilter_by_variables(cells: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Apply a coarse variable filter on ``path`` that Parquet can evaluate from its dictionaries to skip other files."""
    return (
        cells.filter(reduce(or_, map(col("path").contains, variables)))
        if variables
        else cells
    )


def _offset_to_date(day_offset: Column) -> Column:
    return date_from_day_offset(day_offset, WEATHER_EPOCH)


def _extract_variable_matches() -> Column:
    return regexp_extract_all(file_name("path"), lit(_FILE_NAME_PATTERN))


def _extract_day_matches() -> Column:
    return regexp_extract_all("layer_name", lit(_LAYER_NAME_PATTERN))
