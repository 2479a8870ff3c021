"""Helpers for the stored names, units and aggregation rules of variables."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, when

from gridfold import catalog
from gridfold.functions.values import lookup


def stored_variable_name(band: Column) -> Column:
    """Map a band to its stored variable name. Renames are case-sensitive and applied before lower-casing."""
    return lower(lookup(band, catalog.BAND_RENAMES, band))


def unit_scale(variable: Column) -> Column:
    """Return the scale factor that converts a stored variable's raw values to physical units."""
    default_scale = when(
        variable.contains(catalog.NPP_NAME_MARKER), catalog.NPP_SCALE_FACTOR
    ).otherwise(1.0)
    return lookup(variable, catalog.SCALE_FACTORS, default_scale)


def is_summed_weather(variable: Column) -> Column:
    """Return true for daily weather variables whose monthly aggregate is a sum rather than a mean."""
    return variable.isin(*catalog.SUMMED_WEATHER_VARIABLES)


def is_cumulative(variable: Column) -> Column:
    """Return true for stored variables that accumulate over time, as opposed to state variables."""
    cumulative_variables = catalog.SUMMED_WEATHER_VARIABLES + catalog.FLUX_VARIABLES
    return variable.isin(*cumulative_variables) | variable.contains(
        catalog.NPP_NAME_MARKER
    )


def is_yearly(variable: Column) -> Column:
    """Return true for stored variables that have one value per year."""
    return variable.isin(*catalog.COVER_VARIABLES) | variable.contains(
        catalog.NPP_NAME_MARKER
    )
