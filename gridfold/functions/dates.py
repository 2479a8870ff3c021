"""Date helpers for layers, images and months. All are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    date_format,
    dayofmonth,
    get,
    lit,
    month,
    substring,
    substring_index,
    translate,
    trunc,
    try_to_date,
    when,
    year,
)

_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MONTH_LABEL = "'ym_'yyyyMM"
_SEASONS = ["DJF", "MAM", "JJA", "SON"]


def parse_iso_date(text: Column) -> Column:
    """Parse a strict YYYY-MM-DD string. Return null for any other format or an invalid date."""
    return when(text.rlike(_ISO_DATE), text.try_cast("date"))


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the leading date of a timestamp string, or return null if it is invalid."""
    return parse_iso_date(substring(text, 1, 10))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timezone-naive timestamp with second precision, e.g. ``2020-12-26T00:00:00``."""
    return translate(substring_index(timestamp.cast("string"), ".", 1), " ", "T")


def date_from_day_offset(days: Column, origin: date) -> Column:
    """Return the date an integer number of days after ``origin``."""
    return date_add(lit(origin), days.cast("int"))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timezone-naive timestamp to the first day of its month."""
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return a month index that is consecutive across years, for computing differences in months."""
    return year(date_col) * 12 + month(date_col)


def format_month_label(date_col: Column | str) -> Column:
    """Format a date as a monthly layer label, e.g. ``ym_202008``."""
    return date_format(date_col, _MONTH_LABEL)


def parse_month_label(label: Column | str) -> Column:
    """Parse a monthly layer label into the first day of the month, or return null if it is invalid."""
    return try_to_date(label, _MONTH_LABEL)


def day_of_month_bitmask(date_col: Column | str) -> Column:
    """Encode the day of the month as a single bit, so ``bit_or`` can aggregate distinct days into one integer."""
    return call_function("shiftleft", lit(1), dayofmonth(date_col) - 1)


def season(date_col: Column | str) -> Column:
    """Return the meteorological season: DJF, MAM, JJA or SON."""
    return get(lit(_SEASONS), (month(date_col) % 12 / 3).cast("int"))
