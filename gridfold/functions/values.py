"""Helpers for missing values, rounding, number parsing and small lookups."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode,
    isnan,
    isnotnull,
    lit,
    nanvl,
    pmod,
    rint,
    shiftright,
    when,
)

_DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def is_present(value: Column | str) -> Column:
    """Return true if a number is neither null nor NaN. The result is never null."""
    return isnotnull(value) & ~isnan(value)


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None))


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all of the columns are non-null."""
    return reduce(and_, map(isnotnull, columns))


def round_half_even(value: Column, digits: int) -> Column:
    """Round to ``digits`` decimal places, with ties rounded to even."""
    return rint(value * 10**digits) / 10**digits


def parse_decimal(text: Column) -> Column:
    """Parse a decimal number with an optional exponent. Return null for non-numeric text, padding or ``NaN``."""
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def lookup(key: Column, mapping: Mapping, default: object = None) -> Column:
    """Map a column through a small dictionary whose values are constants or columns."""
    (first_key, value), *remaining = mapping.items()
    case_expr = when(key == first_key, value)
    for candidate_key, value in remaining:
        case_expr = case_expr.when(key == candidate_key, value)
    return case_expr.otherwise(default)


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so Spark doesn't inline it into every filter that uses it."""
    return explode(array(expr))


def extract_bits(value: Column | str, low: int, high: int) -> Column:
    """Extract bits ``low`` to ``high`` inclusive as an unsigned integer; bit 0 is the least significant."""
    return pmod(shiftright(value, low), lit(2 ** (high - low + 1)))
