"""Conversions between coordinates and grid cell indices.

Column indices increase eastward and row indices southward from the grid's north-west corner. Ties are broken
consistently: a point on a boundary is assigned to the east and north side.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from gridfold.functions.crs import DEGREES

_GRID_STRUCT = "struct<grid_id:string, x0:double, y0:double, dx:double, dy:double, nx:int, ny:int, crs:string>"


class Grid(NamedTuple):
    """A raster grid definition. Fields are constants, or columns when the grid varies by row.

    Coordinates are in the units of ``crs``, even where the method docstrings say longitude and latitude.
    """

    grid_id: str | Column
    x0: float | Column
    y0: float | Column
    dx: float | Column
    dy: float | Column
    nx: int | Column
    ny: int | Column
    crs: str | Column = DEGREES

    @classmethod
    def from_struct(cls, struct: Column) -> "Grid":
        return cls(*(struct[field] for field in cls._fields))

    def x_at(self, col_offset: Column) -> Column:
        """Return the longitude ``col_offset`` cell widths from the west edge; ``cx + 0.5`` gives a cell centre."""
        return self.x0 + col_offset * self.dx

    def y_at(self, row_offset: Column) -> Column:
        """Return the latitude ``row_offset`` cell heights from the north edge; ``cy + 0.5`` gives a cell centre."""
        return self.y0 - row_offset * self.dy

    def columns_to(self, x: Column) -> Column:
        """Return the distance from the west edge to a longitude, in cell widths."""
        return (x - self.x0) / self.dx

    def rows_to(self, y: Column) -> Column:
        """Return the distance from the north edge to a latitude, in cell heights."""
        return (self.y0 - y) / self.dy

    def column_containing(self, x: Column) -> Column:
        """Return the column index for a longitude. The index may be out of bounds."""
        return floor(self.columns_to(x)).try_cast("int")

    def row_containing(self, y: Column) -> Column:
        """Return the row index for a latitude. The index may be out of bounds."""
        return ceil(self.rows_to(y) - 1).try_cast("int")

    def columns_west_of(self, x: Column) -> Column:
        """Count the grid columns whose centre is strictly west of a longitude."""
        nearest = clamp(self.columns_to(x), 0, self.nx - 1).cast("int")
        return nearest + (self.x_at(nearest + 0.5) < x).cast("int")

    def rows_north_of(self, y: Column) -> Column:
        """Count the grid rows whose centre is on or north of a latitude."""
        nearest = clamp(self.rows_to(y), 0, self.ny - 1).cast("int")
        return nearest + (self.y_at(nearest + 0.5) >= y).cast("int")

    def has_cell(self, cx: Column, cy: Column) -> Column:
        """Return true if the cell indices are within the grid's extent."""
        return cx.between(0, self.nx - 1) & cy.between(0, self.ny - 1)


def grid_array(grids: Sequence[Grid]) -> Column:
    """Return the grids as a literal array of structs."""
    return array(*(F.struct(*map(lit, grid)) for grid in grids)).cast(
        f"array<{_GRID_STRUCT}>"
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def explode_range(first: Column, last: Column) -> Column:
    """Generate one row per integer from ``first`` to ``last`` inclusive, or no rows if the range is empty."""
    return explode(when(first <= last, sequence(first, last)))
