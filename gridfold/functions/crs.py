"""Spherical map projections, following Snyder, Map Projections: A Working Manual (1987).

Each conversion takes the two coordinates of a point and returns the converted pair; ``transform_points``
applies a conversion to a whole geometry. Angles are in degrees and lengths in metres.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    atan2,
    cos,
    degrees,
    get,
    hypot,
    radians,
    rint,
    sin,
    sqrt,
    transform,
)

Point = tuple[Column, Column]


@dataclass(frozen=True)
class LambertAzimuthal:
    """Lambert azimuthal equal-area projection centred on a given point."""

    longitude: float
    latitude: float
    radius: float

    def _tilt(self) -> tuple[float, float]:
        return math.sin(math.radians(self.latitude)), math.cos(
            math.radians(self.latitude)
        )

    def from_degrees(self, longitude: Column, latitude: Column) -> Point:
        sin0, cos0 = self._tilt()
        lam = radians(longitude - self.longitude)
        phi = radians(latitude)
        cos_phi_cos_lam = cos(phi) * cos(lam)
        scale = self.radius * sqrt(2 / (1 + sin0 * sin(phi) + cos0 * cos_phi_cos_lam))
        return scale * cos(phi) * sin(lam), scale * (
            cos0 * sin(phi) - sin0 * cos_phi_cos_lam
        )

    def to_degrees(self, x: Column, y: Column) -> Point:
        # Use the point's unit vector to avoid dividing by its distance from the centre.
        sin0, cos0 = self._tilt()
        chord_squared = F.pow(hypot(x, y) / self.radius, 2)
        scale = sqrt(1 - chord_squared / 4) / self.radius
        east = x * scale
        north = y * scale
        up = 1 - chord_squared / 2
        longitude = self.longitude + degrees(atan2(east, up * cos0 - north * sin0))
        return longitude - 360 * rint(longitude / 360), degrees(
            asin(up * sin0 + north * cos0)
        )


@dataclass(frozen=True)
class Sinusoidal:
    """Sinusoidal projection centred on the prime meridian."""

    radius: float

    def from_degrees(self, longitude: Column, latitude: Column) -> Point:
        phi = radians(latitude)
        return self.radius * radians(longitude) * cos(phi), self.radius * phi

    def to_degrees(self, x: Column, y: Column) -> Point:
        phi = y / self.radius
        return degrees(x / (self.radius * cos(phi))), degrees(phi)


# Projections used by the national boundary file and the 500 m satellite products, respectively.
NATIONAL_ATLAS = LambertAzimuthal(longitude=-100.0, latitude=45.0, radius=6370997.0)
SATELLITE_SINUSOIDAL = Sinusoidal(radius=6371007.181)

# Supported grid coordinate systems, each mapped to its conversion from degrees (None if not needed).
DEGREES = "EPSG:4326"
GRID_SYSTEMS = {DEGREES: None, "sinusoidal": SATELLITE_SINUSOIDAL.from_degrees}


def transform_points(
    geometry: Column | str, convert: Callable[[Column, Column], Point]
) -> Column:
    """Convert every point of a geometry, preserving the number and order of polygons, rings and points."""

    def transform_ring(ring: Column) -> Column:
        return transform(
            ring, lambda point: array(*convert(get(point, 0), get(point, 1)))
        )

    return transform(geometry, lambda polygon: transform(polygon, transform_ring))
