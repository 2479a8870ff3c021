"""Schemas of the input tables and the two families of series tables."""

from dataclasses import dataclass

# Nesting order: polygons, rings (exterior first), points, [x, y].
GEOMETRY_TYPE = "array<array<array<array<double>>>>"

ZONE_KEY = ("zone_type", "id")
CELL_KEY = ("grid_id", "cx", "cy")
SERIES_KEY = (*ZONE_KEY, "variable")

MAX_LABEL_LENGTH = 64


@dataclass(frozen=True)
class TableFamily:
    """A family of series tables, one per zone type, that share a schema and a unique key."""

    name: str
    labels: tuple[str, ...]
    key: tuple[str, ...]
    csv_columns: tuple[str, ...]
    csv_suffix: str

    @property
    def input_table(self) -> str:
        """The name of the input table that holds this family's previously loaded rows."""
        return f"stored_{self.name}"

    @property
    def columns(self) -> tuple[str, ...]:
        """The stored column names, preceded by ``zone_type``, which selects the table."""
        return ("zone_type", *self.labels, "date", "value")

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        label_fields = ", ".join(f"{label} string" for label in self.labels)
        return f"zone_type string, {label_fields}, date date, value double"


FUTURE = TableFamily(
    name="future",
    labels=("name", "id", "model", "scenario", "variable"),
    key=(*SERIES_KEY, "date", "scenario", "model"),
    csv_columns=("model", "scenario", "variable", "name", "date", "value", "id"),
    csv_suffix="",
)
HISTORICAL = TableFamily(
    name="historical",
    labels=("name", "id", "variable"),
    key=(*SERIES_KEY, "date"),
    csv_columns=("name", "id", "variable", "date", "value"),
    csv_suffix="_historical",
)
FAMILIES = (FUTURE, HISTORICAL)

_GRIDS_SCHEMA = "grid_id string, x0 double, y0 double, dx double, dy double, nx int, ny int, crs string"

INPUT_TABLES = {
    "grids": _GRIDS_SCHEMA,
    "zones": f"zone_type string, id string, name string, geometry {GEOMETRY_TYPE}",
    "zone_drafts": f"draft_id bigint, zone_type string, id string, name string, geometry {GEOMETRY_TYPE}",
    "county_outlines": f"county_fips string, county_name string, state_name string, geometry {GEOMETRY_TYPE}",
    "projection_files": "file_id bigint, path string, grid_id string, time_axis array<date>",
    "projection_cells": "file_id bigint, layer int, cx int, cy int, value double",
    "weather_cells": (
        "path string, layer_name string, grid_id string, cx int, cy int, value double, "
        "received_at timestamp_ntz"
    ),
    "scenes": "scene_id bigint, product string, ts timestamp_ntz, grid_id string, received_at timestamp_ntz",
    "scene_pixels": (
        "scene_id bigint, cx int, cy int, qa int, et double, pet double, gpp double, ndvi double, "
        "evi double, afg double, bgr double, ltr double, pfg double, shr double, tre double, "
        "afgnpp double, pfgnpp double, shrnpp double, trenpp double"
    ),
    "native_grids": _GRIDS_SCHEMA,
    "native_scenes": "scene_id bigint, product string, ts timestamp_ntz, grid_id string",
    "native_pixels": (
        "scene_id bigint, cx int, cy int, qa int, et double, pet double, gpp double, ndvi double, evi double"
    ),
    "observations": (
        "file_name string, date string, id string, name string, variable string, value double, "
        "received_at timestamp_ntz"
    ),
    "stored_future": FUTURE.schema,
    "stored_historical": HISTORICAL.schema,
    "inbox_files": "path string, modified_at timestamp_ntz, content binary",
}
