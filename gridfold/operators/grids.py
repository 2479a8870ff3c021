"""Raster grid definitions and cropping of cells to zones."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    ceil,
    col,
    explode,
    flatten,
    floor,
    get,
    greatest,
    lit,
    struct,
)

from gridfold.functions.cells import Grid, clamp, explode_range, grid_array
from gridfold.functions.crs import GRID_SYSTEMS, transform_points
from gridfold.functions.values import lookup
from gridfold.runtime import materialize_for_join

# Up to this many grids are inlined as literals in the query plan, which is fastest. Larger sets are joined.
CONSTANT_GRIDS = 8

# Limit on the number of horizontal bands used as the spatial join key between shapes and a DataFrame of grids.
_NUM_BANDS = 1024

Grids = Sequence[Grid] | DataFrame


class UnsupportedCrsError(ValueError):
    """Raised when a grid in use has a CRS that zones cannot be reprojected to."""


def list_grids(grids: DataFrame) -> Grids:
    """Return the non-empty grids: a list if there are at most ``CONSTANT_GRIDS``, else a materialized DataFrame."""
    grids = grids.select(*Grid._fields).filter("least(dx, dy, nx, ny) > 0")
    collected = sorted(Grid(*row) for row in grids.take(CONSTANT_GRIDS + 1))
    can_inline = len(collected) <= CONSTANT_GRIDS
    for grid in collected if can_inline else grids.filter(~has_supported_crs()).take(1):
        if grid.crs not in GRID_SYSTEMS:
            raise UnsupportedCrsError(
                f"Grid {grid.grid_id} is in {grid.crs}; supported are {', '.join(GRID_SYSTEMS)}"
            )
    return collected if can_inline else materialize_for_join(grids)


def get_grids_by_id(grids: DataFrame, *grid_ids: str) -> Grids:
    """Return the definitions of the given grids, ignoring unknown ids."""
    return list_grids(grids.filter(col("grid_id").isin(*grid_ids)))


def get_referenced_grids(grids: DataFrame, references: DataFrame) -> Grids:
    """Return the definitions of the grids referenced by a DataFrame of files, layers or scenes."""
    return list_grids(grids.join(references, "grid_id", "left_semi"))


def has_supported_crs() -> Column:
    """True if zones can be reprojected to a grid's ``crs``; never null."""
    return col("crs").isin(*GRID_SYSTEMS).eqNullSafe(True)


def with_grid(cells: DataFrame, grids: Grids) -> DataFrame:
    """Keep the rows within the extent of a known grid, and add its definition as the struct ``grid``."""
    if isinstance(grids, DataFrame):
        cells = cells.join(
            grids.select("grid_id", struct("*").alias("grid")), "grid_id"
        )
    else:
        position = array_position(
            lit([grid.grid_id for grid in grids]).cast("array<string>"), col("grid_id")
        )
        cells = cells.withColumn(
            "grid", get(grid_array(grids), position.cast("int") - 1)
        )
    return cells.filter(Grid.from_struct(col("grid")).has_cell(col("cx"), col("cy")))


def reproject_zones(zones: DataFrame, grids: Grids) -> DataFrame:
    """Return one row per zone and grid ``crs``, with the geometry reprojected to that CRS."""
    target_crs = (
        GRID_SYSTEMS if isinstance(grids, DataFrame) else {grid.crs for grid in grids}
    )
    geometries = {
        crs: transform_points("geometry", project)
        for crs, project in GRID_SYSTEMS.items()
        if project and crs in target_crs
    }
    zones = zones.withColumn(
        "crs", explode(lit(sorted(target_crs)).cast("array<string>"))
    )
    return (
        zones.withColumn("geometry", lookup(col("crs"), geometries, col("geometry")))
        if geometries
        else zones
    )


def with_intersecting_grids(
    shapes: DataFrame, grids: Grids, west: str, east: str, south: str, north: str
) -> DataFrame:
    """Join each shape to the grids with the same ``crs`` that intersect its bounding box, as the struct ``grid``."""
    grid = Grid.from_struct(col("grid"))
    grid_east = grid.x_at(grid.nx)
    grid_south = grid.y_at(grid.ny)
    intersects = (
        (col(west) <= grid_east) & (col(east) >= grid.x0) & (col(south) <= grid.y0)
    )
    intersects &= (col(north) >= grid_south) & (col("crs") == grid.crs)
    if not isinstance(grids, DataFrame):
        return shapes.withColumn("grid", explode(grid_array(grids))).filter(intersects)

    grids_df = grids.select(struct("*").alias("grid"))
    extent_aggs = F.min(grid_south), F.max(grid.y0), avg(grid.y0 - grid_south)
    stats_by_crs = {
        crs: stats
        for crs, *stats in grids_df.groupBy(grid.crs).agg(*extent_aggs).collect()
    }

    def band_index(crs: Column, y: Column) -> Column:
        index_by_crs = {
            crs_name: (clamp(y, min_y, max_y) - min_y)
            / max(avg_height, (max_y - min_y) / _NUM_BANDS)
            for crs_name, (min_y, max_y, avg_height) in stats_by_crs.items()
        }
        return floor(lookup(crs, index_by_crs))

    shape_crs = col("crs")
    grids_df = grids_df.withColumn(
        "belt",
        explode_range(band_index(grid.crs, grid_south), band_index(grid.crs, grid.y0)),
    )
    grids_df = materialize_for_join(grids_df.select("grid.*", "belt")).select(
        struct(*Grid._fields).alias("grid"), "belt"
    )
    banded_shapes = shapes.withColumn(
        "belt",
        explode_range(
            band_index(shape_crs, col(south)), band_index(shape_crs, col(north))
        ),
    )
    is_first_shared_band = col("belt") == band_index(
        shape_crs, greatest(south, grid_south)
    )
    return (
        banded_shapes.join(grids_df, "belt")
        .filter(intersects & is_first_shared_band)
        .drop("belt")
    )


def crop_cells(cells: DataFrame, grids: Grids, zones: DataFrame) -> DataFrame:
    """Keep the cells that overlap the zones' bounding box with positive area.

    For inlined grids, the bounding box becomes literal index bounds, which Spark pushes down to the scan.
    """
    points = reproject_zones(zones, grids).select(
        "crs", explode(flatten(flatten("geometry"))).alias("point")
    )
    x, y = get("point", 0), get("point", 1)
    bounds = (
        points.filter(F.abs(x) + F.abs(y) < math.inf)
        .groupBy("crs")
        .agg(F.min(x), F.max(x), F.min(y), F.max(y))
    )
    bboxes = {
        crs: bbox
        for crs, *bbox in bounds.collect()
        if bbox[0] < bbox[1] and bbox[2] < bbox[3]
    }

    def overlaps_bbox(grid: Grid, crs: str) -> Column:
        (west, east, south, north), cx, cy = map(lit, bboxes[crs]), col("cx"), col("cy")
        start_cx, end_cx = (
            clamp(grid.columns_to(edge), 0, grid.nx) for edge in (west, east)
        )
        start_cy, end_cy = (
            clamp(grid.rows_to(edge), 0, grid.ny) for edge in (north, south)
        )
        return (
            (cx >= floor(start_cx))
            & (cx < ceil(end_cx))
            & (cy >= floor(start_cy))
            & (cy < ceil(end_cy))
        )

    predicate = lit(False)
    if isinstance(grids, DataFrame):
        for crs in bboxes:
            predicate |= (col("grid.crs") == crs) & overlaps_bbox(
                Grid.from_struct(col("grid")), crs
            )
        return with_grid(cells, grids).filter(predicate).select(*cells.columns)
    for grid in grids:
        if grid.crs in bboxes:
            predicate |= (col("grid_id") == grid.grid_id) & overlaps_bbox(
                grid, grid.crs
            )
    return cells.filter(predicate)
