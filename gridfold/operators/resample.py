"""Resampling between grids whose cells need not be aligned."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, format_string, lit, raise_error, when

from gridfold.catalog import RESOLUTION_GRIDS
from gridfold.functions.cells import Grid, explode_range
from gridfold.functions.values import lookup
from gridfold.operators.grids import (
    Grids,
    get_grids_by_id,
    get_referenced_grids,
    with_grid,
)
from gridfold.operators.imagery import ImageCollection
from gridfold.runtime import union_all


def get_target_grid(grids: DataFrame, grid_id: str) -> Grid:
    """Return the grid with the given ID, or an empty grid if it isn't defined."""
    return next(
        iter(get_grids_by_id(grids, grid_id)), Grid(grid_id, 0.0, 0.0, 1.0, 1.0, 0, 0)
    )


def resample_to_extraction_grid(
    collection: ImageCollection, grids: DataFrame
) -> ImageCollection:
    """Mask the images and resample each to the grid for its product's resolution.

    Images on a finer grid are downsampled by averaging; all others are sampled at the target cell centres.
    """
    grid_id_by_product = {
        product.name: RESOLUTION_GRIDS[product.metres]
        for product in collection.products
    }
    target_id = lookup(col("product"), grid_id_by_product)
    pixel_key = ("scene_id", "cx", "cy")
    masked = collection.masked_pixels()
    bands = sorted(
        {band.lower() for product in collection.products for band in product.bands}
    )
    source_grids = get_referenced_grids(grids, collection.scenes)
    parts = []
    for grid_id in sorted(set(grid_id_by_product.values())):
        pixels = with_grid(masked.filter(target_id == grid_id), source_grids)
        target = get_target_grid(grids, grid_id)
        is_finer = col("grid.dx") < target.dx
        finer_pixels = pixels.filter(is_finer).drop("grid")
        other_pixels = pixels.filter(~is_finer).drop("grid")
        remapped = to_containing_cells(finer_pixels, source_grids, target)
        parts.append(
            remapped.groupBy(*pixel_key).agg(*(avg(band).alias(band) for band in bands))
        )
        parts.append(
            to_contained_cells(other_pixels, source_grids, target).select(
                *pixel_key, *bands
            )
        )
    resampled = union_all(parts).withColumn("qa", lit(0))
    return ImageCollection(
        resampled,
        collection.scenes.withColumn("grid_id", target_id),
        collection.products,
    )


def to_containing_cells(cells: DataFrame, grids: Grids, target: Grid) -> DataFrame:
    """Map each row to the target cell that contains its source cell's centre, ready for aggregation.

    Rows outside either grid are dropped.
    """
    cells, source = _with_source_grid(cells, grids, target)
    cx, cy = col("cx"), col("cy")
    remapped = cells.withColumns(
        {
            "grid_id": lit(target.grid_id),
            "cx": target.column_containing(source.x_at(cx + 0.5)),
            "cy": target.row_containing(source.y_at(cy + 0.5)),
        }
    )
    return remapped.filter(target.has_cell(cx, cy)).drop("grid")


def to_contained_cells(cells: DataFrame, grids: Grids, target: Grid) -> DataFrame:
    """Explode each row to every target cell whose centre lies in its source cell, without interpolation."""
    cells, source = _with_source_grid(cells, grids, target)
    cx, cy = col("cx"), col("cy")
    bounds = {
        "first_cx": target.columns_west_of(source.x_at(cx)),
        "last_cx": target.columns_west_of(source.x_at(cx + 1)) - 1,
        "first_cy": target.rows_north_of(source.y_at(cy)),
        "last_cy": target.rows_north_of(source.y_at(cy + 1)) - 1,
    }
    return (
        cells.withColumns({**bounds, "grid_id": lit(target.grid_id)})
        .withColumn("cy", explode_range(col("first_cy"), col("last_cy")))
        .withColumn("cx", explode_range(col("first_cx"), col("last_cx")))
        .filter(target.has_cell(cx, cy))
        .drop("grid", *bounds)
    )


def _with_source_grid(
    cells: DataFrame, grids: Grids, target: Grid
) -> tuple[DataFrame, Grid]:
    """Keep rows within the extent of a known grid. The job fails if that grid's CRS differs from the target's."""
    source = Grid.from_struct(col("grid"))
    crs_error = raise_error(
        format_string("Can't resample from %s to %s", source.crs, lit(target.crs))
    )
    return (
        with_grid(cells, grids).filter(
            when(source.crs != target.crs, crs_error).otherwise(True)
        ),
        source,
    )
