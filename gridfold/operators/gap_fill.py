"""Gap filling for images by propagating values inward from the gap edges.

Values propagate one pixel per step, so a tile with a halo of ``steps_per_pass`` pixels can run that many steps
independently and still be exact. Deeper gaps need further passes, which process only the unfilled pixels and
those filled in the last step, since no other pixel can be adjacent to an unfilled one.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, sequence

from gridfold.runtime import (
    materialize,
    materialize_for_join,
    register_pickle_by_value,
    union_all,
)

register_pickle_by_value(__name__)

_FILLED_SCHEMA = "scene_id bigint, cx int, cy int, value double, step int"


def fill_gaps(
    pixels: DataFrame, tile_size: int = 512, steps_per_pass: int = 48
) -> DataFrame:
    """Fill the pixels (``scene_id``, ``cx``, ``cy``) whose ``value`` is null, and return only those.

    In each step, every unfilled pixel takes the mean of its known 4-connected neighbours, if any. ``step`` is the
    1-based step in which a pixel was filled. Both ``step`` and ``value`` stay null if no known pixel is reachable.
    """
    results = []
    steps_done = 0
    while True:
        gaps = materialize(
            _fill_tiles(
                pixels,
                tile_size,
                range(steps_done + 1, steps_done + steps_per_pass + 1),
            )
        )
        steps_done += steps_per_pass

        frontier = gaps.filter(col("step") == steps_done)
        if frontier.isEmpty():
            return union_all([*results, gaps])
        unfilled = gaps.filter("step IS NULL")
        active_scenes = materialize_for_join(frontier.select("scene_id").distinct())
        results += [
            gaps.filter("step IS NOT NULL"),
            unfilled.join(active_scenes, "scene_id", "left_anti"),
        ]
        pixels = frontier.unionByName(
            unfilled.join(active_scenes, "scene_id", "left_semi")
        )


def _fill_tiles(pixels: DataFrame, tile_size: int, steps: range) -> DataFrame:
    def fill(tile_pixels: pa.Table) -> pa.Table:
        return _fill_tile(tile_pixels, tile_size, steps)

    tiles = pixels.select("scene_id", "cx", "cy", "value")
    for axis in ("cx", "cy"):
        first_tile, last_tile = (
            expr(f"int(floor(({axis} {sign} {len(steps)}L) / {tile_size}))")
            for sign in "-+"
        )
        tiles = tiles.withColumn(
            f"tile_{axis}", explode(sequence(first_tile, last_tile))
        )
    return tiles.groupBy("scene_id", "tile_cx", "tile_cy").applyInArrow(
        fill, _FILLED_SCHEMA
    )


def _fill_tile(pixels: pa.Table, tile_size: int, steps: range) -> pa.Table:
    """Run the given fill steps on a tile and its halo, and return the initially null pixels, excluding the halo."""
    tile_cx = pixels["tile_cx"][0].as_py()
    tile_cy = pixels["tile_cy"][0].as_py()
    cx = pixels["cx"].to_numpy()
    cy = pixels["cy"].to_numpy()
    has_value = pixels["value"].is_valid().to_numpy()

    # Build a flat raster with one pixel of padding, so all four neighbours of every pixel are in bounds.
    width = int(np.ptp(cx)) + 3
    flat_indices = (cy - cy.min() + 1) * width + (cx - cx.min() + 1)
    neighbour_offsets = np.array([-width, -1, 1, width])
    size = (int(np.ptp(cy)) + 3) * width
    values = np.zeros(size)
    fill_step = np.zeros(size, np.int32)
    known = np.zeros(size, bool)
    unfilled = np.zeros(size, bool)
    values[flat_indices], known[flat_indices], unfilled[flat_indices] = (
        pixels["value"].fill_null(0.0).to_numpy(),
        has_value,
        ~has_value,
    )

    frontier = flat_indices[~has_value]
    frontier = frontier[known[frontier[:, None] + neighbour_offsets].any(axis=1)]
    for step in steps:
        if not frontier.size:
            break
        neighbours = frontier[:, None] + neighbour_offsets
        values[frontier] = values[neighbours].sum(axis=1) / known[neighbours].sum(
            axis=1
        )
        known[frontier], unfilled[frontier], fill_step[frontier] = True, False, step
        frontier = np.unique(neighbours[unfilled[neighbours]])

    is_tile_gap = (
        ~has_value & (cx // tile_size == tile_cx) & (cy // tile_size == tile_cy)
    )
    gap_indices = flat_indices[is_tile_gap]
    return (
        pixels.select(["scene_id", "cx", "cy"])
        .filter(is_tile_gap)
        .append_column(
            "value", pa.array(values[gap_indices], mask=unfilled[gap_indices])
        )
        .append_column(
            "step", pa.array(fill_step[gap_indices], mask=unfilled[gap_indices])
        )
    )
