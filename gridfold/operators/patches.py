"""Connected-component labelling for pixel patches of any size.

Pixels are partitioned into square tiles and connected within each tile. A fragment that touches its tile's
border moves on to the next level, whose tiles are ``fan_in`` times as wide, as one summary row holding only
its border pixels. A task therefore processes at most one tile of pixels or the borders of ``fan_in * fan_in``
tiles, even if one patch covers the whole image, and the number of levels is logarithmic in the image width
regardless of patch shape.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from gridfold.runtime import materialize, register_pickle_by_value, union_all

register_pickle_by_value(__name__)

# A patch fragment: its first pixel, its summary statistics, and its pixels on the tile border (rim_cx, rim_cy).
_FRAGMENT_SCHEMA = (
    "scene_id bigint, cx int, cy int, pixels bigint, total double, min_cx int, max_cx int, max_cy int, "
    "rim_cx array<int>, rim_cy array<int>"
)
_SUMMARY_REDUCERS = {
    "pixels": np.add,
    "total": np.add,
    "min_cx": np.minimum,
    "max_cx": np.maximum,
    "max_cy": np.maximum,
}


def find_connected_patches(
    pixels: DataFrame, tile_size: int = 256, fan_in: int = 16
) -> DataFrame:
    """Summarise each 4-connected component of pixels (``scene_id``, ``cx``, ``cy``, ``value``).

    A patch is identified by its first pixel in row-major order. It has a pixel count (``pixels``), the sum of
    its values (``total``), and the bounds ``min_cx``, ``max_cx`` and ``max_cy``.
    """
    min_index, max_index = pixels.agg(
        F.min(least("cx", "cy")), F.max(greatest("cx", "cy"))
    ).first()
    origin = min_index or 0
    width = (max_index or 0) - (min_index or 0) + 1
    fragments = pixels.select("scene_id", "cx", "cy", "value")
    completed = []
    while True:
        fragments = _merge_within_tiles(fragments, origin, tile_size)
        if tile_size >= width:
            return union_all([*completed, fragments]).drop("rim_cx", "rim_cy")
        fragments = materialize(fragments)
        completed.append(fragments.filter("size(rim_cx) = 0"))
        fragments = fragments.filter("size(rim_cx) > 0")
        tile_size *= fan_in


def _merge_within_tiles(fragments: DataFrame, origin: int, tile_size: int) -> DataFrame:
    def merge_tile(tile_fragments: pa.Table) -> pa.Table:
        return _merge_fragments(tile_fragments, origin, tile_size)

    tile_columns = {
        f"tile_{axis}": expr(f"({axis} - ({origin}L)) div {tile_size}L")
        for axis in ("cx", "cy")
    }
    return (
        fragments.withColumns(tile_columns)
        .groupBy("scene_id", *tile_columns)
        .applyInArrow(merge_tile, _FRAGMENT_SCHEMA)
    )


def _merge_fragments(fragments: pa.Table, origin: int, tile_size: int) -> pa.Table:
    """Merge a tile's fragments whose border pixels are adjacent. A raw pixel is a fragment that is its own border."""
    cx = fragments["cx"].to_numpy()
    cy = fragments["cy"].to_numpy()
    if "value" in fragments.column_names:
        fragment_ids, border_cx, border_cy = np.arange(len(cx)), cx, cy
        summary = dict(
            zip(
                _SUMMARY_REDUCERS,
                (np.ones(len(cx), np.int64), fragments["value"].to_numpy(), cx, cx, cy),
            )
        )
    else:
        fragment_ids = np.repeat(
            np.arange(len(cx)), pc.list_value_length(fragments["rim_cx"]).to_numpy()
        )
        border_cx, border_cy = (
            pc.list_flatten(fragments[name]).to_numpy() for name in ("rim_cx", "rim_cy")
        )
        summary = {name: fragments[name].to_numpy() for name in _SUMMARY_REDUCERS}

    x, y = (
        (index.astype(np.int64) - origin) % tile_size
        for index in (border_cx, border_cy)
    )
    edges = fragment_ids[
        np.concatenate([_adjacent_pairs(x, y), _adjacent_pairs(y, x)], axis=1)
    ]
    labels = _label_components(len(cx), edges)

    order = np.lexsort((cx, cy, labels))
    starts = np.flatnonzero(np.diff(labels[order], prepend=-1))
    border_indices = np.flatnonzero(
        (np.minimum(x, y) == 0) | (np.maximum(x, y) == tile_size - 1)
    )
    border_indices = border_indices[np.argsort(labels[fragment_ids[border_indices]])]
    offsets = np.searchsorted(
        labels[fragment_ids[border_indices]], np.arange(len(starts) + 1)
    ).astype(np.int32)
    return pa.table(
        {
            **{
                name: fragments[name].take(order[starts])
                for name in ("scene_id", "cx", "cy")
            },
            **{
                name: reducer.reduceat(summary[name][order], starts)
                for name, reducer in _SUMMARY_REDUCERS.items()
            },
            "rim_cx": pa.ListArray.from_arrays(offsets, border_cx[border_indices]),
            "rim_cy": pa.ListArray.from_arrays(offsets, border_cy[border_indices]),
        }
    )


def _adjacent_pairs(
    axis_coords: np.ndarray, cross_axis_coords: np.ndarray
) -> np.ndarray:
    """Return a (2, n) array with the index pairs of points that are adjacent along one axis."""
    order = np.lexsort((axis_coords, cross_axis_coords))
    is_adjacent = (np.diff(cross_axis_coords[order]) == 0) & (
        np.diff(axis_coords[order]) == 1
    )
    return np.stack([order[:-1][is_adjacent], order[1:][is_adjacent]])


def _label_components(num_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label connected components from 0, using union-find with path compression and the lowest node as root."""
    parent = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return np.unique(parent, return_inverse=True)[1]
