"""Spatial join between grid cells and zones, implemented as an equi-join on strips of grid rows."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    when,
)

from gridfold.functions.cells import explode_range
from gridfold.operators.grids import Grids
from gridfold.operators.spans import centre_spans, coverage_spans, span_length
from gridfold.runtime import (
    get_shuffle_partitions,
    repartition_by_bucket,
    fits_broadcast,
    with_join_hint,
    materialize,
    materialize_with_metrics,
    row_bytes,
)
from gridfold.schemas import ZONE_KEY

MAX_STRIP_WIDTH = 256

# Strips are widened when the extra index rows from long spans would exceed both this limit and twice the span count.
_MAX_EXTRA_INDEX_ROWS = 200_000

# A shuffle join partitions by tiles of 2 ** _TILE_SHIFT cells per side, targeting these index bytes or rows per task.
_TILE_SHIFT = 6
_BUCKET_BYTES = 64 * 1024 * 1024
_BUCKET_ROWS = 4_000_000

# Skewed tiles are salted by these columns, into enough slices that each task receives several.
_LAYER_COLUMNS = ("scene_id", "file_id", "variable", "date")
_SLICES_PER_BUCKET = 4


class _StripLayout(NamedTuple):
    """Bounding box of the spans matching ``on_grid``, in strips of ``2 ** shift`` cells numbered from ``first``."""

    on_grid: Column
    min_cx: int
    max_cx: int
    min_cy: int
    max_cy: int
    shift: int
    first: int

    @property
    def per_row(self) -> int:
        return ((self.max_cx - self.min_cx) >> self.shift) + 1

    @property
    def end(self) -> int:
        return self.first + self.per_row * (self.max_cy - self.min_cy + 1)

    def has_cell(self) -> Column:
        """Return whether ``cx`` and ``cy`` are inside the bounding box."""
        return expr(
            f"cx >= {self.min_cx} AND cx <= {self.max_cx} AND cy >= {self.min_cy} AND cy <= {self.max_cy}"
        )

    def number(self, x_col: str) -> Column:
        """Return the id of the strip containing ``x_col`` in grid row ``cy``."""
        row_offset = f"cy - {self.min_cy}"
        strip_offset = f"({x_col} - {self.min_cx}) >> {self.shift}"
        return expr(
            f"{self.first}L + ({row_offset}) * {self.per_row}L + ({strip_offset})"
        )

    def tile(self) -> Column:
        """Return a hash of the tile containing ``strip``."""
        tile_y = f"((strip - {self.first}L) div {self.per_row}) >> {_TILE_SHIFT}"
        tile_x = f"((strip - {self.first}L) % {self.per_row}) >> {max(_TILE_SHIFT - self.shift, 0)}"
        return expr(f"hash({self.first}L, {tile_y}, {tile_x})")


class ZoneIndex:
    """Spatial index of zone spans, materialized once and joinable to any DataFrame with cell coordinates.

    Grid rows are split into numbered strips about twice as wide as a typical span. A cell is compared only with
    the spans in its own strip, and a long span is indexed under every strip it crosses. The join key is a
    location rather than a zone or an image, so a very large zone or image does not create a hot key.

    A small index is broadcast, which avoids shuffling the cells. With a large index, both sides are shuffled
    by tile, which co-locates neighbouring cells so that most of a zone is aggregated within one task.
    A skewed tile, as in a long archive, is salted by layer, and its spans are replicated for each slice.
    """

    def __init__(self, spans: DataFrame, grids: Grids):
        # With few grids, each gets its own strip layout. With many, they share one and grid_id is added to the join key.
        has_many_grids = isinstance(grids, DataFrame)
        self._keys = ["strip", "grid_id"] if has_many_grids else ["strip"]
        grid_filters = (
            [lit(True)]
            if has_many_grids
            else [col("grid_id") == grid.grid_id for grid in grids]
        )
        metric_exprs = {
            f"grid_{i}": _span_stats(grid_filter)
            for i, grid_filter in enumerate(grid_filters)
        }
        self.spans, metrics = materialize_with_metrics(
            spans, row_bytes=F.max(row_bytes(spans)), **metric_exprs
        )
        self._strips: list[_StripLayout] = []
        self._size_in_bytes = first_strip = 0
        for grid_filter, name in zip(grid_filters, metric_exprs):
            span_count, cell_count, mean_log_length, *bbox = metrics[name]
            if span_count:
                width = max(
                    2 * 2**mean_log_length,
                    cell_count / max(2 * span_count, _MAX_EXTRA_INDEX_ROWS),
                )
                shift = round(math.log2(min(width, MAX_STRIP_WIDTH)))
                max_index_rows = min(cell_count, 2 * span_count + (cell_count >> shift))
                self._size_in_bytes += max_index_rows * metrics["row_bytes"]
                self._strips.append(
                    _StripLayout(grid_filter, *bbox, shift, first_strip)
                )
                first_strip = self._strips[-1].end

    @classmethod
    def by_centre(cls, zones: DataFrame, grids: Grids) -> "ZoneIndex":
        """Build an index that matches each cell to every zone containing its centre."""
        return cls(centre_spans(zones, grids), grids)

    @classmethod
    def by_coverage(cls, zones: DataFrame, grids: Grids) -> "ZoneIndex":
        """Build an index that matches each cell to every overlapping zone, with the covered fraction as ``weight``."""
        return cls(coverage_spans(zones, grids), grids)

    def attach(self, cells: DataFrame) -> DataFrame:
        """Inner join rows with ``grid_id``, ``cx`` and ``cy`` to each matching zone, adding the zone's columns."""
        return self._join(cells, "inner")

    def within(self, cells: DataFrame) -> DataFrame:
        """Keep the rows that are in any zone."""
        return self._join(cells, "left_semi")

    def shared_cells(self, zone_type: str) -> DataFrame:
        """Count the cells that each zone of one type (``own_id``) shares with each zone of another type.

        Spans are intersected directly, without exploding them into cells. A pair that matches in several strips
        is counted only in the strip where its overlap starts.
        """
        indexed_spans = self._listed_spans()
        own_spans = indexed_spans.filter(col("zone_type") == zone_type).selectExpr(
            *self._keys, "id AS own_id", "cx_lo AS own_lo", "cx_hi AS own_hi"
        )
        return (
            indexed_spans.filter(col("zone_type") != zone_type)
            .join(with_join_hint(own_spans, self._size_in_bytes), self._keys)
            .withColumns(
                {
                    "cx_lo": greatest("cx_lo", "own_lo"),
                    "cx_hi": least("cx_hi", "own_hi"),
                }
            )
            .filter((span_length() > 0) & (self._strip_of("cx_lo") == col("strip")))
            .groupBy("own_id", *ZONE_KEY)
            .agg(F.sum(span_length()).alias("shared_cells"))
        )

    def _join(self, cells: DataFrame, how: str) -> DataFrame:
        # The bounding box filter uses literals, so it is pushed down to the scan even through an aggregation by cell.
        bbox_filters = [layout.on_grid & layout.has_cell() for layout in self._strips]
        cells = cells.filter(reduce(or_, bbox_filters, lit(False))).withColumn(
            "strip", self._strip_of("cx")
        )
        spans = self._listed_spans().drop(*{"grid_id", "cy"} - set(self._keys))
        if fits_broadcast(self._size_in_bytes):
            join_keys, spans = self._keys, broadcast(spans)
        else:
            join_keys, (cells, spans) = [*self._keys, "bucket"], self._by_tile(
                cells, spans
            )
        span_keys = {key: f"span_{key}" for key in join_keys}
        join_condition = expr(
            " AND ".join(
                [*map(" = ".join, span_keys.items()), "cx >= cx_lo", "cx <= cx_hi"]
            )
        )
        joined = cells.join(spans.withColumnsRenamed(span_keys), join_condition, how)
        return joined.drop(*join_keys, *span_keys.values(), "cx_lo", "cx_hi")

    def _by_tile(
        self, cells: DataFrame, spans: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Co-partition both sides for a shuffled hash join that builds on the spans, so the cells need no sort."""
        tile = coalesce(
            *(when(col("strip") < layout.end, layout.tile()) for layout in self._strips)
        )
        cells, spans = (
            df.withColumn("tile", tile.cast("bigint")) for df in (cells, spans)
        )
        tile_counts = cells.groupBy("tile").count()
        tile_counts, metrics = materialize_with_metrics(
            tile_counts, rows=F.sum("count"), size=F.sum(row_bytes(tile_counts))
        )
        row_count = metrics["rows"] or 1
        num_buckets = max(
            get_shuffle_partitions(spans.sparkSession),
            self._size_in_bytes // _BUCKET_BYTES,
            row_count // _BUCKET_ROWS,
        )
        target_slices = ceil(
            col("count") / row_count * num_buckets * _SLICES_PER_BUCKET
        )
        tile_slices = tile_counts.select(
            "tile", least(target_slices, lit(num_buckets)).alias("slices")
        )
        # Safe to broadcast: fewer than _SLICES_PER_BUCKET tiles per bucket can be large enough to have multiple slices.
        cells = cells.join(
            broadcast(tile_slices.filter("slices > 1")), "tile", "left"
        ).fillna({"slices": 1})
        # Without a hint, Spark would estimate the spans' size from their source geometries and broadcast them all.
        spans = materialize(
            spans.join(with_join_hint(tile_slices, metrics["size"] or 0), "tile")
        )
        layer_hash = F.hash(
            lit(0), *(name for name in _LAYER_COLUMNS if name in cells.columns)
        )
        cells = cells.withColumn("slice", pmod(layer_hash, "slices"))
        spans = spans.withColumn("slice", explode_range(lit(0), col("slices") - 1))
        cells, spans = (
            repartition_by_bucket(df, expr("tile + slice"), num_buckets)
            for df in (cells, spans)
        )
        return cells.drop("tile", "slice", "slices"), spans.drop(
            "tile", "slice", "slices"
        ).hint("shuffle_hash")

    def _strip_of(self, x_col: str) -> Column:
        """Return the strip id of ``x_col`` in row ``cy``. Non-nullable, so joins don't recompute it for a null check."""
        strip_ids = [
            when(layout.on_grid, layout.number(x_col)) for layout in self._strips
        ]
        return coalesce(*strip_ids, lit(-1).cast("bigint"))

    def _listed_spans(self) -> DataFrame:
        return self.spans.withColumn(
            "strip", explode(sequence(self._strip_of("cx_lo"), self._strip_of("cx_hi")))
        )


def fill_missing_zones(
    stats: DataFrame, zones: DataFrame, layers: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return a row for every zone and layer, with null statistics where the zone had no cells to aggregate.

    Zones and their statistics are co-partitioned, so the rows are generated across all executors with no further
    shuffle. The number of layers grows with the time range, not the area. Depending on their measured size, the
    layers are either broadcast or replicated per bucket.
    """
    num_buckets = get_shuffle_partitions(zones.sparkSession)
    zone_hash = F.hash(*(name for name in on if name in zones.columns))
    zones, stats = (
        repartition_by_bucket(
            df.withColumn("hash", zone_hash), col("hash"), num_buckets
        )
        for df in (zones, stats)
    )
    layers, metrics = materialize_with_metrics(layers, size=F.sum(row_bytes(layers)))
    if fits_broadcast(metrics["size"] or 0):
        # All buckets share one broadcast copy, and joining it on a dummy key preserves their partitioning.
        broadcast_layers = broadcast(
            layers.withColumn("copy", explode_range(lit(0), lit(0)))
        )
        zone_layers = zones.join(
            broadcast_layers, col("bucket") % 1 == col("copy")
        ).drop("copy")
    else:
        replicated_layers = layers.withColumn(
            "bucket", explode_range(lit(0), lit(num_buckets - 1))
        )
        zone_layers = zones.join(
            repartition_by_bucket(replicated_layers, col("bucket"), num_buckets).hint(
                "merge"
            ),
            "bucket",
        )
    return zone_layers.join(stats.hint("merge"), ["hash", "bucket", *on], "left").drop(
        "hash", "bucket"
    )


def _span_stats(grid_filter: Column) -> Column:
    """Aggregate a grid's spans into their count, total cells, mean log2 length and bounding box."""
    length = when(grid_filter, span_length())
    cx_lo, cx_hi, cy = (
        when(grid_filter, col(name)) for name in ("cx_lo", "cx_hi", "cy")
    )
    bbox = F.min(cx_lo), F.max(cx_hi), F.min(cy), F.max(cy)
    return struct(count(length), F.sum(length), avg(log2(length)), *bbox)
