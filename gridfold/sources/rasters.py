"""Decode delivered NetCDF rasters into DataFrame rows.

Python only splits each file into slabs: a few rows of one layer, stored as arrays. Slabs are compact enough to cache
and shuffle, and Spark explodes them into cells and maps those to grid indices natively.
A large loose file is read by multiple tasks, each decoding one split (``share``) of its slabs.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from itertools import islice
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    size,
    substring_index,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridfold.functions.cells import Grid
from gridfold.functions.dates import month_start
from gridfold.functions.values import lookup, nan_to_null
from gridfold.runtime import get_shuffle_partitions, register_pickle_by_value
from gridfold.sources.inbox import may_have_loose_files
from gridfold.sources.loose_files import LazyFileBytes
from gridfold.sources.netcdf import Raster, UnreadableRasterError, open_raster

register_pickle_by_value(__name__)

# Maps each delivery folder to the grid its rasters use.
GRID_ID_BY_FOLDER = {"weather": "weather", "projections": "projection"}

MAX_SLAB_CELLS = 65_536
SHARE_BYTES = 32 * 1024 * 1024
_BATCH_ROWS = 128

_SLAB_SCHEMA = "layer int, date date, latitudes array<double>, longitudes array<double>, values array<double>"
_SUMMARY_SCHEMA = (
    "layers int, cells bigint, first_date date, last_date date, missing_values bigint"
)


def select_raster_files(inbox: DataFrame, *folders: str) -> DataFrame:
    """Select the NetCDF files at any depth under the given folders, excluding sidecars and derived rasters."""
    path = col("path")
    in_folder = reduce(or_, (path.startswith(f"{folder}/") for folder in folders))
    return inbox.where(
        in_folder & path.endswith(".nc") & ~path.contains("/derived")
    ).drop("modified_at")


def summarise_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its ``status`` and, if ``ok``, its dimensions, date range and missing value count."""
    split_summaries = _read_rasters(files, _summarise_raster, _SUMMARY_SCHEMA)
    return split_summaries.groupBy(*split_summaries.columns[:-1]).agg(
        F.sum("missing_values").alias("missing_values")
    )


def decode_slabs(files: DataFrame, most_cells: int = MAX_SLAB_CELLS) -> DataFrame:
    """Decode readable files into slabs, and emit one row with only ``path`` and ``status`` per unreadable file.

    A large file's slabs are spread across partitions, but each cell's days within a month stay in the same partition.
    """
    slabs = _read_rasters(
        files, partial(_iter_slabs, most_cells=most_cells), _SLAB_SCHEMA
    )
    return slabs.repartition("path", month_start("date"), get("latitudes", 0))


def select_unreadable_files(slabs: DataFrame) -> DataFrame:
    """Return the ``path`` and failure ``reason`` of each file that could not be decoded."""
    return slabs.where("status != 'ok'").selectExpr("path", "status AS reason")


def explode_slabs(slabs: DataFrame, grids: Sequence[Grid]) -> DataFrame:
    """Explode slabs into one row per cell, with ``grid_id``, ``cx``, ``cy`` and ``value``.

    Grid indices are computed once per axis rather than per cell. They are null if the folder's grid is undefined.
    """
    col_indices = row_indices = lit(None).cast("array<int>")
    longitudes = expr("transform(longitudes, x -> if(x > 180, x - 360, x))")
    for grid in grids:
        on_grid = col("grid_id") == grid.grid_id
        col_indices = when(
            on_grid, transform(longitudes, grid.column_containing)
        ).otherwise(col_indices)
        row_indices = when(
            on_grid, transform("latitudes", grid.row_containing)
        ).otherwise(row_indices)
    return (
        slabs.withColumn(
            "grid_id", lookup(substring_index("path", "/", 1), GRID_ID_BY_FOLDER)
        )
        .withColumns(
            {"columns": col_indices, "rows": row_indices, "width": size("longitudes")}
        )
        .select("*", posexplode("values").alias("place", "value"))
        .withColumns(
            {
                "cx": expr("get(columns, place % width)"),
                "cy": expr("get(rows, int(place div width))"),
                "value": nan_to_null("value"),
            }
        )
        .drop(
            "status",
            "latitudes",
            "longitudes",
            "values",
            "columns",
            "rows",
            "width",
            "place",
        )
    )


def _read_rasters(
    files: DataFrame,
    to_rows: Callable[[Raster, int, int], Iterator[dict]],
    columns: str,
) -> DataFrame:
    schema = StructType.fromDDL(f"path string, status string, {columns}")
    arrow_schema = to_arrow_schema(schema)
    if may_have_loose_files(files):
        loose_df = files.where("root IS NOT NULL").withColumn(
            "shares", expr(f"bytes div {SHARE_BYTES} + 1")
        )
        loose_df = loose_df.withColumn(
            "share", explode(expr("sequence(0L, shares - 1)"))
        )
        loose_df = loose_df.repartition(
            get_shuffle_partitions(files.sparkSession), "path", "share"
        )
        files = loose_df.unionByName(
            files.where("root IS NULL").withColumns({"shares": lit(1), "share": lit(0)})
        )

    def decode_file(
        path: str,
        content: bytes,
        root: str | None = None,
        share: int = 0,
        shares: int = 1,
    ) -> Iterator[dict]:
        try:
            raster = open_raster(LazyFileBytes(root, path) if root else content)
            yield from (
                {"path": path, "status": "ok", **row}
                for row in to_rows(raster, share, shares)
            )
        except UnreadableRasterError as error:
            if share == 0:
                yield {"path": path, "status": str(error)}

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in decode_file(**file)
        )
        while chunk := list(islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return files.drop("bytes").mapInArrow(decode_batches, schema)


def _iter_slabs(
    raster: Raster, share: int, shares: int, most_cells: int = MAX_SLAB_CELLS
) -> Iterator[dict]:
    rows_per_slab = max(most_cells // max(len(raster.longitudes), 1), 1)
    start_rows = range(0, len(raster.latitudes), rows_per_slab)
    num_slabs = len(raster.dates) * len(start_rows)
    for slab_index in range(
        num_slabs * share // shares, num_slabs * (share + 1) // shares
    ):
        layer = slab_index // len(start_rows)
        start_row = start_rows[slab_index % len(start_rows)]
        row_slice = slice(start_row, start_row + rows_per_slab)
        yield {
            "layer": layer + 1,
            "date": raster.dates[layer],
            "latitudes": raster.latitudes[row_slice],
            "longitudes": raster.longitudes,
            "values": raster.data.unpack(layer, row_slice).ravel(),
        }


def _summarise_raster(raster: Raster, share: int, shares: int) -> Iterator[dict]:
    yield {
        "layers": len(raster.dates),
        "cells": len(raster.latitudes) * len(raster.longitudes),
        "first_date": min(raster.dates, default=None),
        "last_date": max(raster.dates, default=None),
        "missing_values": sum(
            np.isnan(slab["values"]).sum()
            for slab in _iter_slabs(raster, share, shares)
        ),
    }
