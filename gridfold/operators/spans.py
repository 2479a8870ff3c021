"""Rasterise zone outlines into spans: runs of cells ``cx_lo`` to ``cx_hi`` within one row ``cy`` of a grid.

No point-in-polygon tests are needed. Each edge is split at the grid rows it crosses, and a scanline sweep along
each row of a zone turns the crossings into spans. Work and output therefore scale with a zone's perimeter
rather than its area, and the largest group is one row of one zone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lead,
    posexplode,
    row_number,
    size,
    when,
)

from gridfold.functions.cells import Grid, clamp, explode_range
from gridfold.operators.grids import Grids, reproject_zones, with_intersecting_grids
from gridfold.schemas import ZONE_KEY

# Coverage fractions this close to 0 or 1 are treated as rounding noise.
SHARE_TOLERANCE = 1e-9

# The grid row comes first because sorts compare their first column fastest.
_ZONE_ROW_KEY = ("cy", "id", "zone_type", "grid_id")

# A ring's edges. The last point is connected to the first, which closes any open ring.
_RING_EDGES_SQL = """
    transform(ring, (point, i) -> named_struct(
        'x1', get(point, 0), 'y1', get(point, 1),
        'x2', get(ring[(i + 1) % size(ring)], 0), 'y2', get(ring[(i + 1) % size(ring)], 1)))
"""

# 1 for a counterclockwise ring and -1 for a clockwise one, by the shoelace formula.
_RING_WINDING_SQL = "signum(aggregate(edges, 0D, (sum, e) -> sum + (e.x1 + e.x2 - 2 * edges[0].x1) * (e.y2 - e.y1)))"


def centre_spans(
    zones: DataFrame, grids: Grids, carry: Sequence[str] = ()
) -> DataFrame:
    """Return spans of the cells whose centre lies in a zone, passing through the zone columns named in ``carry``.

    A centre exactly on an outline is treated as offset slightly east and by a far smaller amount north, so
    adjacent zones never share a cell. Crossings of a row's centre line are paired by the even-odd rule.
    """
    grid = Grid.from_struct(col("grid"))
    crossed_rows = explode_range(
        grid.rows_north_of(col("north_y")), grid.rows_north_of(col("south_y")) - 1
    )
    crossings = (
        _extract_edges(zones, grids, (*ZONE_KEY, *carry))
        .withColumn("cy", crossed_rows)
        .withColumn("x", _edge_x_at(grid.y_at(col("cy") + 0.5)))
        .select(
            *ZONE_KEY,
            *carry,
            "grid.grid_id",
            "cy",
            grid.columns_west_of(col("x")).alias("cx_lo"),
        )
    )
    row_window = Window.partitionBy(*_ZONE_ROW_KEY).orderBy("cx_lo")
    return (
        crossings.withColumns(
            {
                "cx_hi": lead("cx_lo").over(row_window) - 1,
                "enters": row_number().over(row_window) % 2 == 1,
            }
        )
        .filter("enters AND cx_lo <= cx_hi")
        .drop("enters")
    )


def coverage_spans(zones: DataFrame, grids: Grids) -> DataFrame:
    """Return spans of the cells that a zone overlaps; ``weight`` is the exact fraction of each cell covered.

    An edge segment where the scanline enters the zone adds the area east of it in its own cell, and its full
    height to every cell farther east; a segment where it exits subtracts the same. A running sum along the row
    therefore gives the coverage of each boundary cell and of the run of cells up to the next boundary cell.
    """
    row_window = Window.partitionBy(*_ZONE_ROW_KEY).orderBy("cx")
    boundary_cells = (
        _split_edges_by_cell(_extract_edges(zones, grids))
        .repartition(*_ZONE_ROW_KEY)
        .groupBy(*_ZONE_ROW_KEY, "nx", "cx")
        .agg(F.sum("height").alias("height"), F.sum("area_west").alias("area_west"))
        .withColumns(
            {
                "share_east": F.sum("height").over(
                    row_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "next_cx": lead("cx").over(row_window),
            }
        )
    )
    cell_and_run_spans_sql = """
        inline(array(
            named_struct('cx_lo', cx, 'cx_hi', cx, 'weight', share_east - area_west),
            named_struct('cx_lo', cx + 1, 'cx_hi', next_cx - 1, 'weight', share_east)))
    """
    weight = col("weight")
    snapped_weight = when(weight > 1 - SHARE_TOLERANCE / 2, 1.0).otherwise(weight)
    return (
        boundary_cells.selectExpr(*_ZONE_ROW_KEY, "nx", cell_and_run_spans_sql)
        .filter(
            expr("0 <= cx_lo AND cx_lo <= cx_hi AND cx_hi < nx")
            & (weight > SHARE_TOLERANCE)
        )
        .select(*_ZONE_ROW_KEY, "cx_lo", "cx_hi", snapped_weight.alias("weight"))
    )


def union_spans(spans: DataFrame, group_key: Sequence[str]) -> DataFrame:
    """Union the spans of zones with the same ``group_key``, trimming overlaps so each cell appears once per group."""
    preceding_window = (
        Window.partitionBy(*group_key, "grid_id", "cy")
        .orderBy("cx_lo", "cx_hi")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    first_new_cell = greatest("cx_lo", F.max("cx_hi").over(preceding_window) + 1)
    return spans.select(
        *group_key, "grid_id", "cy", first_new_cell.alias("cx_lo"), "cx_hi"
    ).filter("cx_lo <= cx_hi")


def explode_spans(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per cell."""
    return spans.withColumn("cx", explode_range(col("cx_lo"), col("cx_hi"))).drop(
        "cx_lo", "cx_hi"
    )


def span_length() -> Column:
    """Return the number of cells in a span."""
    return col("cx_hi") - col("cx_lo") + 1


def _extract_edges(
    zones: DataFrame, grids: Grids, zone_columns: Sequence[str] = ZONE_KEY
) -> DataFrame:
    """Return one row per non-horizontal edge and grid it affects; ``side`` is 1 if the zone is east of the edge, else -1.

    Edges are oriented south to north regardless of winding, so adjacent zones compute identical crossings on
    a shared border. They are repartitioned before being split, which spreads a long outline across tasks.
    """
    zone_columns = (*zone_columns, "crs")
    ring_bounds = ("ring_west", "ring_east")
    polygons = reproject_zones(zones, grids).select(
        *zone_columns, explode("geometry").alias("polygon")
    )
    rings = polygons.select(
        *zone_columns, posexplode("polygon").alias("ring_number", "ring")
    )
    edges = (
        rings.filter(size("ring") > 2)
        .withColumn("edges", expr(_RING_EDGES_SQL))
        .withColumn(
            "inside_left", expr(f"{_RING_WINDING_SQL} * if(ring_number = 0, 1, -1)")
        )
        .withColumns(
            {"ring_west": array_min("edges.x1"), "ring_east": array_max("edges.x1")}
        )
        .select(*zone_columns, *ring_bounds, "inside_left", inline("edges"))
        .filter("y1 != y2")
        .selectExpr(
            *zone_columns,
            *ring_bounds,
            "if(y1 < y2, x1, x2) AS south_x",
            "if(y1 < y2, x2, x1) AS north_x",
            "least(y1, y2) AS south_y",
            "greatest(y1, y2) AS north_y",
            "if(y1 < y2, -inside_left, inside_left) AS side",
        )
    )
    return with_intersecting_grids(
        edges.repartition("south_x", "south_y"),
        grids,
        *ring_bounds,
        "south_y",
        "north_y",
    )


def _edge_x_at(y: Column) -> Column:
    """Interpolate an edge's longitude at the given latitude."""
    return col("south_x") + (y - col("south_y")) * expr("north_x - south_x") / expr(
        "north_y - south_y"
    )


def _split_edges_by_cell(edges: DataFrame) -> DataFrame:
    """Split edges at cell boundaries. Columns -1 and ``nx`` collect everything west and east of the grid.

    Both measures of a segment are fractions of a cell, signed by the edge's ``side``: ``height`` is its
    north-south extent, and ``area_west`` is the area between it and its cell's west boundary.
    """
    grid = Grid.from_struct(col("grid"))
    edges_in_cell_units = edges.select(
        *ZONE_KEY,
        *("grid.grid_id", "grid.nx", "grid.ny", "side"),
        grid.columns_to(col("north_x")).alias("u1"),
        grid.rows_to(col("north_y")).alias("v1"),
        grid.columns_to(col("south_x")).alias("u2"),
        grid.rows_to(col("south_y")).alias("v2"),
    )
    row_segments = (
        edges_in_cell_units.filter("v1 < v2 AND v1 < ny AND v2 > 0")
        .withColumn(
            "cy",
            explode_range(
                expr("int(greatest(v1, 0))"), expr("int(ceil(least(v2, ny))) - 1")
            ),
        )
        .selectExpr(
            *(*_ZONE_ROW_KEY, "nx"),
            "greatest(v1, cy) AS top",
            "least(v2, cy + 1) AS bottom",
            "u1 + (top - v1) / (v2 - v1) * (u2 - u1) AS u_top",
            "u1 + (bottom - v1) / (v2 - v1) * (u2 - u1) AS u_bottom",
            "least(u_top, u_bottom) AS west",
            "greatest(u_top, u_bottom) AS east",
            "side * (bottom - top) AS row_height",
        )
    )
    first_cx, last_cx = (
        floor(clamp(col(bound), -1, col("nx"))).cast("int")
        for bound in ("west", "east")
    )
    return row_segments.withColumn("cx", explode_range(first_cx, last_cx)).selectExpr(
        *(*_ZONE_ROW_KEY, "nx", "cx"),
        "if(cx = -1, west, greatest(west, cx)) AS piece_west",
        "if(cx = nx, east, least(east, cx + 1)) AS piece_east",
        "row_height * if(east = west, 1, (piece_east - piece_west) / (east - west)) AS height",
        "height * ((piece_west + piece_east) / 2 - cx) AS area_west",
    )
