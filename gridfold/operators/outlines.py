"""Geometry validation for outlines: invalid rings, holes outside their shell and overlapping polygons.

Edge intersections are found with an equi-join on small grid buckets, which avoids comparing all pairs of edges in a
long ring. Areas are compared along horizontal scanlines, one between each pair of consecutive y values at which edges
end or cross, so every enclosed region is sampled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    explode,
    expr,
    floor,
    forall,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    posexplode,
    posexplode_outer,
    signum,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from gridfold.functions.cells import explode_range
from gridfold.functions.values import with_optimizer_barrier
from gridfold.runtime import materialize, union_all

_RING_KEY = ("outline", "polygon", "ring")
_ISSUE_COLUMNS = (*_RING_KEY, "other_polygon", "problem")

# Pad buckets by this fraction of their size so that rounding can't hide an intersection on a bucket boundary.
_MARGIN = 1e-6

_HAS_INVALID_POINT_SQL = "exists(points, p -> (size(p) = 2 AND abs(get(p, 0)) <= 180 AND abs(get(p, 1)) <= 90) IS NOT TRUE)"
_VERTICES_SQL = """
    transform(filter(points, (p, i) -> NOT p <=> get(points, i - 1)), p -> named_struct('x', get(p, 0), 'y', get(p, 1)))
"""

# Folds over a scanline's crossings and collects the set of rings enclosing each interval of non-zero length.
_RING_SETS_SQL = """
    aggregate(
        crossings,
        cast(struct(NULL, array(), array()) AS struct<x: double, around: array<{ring}>, sets: array<array<{ring}>>>),
        (walk, next) -> named_struct(
            'x', next.x,
            'around', if(array_contains(walk.around, next.of), array_remove(walk.around, next.of),
                         sort_array(array_append(walk.around, next.of))),
            'sets', if(next.x > walk.x, array_union(walk.sets, array(walk.around)), walk.sets))).sets
""".format(ring="struct<polygon: int, ring: int>")

# In a sorted set of rings, a hole is valid only if its shell immediately precedes it.
_ORPHAN_HOLES_SQL = "filter(around, (r, i) -> r.ring > 1 AND NOT get(around, i - 1) <=> struct(r.polygon, 1 AS ring))"
_SOLID_POLYGONS_SQL = "filter(around, (r, i) -> r.ring = 1 AND NOT get(around, i + 1).polygon <=> r.polygon).polygon"


def find_geometry_issues(outlines: DataFrame) -> DataFrame:
    """Return one row per ``problem`` for each ``outline`` ID; ``polygon``, ``ring`` and ``other_polygon`` are 1-based.

    An outline or polygon may be ``empty``. A ring reports the first match of ``bad_point``, ``degenerate``, ``open``
    and ``self_crossing``. Polygons whose rings are all valid are then checked for ``stray_hole`` and ``overlap``.
    """
    polygons = outlines.select(
        "outline", posexplode_outer("geometry").alias("polygon", "rings")
    )
    polygons = polygons.withColumn("polygon", expr("polygon + 1"))
    empty_polygons = polygons.filter("rings IS NULL OR size(rings) = 0").withColumn(
        "problem", lit("empty")
    )

    rings = materialize(_validate_rings(polygons))
    edges = materialize(_extract_edges(rings.filter("problem IS NULL")))
    intersections = materialize(_find_edge_intersections(edges))
    self_crossing = (
        intersections.filter("in_one_ring")
        .select(*_RING_KEY, lit("self_crossing").alias("problem"))
        .distinct()
    )
    invalid_rings = materialize(
        rings.filter("problem IS NOT NULL")
        .select(*self_crossing.columns)
        .union(self_crossing)
    )

    valid_edges = edges.filter("has_company").join(
        invalid_rings, ["outline", "polygon"], "left_anti"
    )
    ring_sets = materialize(
        _enclosing_ring_sets(valid_edges, intersections.filter("NOT in_one_ring"))
    )
    orphan_holes = ring_sets.select(
        "outline", inline(expr(_ORPHAN_HOLES_SQL)), lit("stray_hole").alias("problem")
    )
    overlaps = (
        ring_sets.withColumn("polygon", explode(expr(_SOLID_POLYGONS_SQL)))
        .withColumn(
            "other_polygon",
            explode(expr(f"filter({_SOLID_POLYGONS_SQL}, other -> other > polygon)")),
        )
        .withColumn("problem", lit("overlap"))
    )
    return union_all(
        [
            _select_issue_columns(df)
            for df in (empty_polygons, invalid_rings, orphan_holes, overlaps)
        ]
    ).distinct()


def _select_issue_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *(
            name if name in df.columns else lit(None).cast("int").alias(name)
            for name in _ISSUE_COLUMNS
        )
    )


def _validate_rings(polygons: DataFrame) -> DataFrame:
    """Return each ring's ``corners``, without consecutive duplicates, and any problem found without comparing edges."""
    vertices = col("corners")
    first = get(vertices, 0)
    second = get(vertices, 1)
    is_degenerate = second.isNull() | forall(
        vertices, lambda vertex: _orientation(first, second, vertex) == 0
    )
    is_open = first != element_at(vertices, -1)
    problem = (
        when(expr(_HAS_INVALID_POINT_SQL), "bad_point")
        .when(is_degenerate, "degenerate")
        .when(is_open, "open")
    )
    return (
        polygons.select(
            "outline", "polygon", posexplode("rings").alias("ring", "points")
        )
        .withColumns({"ring": expr("ring + 1"), "corners": expr(_VERTICES_SQL)})
        .select(*_RING_KEY, "corners", problem.alias("problem"))
    )


def _extract_edges(rings: DataFrame) -> DataFrame:
    """Return edges from ``a`` to ``b``, with a vertex of their outline as ``origin`` and its mean edge length as ``side``."""
    edges = expr(
        "transform(slice(corners, 2, size(corners)), (p, i) -> struct(i number, corners[i] a, p b))"
    )
    perimeter = aggregate(
        edges,
        lit(0.0),
        lambda acc, edge: acc + _chebyshev_distance(edge["a"], edge["b"]),
    )
    outline_stats = rings.groupBy("outline").agg(
        (F.sum(perimeter) / F.sum(size("corners") - 1)).alias("side"),
        F.min(get("corners", 0)).alias("origin"),
        (count("*") > 1).alias("has_company"),
    )
    exploded_edges = rings.select(
        *_RING_KEY, (size("corners") - 1).alias("count"), inline(edges)
    )
    return exploded_edges.join(outline_stats, "outline").repartition(
        *_RING_KEY, "number"
    )


def _chebyshev_distance(a: Column, b: Column) -> Column:
    return greatest(F.abs(b["x"] - a["x"]), F.abs(b["y"] - a["y"]))


def _find_edge_intersections(edges: DataFrame) -> DataFrame:
    """Find self-intersections (``in_one_ring``) and the ``y`` coordinates at which edges of different rings cross."""
    a, b, bucket_size, segment = col("a"), col("b"), col("side"), col("piece")
    num_segments = ceil(_chebyshev_distance(a, b) / bucket_size)

    def explode_buckets(axis: str) -> Column:
        start = a[axis] - col("origin")[axis]
        endpoints = [
            (start + (b[axis] - a[axis]) * i / num_segments) / bucket_size
            for i in (segment - 1, segment)
        ]
        return explode_range(
            floor(least(*endpoints) - _MARGIN), floor(greatest(*endpoints) + _MARGIN)
        )

    bucketed = (
        edges.withColumn("piece", explode_range(lit(1), num_segments))
        .withColumn("column", explode_buckets("x"))
        .withColumn("row", explode_buckets("y"))
        .select(
            "outline",
            "column",
            "row",
            struct("polygon", "ring", "number", "count", "a", "b").alias("own"),
        )
    )
    pairs = bucketed.join(
        bucketed.withColumnRenamed("own", "other").hint("merge"),
        ["outline", "column", "row"],
    )
    a, b, c, d = map(col, ("own.a", "own.b", "other.a", "other.b"))
    overlap_x, overlap_y = (
        least(greatest(a[axis], b[axis]), greatest(c[axis], d[axis]))
        - greatest(least(a[axis], b[axis]), least(c[axis], d[axis]))
        for axis in "xy"
    )
    orientations = array(
        _orientation(a, b, c),
        _orientation(a, b, d),
        _orientation(c, d, a),
        _orientation(c, d, b),
    )
    bboxes_intersect = (overlap_x >= 0) & (overlap_y >= 0)
    candidates = pairs.filter(expr("own < other") & bboxes_intersect).withColumn(
        "turns", with_optimizer_barrier(orientations)
    )
    orient_c, orient_d, orient_a, orient_b = (col("turns")[i] for i in range(4))
    straddle_sign = greatest(
        signum(orient_c) * signum(orient_d), signum(orient_a) * signum(orient_b)
    )
    is_collinear_overlap = (
        (orient_c == 0) & (orient_d == 0) & (overlap_x + overlap_y > 0)
    )
    is_adjacent = expr("other.number - own.number IN (1, own.count - 1)")
    is_same_ring = expr("own.polygon = other.polygon AND own.ring = other.ring")
    intersections = candidates.filter(
        when(~is_same_ring, straddle_sign < 0)
        .when(is_adjacent, is_collinear_overlap)
        .otherwise(straddle_sign <= 0)
    )
    y = a["y"] + (b["y"] - a["y"]) * try_divide(orient_a, orient_a - orient_b)
    return intersections.select(
        "outline",
        "own.polygon",
        "own.ring",
        is_same_ring.alias("in_one_ring"),
        y.alias("y"),
    )


def _enclosing_ring_sets(edges: DataFrame, crossings: DataFrame) -> DataFrame:
    """Return, for each outline, the distinct sets of rings (``around``) that enclose one of its regions."""
    upward_edges = edges.filter("a.y != b.y").selectExpr(
        *_RING_KEY,
        "origin",
        "if(a.y < b.y, a, b) AS south",
        "if(a.y < b.y, b, a) AS north",
    )
    # A scanline only needs checking if it crosses a hole or at least two shells.
    extents = upward_edges.groupBy(*_RING_KEY).agg(
        F.min("south.y").alias("low"), F.max("north.y").alias("high")
    )
    sweep_events = union_all(
        [
            extents.selectExpr(
                "outline",
                "stack(2, low, least(ring, 2), high, -least(ring, 2)) AS (y, step)",
            ),
            upward_edges.selectExpr(
                "outline", "explode(array(south.y, north.y)) AS y", "0 AS step"
            ),
            crossings.selectExpr("outline", "y", "0 AS step"),
        ]
    )
    y_window = Window.partitionBy("outline").orderBy("y")
    scanlines = materialize(
        sweep_events.groupBy("outline", "y")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "is_worth": F.sum("step").over(y_window) > 1,
                "next_y": lead("y").over(y_window),
            }
        )
        .withColumn(
            "line",
            count_if("is_worth").over(
                y_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
    )
    for end in ("south", "north"):
        line_numbers = scanlines.selectExpr(
            "outline", f"y AS {end}_y", f"line AS {end}_line"
        )
        upward_edges = upward_edges.withColumn(f"{end}_y", col(end)["y"]).join(
            line_numbers, ["outline", f"{end}_y"]
        )

    # Collinear edges get exactly the same slope and intercept, which prevents slivers between them.
    (x1, y1), (x2, y2) = (
        [col(end)[axis] - col("origin")[axis] for axis in "xy"]
        for end in ("south", "north")
    )
    scanline_y = expr("((y - origin.y) + (next_y - origin.y)) / 2")
    x = when(x1 == x2, x1).otherwise(
        (x1 * y2 - x2 * y1) / (y2 - y1) + (x2 - x1) / (y2 - y1) * scanline_y
    )
    crossing = struct(x.alias("x"), struct("polygon", "ring").alias("of"))
    return (
        upward_edges.withColumn(
            "line", explode_range(col("south_line"), col("north_line") - 1)
        )
        .join(scanlines.filter("is_worth"), ["outline", "line"])
        .groupBy("outline", "line")
        .agg(sort_array(collect_list(crossing)).alias("crossings"))
        .select("outline", explode(expr(_RING_SETS_SQL)).alias("around"))
        .distinct()
    )


def _orientation(a: Column, b: Column, c: Column) -> Column:
    """Return twice the signed area of a triangle. If both products round to the same value, use their rounding errors."""
    left_factors = (b["x"] - a["x"], c["y"] - a["y"])
    right_factors = (b["y"] - a["y"], c["x"] - a["x"])
    det = left_factors[0] * left_factors[1] - right_factors[0] * right_factors[1]
    return when(det != 0, det).otherwise(
        _product_rounding_error(*left_factors) - _product_rounding_error(*right_factors)
    )


def _product_rounding_error(x: Column, y: Column) -> Column:
    """Return the exact rounding error of a product by splitting each factor into high and low parts (Dekker, 1971)."""
    x_high, y_high = (
        value * (2**27 + 1) - (value * (2**27 + 1) - value) for value in (x, y)
    )
    x_low, y_low = x - x_high, y - y_high
    return x_high * y_high - x * y + x_high * y_low + x_low * y_high + x_low * y_low
