"""Tests for cell-centre containment and fractional coverage, against hand-computed cases and exact arithmetic."""

import math
from fractions import Fraction
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from gridfold import runtime
from gridfold.functions.cells import Grid
from gridfold.operators.grids import crop_cells
from gridfold.operators.spans import centre_spans, coverage_spans, explode_spans
from gridfold.operators.zonal import ZoneIndex
from gridfold.schemas import INPUT_TABLES
from tests.support import NAN, assert_rows_equal, box, ring

GRID = Grid("g", 0.0, 4.0, 1.0, 1.0, 4, 4)
CELLS = list(product(range(4), range(4)))

# Each case is (geometry, centre-based mean, coverage-weighted mean), on cells valued 1 to 16 in row-major order.
SHAPE_CASES = {
    "aligned": ([[box(0, 2, 2, 4)]], 3.5, 3.5),
    "partial": ([[box(0, 3, 1.25, 4)]], 1.0, 1.2),
    "triangle": ([[ring((0, 0), (4, 0), (0, 2))]], 12.75, 12.875),
    "left open": ([[ring((0, 0), (4, 0), (0, 2))[:-1]]], 12.75, 12.875),
    "holed": ([[box(0, 0, 4, 4), box(1, 2, 2, 3)]], 130 / 15, 130 / 15),
    "two parts": ([[box(0, 3, 1, 4)], [box(3, 0, 4, 1)[::-1]]], 8.5, 8.5),
    "on centres": ([[box(0.5, 2.5, 1.5, 3.5)]], 5.0, 3.5),
    "far beyond": ([[ring((-1e6, -1e6), (1e6, -1e6), (0, 1e6))]], 8.5, 8.5),
    "tiny": ([[box(2.125, 2.125, 2.375, 2.375)]], None, 7.0),
    "touching": ([[box(4, 0, 5, 4)]], None, None),
    "outside": ([[box(10, 10, 11, 11)]], None, None),
    "empty": ([[[]]], None, None),
    "no outline": (None, None, None),
}

# Vertices on a quarter-cell lattice often put edges exactly through cell centres and along cell boundaries.
coordinates = st.integers(-6, 22).map(lambda quarters: quarters / 4)
triangles = st.lists(
    st.tuples(coordinates, coordinates), min_size=3, max_size=3, unique=True
)


def make_zones_df(spark, geometries: dict):
    rows = [
        ("t", str(zone_id), None, geometry) for zone_id, geometry in geometries.items()
    ]
    return spark.createDataFrame(rows, INPUT_TABLES["zones"])


def make_numbered_cells_df(spark):
    off_grid_rows = [
        ("g", 4, 0, 99.0),
        ("g", -1, 1, 99.0),
        ("g", 0, 4, 99.0),
        ("other", 0, 0, 99.0),
    ]
    rows = [("g", cx, cy, 4.0 * cy + cx + 1) for cx, cy in CELLS] + off_grid_rows
    return spark.createDataFrame(rows, "grid_id string, cx int, cy int, value double")


def edges(vertices):
    exact_vertices = [(Fraction(x), Fraction(y)) for x, y in vertices]
    return zip(exact_vertices, exact_vertices[1:] + exact_vertices[:1])


def holds(triangle, cx, cy):
    x = cx + Fraction(1, 2) + Fraction(1, 10**6)
    y = 4 - cy - Fraction(1, 2) + Fraction(1, 10**12)
    return (
        len(
            {
                (bx - ax) * (y - ay) > (by - ay) * (x - ax)
                for (ax, ay), (bx, by) in edges(triangle)
            }
        )
        == 1
    )


def share(vertices, cx, cy):
    """Return the area of a convex polygon clipped to the cell, using Sutherland-Hodgman clipping."""
    for signed_dist in (
        lambda p: p[0] - cx,
        lambda p: cx + 1 - p[0],
        lambda p: p[1] - 3 + cy,
        lambda p: 4 - cy - p[1],
    ):
        clipped = []
        for a, b in edges(vertices):
            if signed_dist(a) >= 0:
                clipped.append(a)
            if signed_dist(a) * signed_dist(b) < 0:
                t = signed_dist(a) / (signed_dist(a) - signed_dist(b))
                clipped.append((a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))
        vertices = clipped
    return float(
        abs(sum(ax * by - bx * ay for (ax, ay), (bx, by) in edges(vertices))) / 2
    )


@pytest.mark.parametrize("broadcast_bytes", [runtime.BROADCAST_BYTES, 0])
def test_zonal_means_of_known_shapes(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", broadcast_bytes)
    zones_df = make_zones_df(
        spark, {name: case[0] for name, case in SHAPE_CASES.items()}
    )
    cells_df = make_numbered_cells_df(spark)

    unweighted_df = (
        ZoneIndex.by_centre(zones_df, [GRID])
        .attach(cells_df)
        .groupBy("id")
        .avg("value")
    )
    assert_rows_equal(
        unweighted_df,
        [(name, mean) for name, (_, mean, _) in SHAPE_CASES.items() if mean],
    )

    coverage_df = ZoneIndex.by_coverage(zones_df, [GRID]).attach(cells_df)
    weighted_df = coverage_df.groupBy("id").agg(
        expr("sum(weight * value) / sum(weight)")
    )
    assert_rows_equal(
        weighted_df,
        [(name, mean) for name, (_, _, mean) in SHAPE_CASES.items() if mean],
    )


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(triangles, min_size=60, max_size=60))
def test_triangles_match_exact_arithmetic(spark, shapes):
    zones_df = make_zones_df(
        spark, {n: [[ring(*vertices)]] for n, vertices in enumerate(shapes)}
    )
    pairs = [
        (str(n), vertices, *cell) for n, vertices in enumerate(shapes) for cell in CELLS
    ]

    contained_df = explode_spans(centre_spans(zones_df, [GRID])).select(
        "id", "cx", "cy"
    )
    assert_rows_equal(
        contained_df,
        [(n, cx, cy) for n, vertices, cx, cy in pairs if holds(vertices, cx, cy)],
    )

    expected_weights = [
        (n, cx, cy, share(vertices, cx, cy)) for n, vertices, cx, cy in pairs
    ]
    coverage_df = explode_spans(coverage_spans(zones_df, [GRID])).select(
        "id", "cx", "cy", "weight"
    )
    assert_rows_equal(coverage_df, [row for row in expected_weights if row[3]])


def test_tessellation_assigns_each_cell_exactly_once(spark):
    grid = Grid("g", -110.0, 49.0, 0.1, 0.1, 30, 30)
    centre = (grid.x0 + 15.5 * grid.dx, grid.y0 - 15.5 * grid.dy)
    vertices = [
        (
            centre[0] + 9 * math.cos(n * math.pi / 8),
            centre[1] + 9 * math.sin(n * math.pi / 8),
        )
        for n in range(16)
    ]
    zones_df = make_zones_df(
        spark, {n: [[ring(centre, vertices[n - 1], vertices[n])]] for n in range(16)}
    )
    expected = [(cx, cy, 1) for cx, cy in product(range(30), range(30))]
    assert_rows_equal(
        explode_spans(centre_spans(zones_df, [grid])).groupBy("cx", "cy").count(),
        expected,
    )
    assert_rows_equal(
        explode_spans(coverage_spans(zones_df, [grid]))
        .groupBy("cx", "cy")
        .sum("weight"),
        expected,
        tolerance=1e-8,
    )


def test_span_count_scales_with_boundary_not_area(spark):
    grid = Grid("g", 0.0, 1000.0, 1.0, 1.0, 10_000_000, 1000)
    spans_df = coverage_spans(
        make_zones_df(spark, {"wide": [[box(0.5, 0, 9_000_000.5, 1000)]]}), [grid]
    )
    assert_rows_equal(
        spans_df.selectExpr("count(*)", "sum((cx_hi - cx_lo + 1) * weight)"),
        [(3000, 9e9)],
    )


def test_invalid_geometry_does_not_affect_other_zones(spark):
    invalid_points = (None, [], [NAN, 1.0], [1.0, math.inf])
    invalid_geometries = {
        str(point): [[[[0.0, 0.0], point, [0.0, 1.0], [0.0, 0.0]]]]
        for point in invalid_points
    }
    zones_df = make_zones_df(spark, invalid_geometries | {"sound": [[box(0, 0, 1, 1)]]})
    cells_df = make_numbered_cells_df(spark)
    for index in (
        ZoneIndex.by_centre(zones_df, [GRID]),
        ZoneIndex.by_coverage(zones_df, [GRID]),
    ):
        assert_rows_equal(
            index.attach(cells_df).filter("id = 'sound'").select("value"), [(13.0,)]
        )
    assert_rows_equal(crop_cells(cells_df, [GRID], zones_df).select("value"), [(13.0,)])


def test_index_without_zones_or_grids_matches_no_cells(spark):
    cells_df = make_numbered_cells_df(spark)
    zones_df = make_zones_df(spark, {"all": [[box(0, 0, 4, 4)]]})
    assert ZoneIndex.by_centre(zones_df, []).attach(cells_df).isEmpty()
    assert ZoneIndex.by_coverage(zones_df.limit(0), [GRID]).attach(cells_df).isEmpty()


@pytest.mark.parametrize(
    ("outline", "kept"),
    [
        ([[box(1, 1.9, 2.1, 3)]], [6, 7, 10, 11]),
        ([[box(3.5, 3, 9, 9)]], [4]),
        ([[box(1.5, 0, 1.5, 4)]], []),
        (None, []),
    ],
)
def test_crop_keeps_cells_overlapping_bounding_box(spark, outline, kept):
    cropped_df = crop_cells(
        make_numbered_cells_df(spark), [GRID], make_zones_df(spark, {"z": outline})
    )
    assert sorted(row.value for row in cropped_df.collect()) == kept
