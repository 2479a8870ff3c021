"""Tests for gap filling and connected-component labelling, against brute-force reference implementations.

Small tile sizes force many tile boundaries and iterations.
"""

import random
from itertools import count, product
from statistics import fmean

import pytest

from gridfold.operators.gap_fill import fill_gaps
from gridfold.operators.patches import find_connected_patches
from gridfold.plans.pixels import masked_pixel_fill, tree_cover_patches
from tests.support import assert_rows_equal, connect_duckdb

PIXELS_SCHEMA = "scene_id bigint, cx int, cy int, value double"


def neighbours(pixel):
    scene_id, cx, cy = pixel
    return [
        (scene_id, cx - 1, cy),
        (scene_id, cx + 1, cy),
        (scene_id, cx, cy - 1),
        (scene_id, cx, cy + 1),
    ]


def brute_force_fill(rows):
    known = {row[:3]: row[3] for row in rows if row[3] is not None}
    unfilled, filled = {row[:3] for row in rows} - set(known), []
    for step in count(1):
        neighbour_values = {
            pixel: [known[other] for other in neighbours(pixel) if other in known]
            for pixel in unfilled
        }
        newly_filled = {
            pixel: fmean(values) for pixel, values in neighbour_values.items() if values
        }
        if not newly_filled:
            return filled + [(*pixel, None, None) for pixel in unfilled]
        filled += [(*pixel, value, step) for pixel, value in newly_filled.items()]
        known, unfilled = known | newly_filled, unfilled - set(newly_filled)


def brute_force_patches(rows):
    unvisited = {row[:3]: row[3] for row in rows}
    patches = []
    while unvisited:
        component = [unvisited.popitem()]
        for pixel, _ in component:
            component += [
                (other, unvisited.pop(other))
                for other in neighbours(pixel)
                if other in unvisited
            ]
        scene_ids, xs, ys = zip(*(pixel for pixel, _ in component))
        first_y, first_x = min(zip(ys, xs))
        total = sum(value for _, value in component)
        patches.append(
            (
                scene_ids[0],
                first_x,
                first_y,
                len(component),
                total,
                min(xs),
                max(xs),
                max(ys),
            )
        )
    return patches


def make_serpentine_path(scene_id):
    """Return a one-pixel-wide path that reverses direction on every other row."""
    return [
        (scene_id, x, y)
        for x, y in product(range(13), range(7))
        if y % 2 == 0 or x == (12 if y % 4 == 1 else 0)
    ]


@pytest.mark.parametrize(("tile", "steps"), [(8, 19), (32, 7)])
def test_gap_fill_is_independent_of_tiling(spark, tile, steps):
    rng = random.Random(1)
    pixels = [
        pixel
        for pixel in product([1], range(-9, 40), range(-3, 36))
        if rng.random() < 0.75
    ]
    rows = [(*pixel, rng.random() if rng.random() < 0.02 else None) for pixel in pixels]
    rows += [
        (*pixel, 5.0 if pixel == (2, 0, 0) else None)
        for pixel in make_serpentine_path(2) + make_serpentine_path(3)
    ]
    expected = brute_force_fill(rows)
    assert max(row[4] or 0 for row in expected) > 2 * steps
    assert_rows_equal(
        fill_gaps(spark.createDataFrame(rows, PIXELS_SCHEMA), tile, steps), expected
    )


@pytest.mark.parametrize(("tile", "fan"), [(3, 2), (8, 4), (256, 16)])
def test_connected_patches_are_independent_of_tiling(spark, tile, fan):
    rng = random.Random(2)
    pixels = [
        pixel
        for pixel in product([1, 2], range(-9, 40), range(-3, 36))
        if rng.random() < 0.58
    ]
    rows = [
        (*pixel, rng.random())
        for pixel in pixels + make_serpentine_path(3) + [(4, 0, 0), (4, 1, 1)]
    ]
    assert_rows_equal(
        find_connected_patches(spark.createDataFrame(rows, PIXELS_SCHEMA), tile, fan),
        brute_force_patches(rows),
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], PIXELS_SCHEMA)
    assert fill_gaps(empty_df).isEmpty()
    assert find_connected_patches(empty_df).isEmpty()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_masked_pixel_fill(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    rows = connect_duckdb(data_dir).sql("""
        SELECT scene_id, cx, cy, if(qa & 3 = 0 AND NOT isnan(ndvi), ndvi, NULL)
        FROM scene_pixels JOIN scenes USING (scene_id) WHERE product = 'mod13'""")
    assert_rows_equal(
        masked_pixel_fill(spark, data_dir), brute_force_fill(rows.fetchall())
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_tree_cover_patches(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    rows = connect_duckdb(data_dir).sql(
        """
        SELECT scene_id, cx, cy, tre
        FROM scene_pixels JOIN scenes USING (scene_id) WHERE product = 'cover' AND tre >= 25 AND NOT isnan(tre)"""
    )
    expected = [
        (*patch[:4], patch[4] / patch[3], *patch[5:])
        for patch in brute_force_patches(rows.fetchall())
    ]
    assert_rows_equal(tree_cover_patches(spark, data_dir), expected)
