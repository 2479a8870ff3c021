"""Tests for the zone outline audit, using geometries with known errors and random ones checked by exact arithmetic."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import pytest

from gridfold.plans.audits import zone_outline_audit
from tests.support import NAN, assert_rows_equal, box, read_rows, ring, write_tables

STEP = 2.0**-20
SHELL = box(0, 0, 9, 9)
CASES = [
    (None, [(None, None, None, "empty")]),
    ([], [(None, None, None, "empty")]),
    ([None, [], [SHELL]], [(1, None, None, "empty"), (2, None, None, "empty")]),
    (
        [
            [[point]]
            for point in (
                None,
                [1.0],
                [1.0, 2.0, 3.0],
                [NAN, 0.0],
                [0.0, None],
                [0.0, 90 + STEP],
            )
        ],
        "bad_point",
    ),
    ([[None], [[]], [[[1.0, 1.0]]], [ring((0, 0), (3, 1), (9, 3))[:3]]], "degenerate"),
    ([[SHELL[:-1]]], "open"),
    (
        [
            [ring((0, 0), (2, 2), (2, 0), (0, 2))],
            [ring((0, 0), (4, 0), (4, 4), (2, 0), (0, 4))],
        ],
        "self_crossing",
    ),
    ([[ring((0, 0), (4, 0), (3, 0), (3, 3))], [SHELL + SHELL]], "self_crossing"),
    ([[box(-180, -90, 180, 90)]], []),
    ([[ring((0, 0), (0, 0), (1, 0), (2, 0), (2, 2), (0, 0))]], []),
    ([[ring((-170, -80), (170, 80 + STEP), (170 - 2 * STEP, 80))]], []),
    (
        [
            [SHELL, box(0, 0, 2, 2), box(2, 0, 4, 2)],
            [box(0, 0, 2, 2)],
            [box(9, 1, 12, 3)],
        ],
        [],
    ),
    ([[ring((0, 0), (9, 3), (0, 3))], [ring((0, 0), (9, 0), (6, 2), (3, 1))]], []),
    (
        [
            [
                SHELL,
                box(1, 1, 5, 5),
                box(2, 2, 3, 3),
                box(20, 20, 21, 21),
                box(8, 8, 9 + STEP, 9),
            ]
        ],
        [(1, n, None, "stray_hole") for n in (3, 4, 5)],
    ),
    (
        [[SHELL], [box(1, 1, 2, 2)], [SHELL[::-1]]],
        [(1, None, 2, "overlap"), (1, None, 3, "overlap"), (2, None, 3, "overlap")],
    ),
    (
        [[ring((0, 0), (STEP, 0), (9, 9))], [ring((2, 0), (2 + STEP, 0), (0, 9))]],
        [(1, None, 2, "overlap")],
    ),
    ([[SHELL, box(20, 20, 21, 21), []], [SHELL]], [(1, 3, None, "degenerate")]),
]


def orientation(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def is_on_segment(point, a, b):
    return orientation(a, b, point) == 0 and min(a, b) <= point <= max(a, b)


def segments_cross(a, b, c, d):
    return (
        orientation(a, b, c) * orientation(a, b, d) < 0
        and orientation(c, d, a) * orientation(c, d, b) < 0
    )


def ring_edges(points):
    return [
        (a, b)
        for a, b in pairwise(tuple(map(Fraction, point)) for point in points)
        if a != b
    ]


def find_ring_problem(points):
    if not all(
        p and len(p) == 2 and None not in p and abs(p[0]) <= 180 and abs(p[1]) <= 90
        for p in points or []
    ):
        return "bad_point"
    edges = ring_edges(points or [])
    if all(orientation(*edges[0], b) == 0 for _, b in edges):
        return "degenerate"
    if points[0] != points[-1]:
        return "open"
    for (i, (a, b)), (j, (c, d)) in combinations(enumerate(edges), 2):
        endpoint_checks = [] if j == i + 1 else [(b, c, d), (c, a, b)]
        endpoint_checks += [] if j - i == len(edges) - 1 else [(a, c, d), (d, a, b)]
        if segments_cross(a, b, c, d) or any(
            is_on_segment(*check) for check in endpoint_checks
        ):
            return "self_crossing"


def brute_force_findings(geometry):
    findings, edges_by_ring = set() if geometry else {(None, None, None, "empty")}, {}
    for polygon_id, rings in enumerate(geometry or [], 1):
        ring_results = {
            (polygon_id, ring_id, None, find_ring_problem(points))
            for ring_id, points in enumerate(rings or [], 1)
        }
        findings |= (
            {finding for finding in ring_results if finding[3]}
            if rings
            else {(polygon_id, None, None, "empty")}
        )
        if not any(finding[3] for finding in ring_results):
            edges_by_ring |= {
                (polygon_id, ring_id): ring_edges(points)
                for ring_id, points in enumerate(rings or [], 1)
            }
    all_edges = (
        [edge for edges in edges_by_ring.values() for edge in edges]
        if len(edges_by_ring) > 1
        else []
    )
    xs = {a[0] for a, _ in all_edges} | {
        a[0]
        + (b[0] - a[0])
        * orientation(c, d, a)
        / (orientation(c, d, a) - orientation(c, d, b))
        for (a, b), (c, d) in combinations(all_edges, 2)
        if segments_cross(a, b, c, d)
    }
    for x in (sum(pair) / 2 for pair in pairwise(sorted(xs))):
        crossings_by_ring = {
            key: [
                a[1] + (b[1] - a[1]) * (x - a[0]) / (b[0] - a[0])
                for a, b in edges
                if (a[0] < x) != (b[0] < x)
            ]
            for key, edges in edges_by_ring.items()
        }
        for y in {y for crossings in crossings_by_ring.values() for y in crossings}:
            enclosing_rings = {
                key
                for key, crossings in crossings_by_ring.items()
                if sum(edge_y > y for edge_y in crossings) % 2
            }
            for polygon_id, ring_id in enclosing_rings:
                if ring_id > 1 and {
                    r for p, r in enclosing_rings if p == polygon_id and r < ring_id
                } != {1}:
                    findings.add((polygon_id, ring_id, None, "stray_hole"))
            covering_polygons = sorted(
                polygon_id
                for polygon_id, _ in enclosing_rings
                if {r for p, r in enclosing_rings if p == polygon_id} == {1}
            )
            findings |= {
                (polygon_id, None, other_id, "overlap")
                for polygon_id, other_id in combinations(covering_polygons, 2)
            }
    return findings


def run_audit(spark, input_dir, geometries):
    drafts = [
        (draft_id, "huc", None, None, geometry)
        for draft_id, geometry in enumerate(geometries)
    ]
    return zone_outline_audit(
        spark, write_tables(input_dir, zones=[], zone_drafts=drafts)
    ).drop("zone_type", "id")


def test_reports_known_errors_and_accepts_valid_geometries(spark, tmp_path):
    expected = [
        (draft_id, *finding)
        for draft_id, (geometry, findings) in enumerate(CASES)
        for finding in (
            [(i + 1, 1, None, findings) for i in range(len(geometry))]
            if isinstance(findings, str)
            else findings
        )
    ]
    assert_rows_equal(
        run_audit(spark, tmp_path, [geometry for geometry, _ in CASES]), expected
    )


@pytest.mark.parametrize("source", ["random", "sample"])
def test_findings_match_exact_arithmetic(spark, sample_dir, tmp_path, source):
    rng = random.Random(0)

    def make_random_ring():
        vertices = [
            (rng.randrange(5), rng.randrange(5))
            for _ in range(rng.choice([3, 3, 3, 4, 6]))
        ]
        return ring(
            *((-110 + 12345 * STEP * x, 45 + 54321 * STEP * y) for x, y in vertices)
        )

    if source == "random":
        geometries = [
            [
                [make_random_ring() for _ in range(rng.randint(1, 2))]
                for _ in range(rng.randint(1, 3))
            ]
            for _ in range(400)
        ]
    else:
        geometries = [
            row["geometry"]
            for row in read_rows(sample_dir, "zone_drafts")
            if len(str(row["geometry"])) < 2500
        ]
    expected = [
        (draft_id, *finding)
        for draft_id, geometry in enumerate(geometries)
        for finding in brute_force_findings(geometry)
    ]
    assert {"self_crossing", "stray_hole", "overlap"} <= {
        finding[-1] for finding in expected
    }
    assert_rows_equal(run_audit(spark, tmp_path, geometries), expected)
