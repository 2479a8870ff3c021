"""Tests for building county zones from the national boundary file."""

import math

from gridfold.plans.zones import county_zone_refresh, county_zones
from gridfold.sinks.outputs import Outputs
from tests.support import assert_rows_equal, box, read_rows, write_tables


def to_degrees(x, y):
    """Return [longitude, latitude] using the standard inverse Lambert azimuthal equal-area formula."""
    rho = math.hypot(x, y)
    origin_lat = math.radians(45)
    if not rho:
        return [-100.0, 45.0]
    c = 2 * math.asin(rho / (2 * 6370997))
    latitude = math.asin(
        math.cos(c) * math.sin(origin_lat)
        + y * math.sin(c) * math.cos(origin_lat) / rho
    )
    delta_lon = math.atan2(
        x * math.sin(c),
        rho * math.cos(origin_lat) * math.cos(c)
        - y * math.sin(origin_lat) * math.sin(c),
    )
    return [(math.degrees(delta_lon) - 100 + 180) % 360 - 180, math.degrees(latitude)]


def geometry_to_degrees(geometry):
    return geometry and [
        [[to_degrees(*point) for point in ring] for ring in polygon]
        for polygon in geometry
    ]


def test_county_zones_filters_to_one_state(spark, sample_dir):
    expected = [
        (
            "county",
            row["county_name"],
            row["county_fips"],
            geometry_to_degrees(row["geometry"]),
        )
        for row in read_rows(sample_dir, "county_outlines")
        if row["state_name"] == "Norvale"
    ]
    assert expected
    assert_rows_equal(county_zones(spark, sample_dir), expected, tolerance=1e-12)


def test_refresh_upserts_only_valid_non_conflicting_counties(spark, tmp_path, out_dir):
    old_geom = [[box(0, 0, 1, 1)]]
    new_geom = [[box(0, 0, 5e4, 5e4)]]
    far_west_geom = [[box(-5e6, 3e6, -4.9e6, 3.1e6)]]
    zones = [
        ("county", zone_id, "Old", old_geom) for zone_id in ("01", "02", "03", "04")
    ] + [("huc", "01", "Basin", None)]
    outlines = [
        ("01", None, "Norvale", new_geom),
        ("01", None, "Norvale", new_geom),
        ("01", "No outline", "Norvale", None),
        ("02", "One name", "Norvale", new_geom),
        ("02", "Another", "Norvale", new_geom),
        ("03", "Other case", "NORVALE", new_geom),
        ("05", "Fresh", "Norvale", far_west_geom),
        (None, "No id", "Norvale", new_geom),
    ]
    merged_zones = [
        ("county", "01", None, geometry_to_degrees(new_geom)),
        *zones[1:],
        ("county", "05", "Fresh", geometry_to_degrees(far_west_geom)),
    ]
    change_types = ["updated", "kept", "kept", "kept", "kept", "inserted"]

    result_df = county_zone_refresh(
        spark,
        write_tables(tmp_path / "a", county_outlines=outlines, zones=zones),
        out_dir,
    )
    assert_rows_equal(
        result_df,
        [(*zone, change_type) for zone, change_type in zip(merged_zones, change_types)],
    )
    assert_rows_equal(
        Outputs(spark, out_dir)
        .table("reports/refused_counties")
        .read()
        .select("name", "reason"),
        [
            ("No outline", "no_outline"),
            ("One name", "disputed"),
            ("Another", "disputed"),
            ("No id", "no_id"),
        ],
    )
    rerun_df = county_zone_refresh(
        spark,
        write_tables(tmp_path / "b", county_outlines=outlines, zones=merged_zones),
        out_dir,
    )
    assert_rows_equal(rerun_df.drop("change"), merged_zones)
