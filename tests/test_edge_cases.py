"""Test each job against hand-computed results on small inputs covering ties, thresholds and missing data."""

from datetime import date, datetime

import pytest

from gridfold.jobs import discover_jobs
from gridfold.schemas import HISTORICAL
from gridfold.sinks.outputs import Outputs
from tests.support import NAN, assert_rows_equal, box, stopping_at, write_tables

JOBS = discover_jobs()
ARRIVAL = datetime(2021, 1, 1)
JANUARY = date(1979, 1, 1)
JUNE = date(2020, 6, 1)
GRIDS = [
    ("g", 0, 1, 1, 1, 4, 1, "EPSG:4326"),
    ("coarse", 0, 1, 1.5, 1, 2, 1, "EPSG:4326"),
]

# This zone contains cells 0 and 1 of grid "g".
ZONE = ("county", "1", "n", [[box(0, 0, 2, 1)]])


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, *args, **tables):
        return JOBS[job](
            spark,
            write_tables(tmp_path, **{"grids": GRIDS, "zones": [ZONE], **tables}),
            *args,
        )

    return run_job


def make_image_tables(*scenes, grid_id="g"):
    """Build scene and pixel tables from (product, start time, west-to-east pixels) tuples. Scene IDs start at 0."""
    return {
        "scenes": [
            (scene_id, product, start, grid_id, ARRIVAL)
            for scene_id, (product, start, _) in enumerate(scenes)
        ],
        "scene_pixels": [
            {"scene_id": scene_id, "cx": cx, "cy": 0, "qa": 0} | pixel
            for scene_id, (*_, pixels) in enumerate(scenes)
            for cx, pixel in enumerate(pixels)
        ],
    }


def june_datetime(day):
    return datetime(2020, 6, day)


def readings(variable, *layers):
    """Build weather cell rows from layers, each a day of January 1979 followed by its values from west to east."""
    return [
        (f"{i}/{variable}_1979.nc", f"day={28853 + day}", "g", cx, 0, value, ARRIVAL)
        for i, (day, *values) in enumerate(layers)
        for cx, value in enumerate(values)
    ]


def make_historical_rows(variable, values, zone_id="1", name="n"):
    return [
        ("county", name, zone_id, variable, date(*month, 1), value)
        for month, value in values.items()
    ]


def future(model, variable, values):
    return [
        ("county", "n", "1", model, "s", variable, date(*day), value)
        for day, value in values.items()
    ]


def test_scenes_to_monthly_stores_rows_reports_rejects_and_resumes(spark, run, out_dir):
    tables = make_image_tables(
        ("mod16", june_datetime(1), [{"et": 10}, {"et": 30}]),
        ("mod16", datetime(2020, 6, 30, 23, 59), [{"et": 50}, {"et": 999, "qa": 8}]),
        ("mod13", june_datetime(1), [{"ndvi": 1000}, {"ndvi": 3000}]),
        ("myd13", june_datetime(9), [{"ndvi": 6000}]),
        ("mod17", datetime(2021, 1, 1), [{"gpp": 1}]),
    )
    tables["zones"] = [ZONE, ("huc", "2", "n" * 65, None)]
    values = {"et_m16": 7.0, "pet_m16": 0.0, "ndvi": 0.4, "evi": None}
    stored_rows = [
        ("county", "n", "1", variable, JUNE, value)
        for variable, value in values.items()
    ]
    rejected_rows = [
        ("huc", "n" * 65, "2", variable, JUNE, 0.0 if "m16" in variable else None)
        for variable in values
    ]
    with stopping_at("historical", 2):
        run("scenes_to_monthly", out_dir, **tables)
    for _ in range(2):
        assert_rows_equal(
            run("scenes_to_monthly", out_dir, **tables), stored_rows + rejected_rows
        )
        outputs = Outputs(spark, out_dir)
        assert_rows_equal(outputs.series(HISTORICAL).read(), stored_rows)
        report_df = outputs.table("reports/satellite_refused_rows").read()
        assert_rows_equal(
            report_df.filter("reason = 'long_label'").drop("reason"), rejected_rows
        )


def test_quality_mask_uses_only_configured_qa_bits(run):
    qa_values = [0, 1, 2, 4, 8, 16, 32, None]
    pixels = [{"qa": qa, "et": 1, "pet": NAN, "ndvi": 2} for qa in qa_values]
    masked_df = run(
        "quality_mask",
        **make_image_tables(
            ("mod16", june_datetime(1), pixels),
            ("myd13", june_datetime(1), pixels),
            ("cover", june_datetime(1), pixels),
        ),
    )
    expected = [
        (0, cx, qa in (0, 2, 4, 32), 1.0 if qa in (0, 2, 4, 32) else None, None, None)
        for cx, qa in enumerate(qa_values)
    ]
    expected += [
        (1, cx, qa not in (1, 2, None), None, None, None if qa in (1, 2, None) else 2.0)
        for cx, qa in enumerate(qa_values)
    ]
    assert_rows_equal(
        masked_df.select("scene_id", "cx", "kept", "et", "pet", "ndvi"), expected
    )


def test_counts_qa_codes_and_keeps_masked_bands_as_null_rows(run):
    tables = make_image_tables(
        (
            "mod17",
            june_datetime(1),
            [{"qa": 0b11001}, {"qa": 0b101000}, {"qa": 0b110, "gpp": 5}, {"qa": None}],
        )
    )
    quality_rows = [
        ("quality", 0, 2, 0.5),
        ("quality", 1, 1, 0.25),
        ("quality", -1, 1, 0.25),
    ]
    cloud_rows = [("cloud", code, 1, 0.25) for code in (3, 1, 0, -1)]
    assert_rows_equal(
        run("qa_bit_summary", **tables).drop("scene_id", "product"),
        quality_rows + cloud_rows,
    )
    scan_df = run("collection_scan", **tables).select("cx", "variable", "value")
    assert_rows_equal(
        scan_df, [(cx, "Gpp", 5.0 if cx == 2 else None) for cx in range(4)]
    )


def test_resampling_assigns_centre_on_boundary_to_east_cell(run):
    downsampled_df = run(
        "resample_coarser",
        **make_image_tables(
            (
                "cover",
                june_datetime(1),
                [{"tre": NAN}, {"tre": 2}, {"tre": 4}, {"tre": 99}],
            )
        ),
    )
    assert_rows_equal(
        downsampled_df.filter("variable = 'TRE'").select("cx", "pixels", "value"),
        [(0, 0, None), (1, 2, 3.0)],
    )
    upsampled_df = run(
        "resample_finer",
        "g",
        **make_image_tables(
            ("myd13", june_datetime(1), [{"ndvi": 1, "qa": 2}, {"ndvi": 7}]),
            grid_id="coarse",
        ),
    )
    assert_rows_equal(
        upsampled_df.select("cx", "ndvi"), [(0, None), (1, 7.0), (2, 7.0)]
    )


def test_composite_selects_max_ndvi_and_breaks_ties_by_time_then_sensor(run):
    tables = make_image_tables(
        (
            "myd13",
            june_datetime(9),
            [{"ndvi": 5000}, {"ndvi": 5000}, {"ndvi": 9000, "qa": 1}],
        ),
        (
            "mod13",
            june_datetime(9),
            [{"ndvi": 5000, "evi": 100}, {"ndvi": 4000}, {"ndvi": NAN}],
        ),
        ("mod13", june_datetime(25), [{"ndvi": 5000}, {"ndvi": 5000}, {"ndvi": -10}]),
    )
    composite_df = run("greenest_pixel_composite", **tables).select(
        "cx", "looks", "scene_id", "ndvi", "evi"
    )
    assert_rows_equal(
        composite_df,
        [(0, 3, 1, 0.5, 0.01), (1, 3, 0, 0.5, None), (2, 1, 2, -0.001, None)],
    )


def test_cover_change_requires_at_least_ten_points(run):
    cover_by_year = {2019: (20, 20), 2020: (10, 29.5), 2021: (20, NAN)}
    tables = make_image_tables(
        *(
            ("cover", datetime(year, 1, 1), [{"tre": tre} for tre in cover])
            for year, cover in cover_by_year.items()
        )
    )
    expected = [(1, 0, "TRE", 2, 20.0, 19.75, 1, 0), (2, 1, "TRE", 1, 10.0, 20.0, 0, 1)]
    assert_rows_equal(run("cover_change", **tables).drop("zone_type", "id"), expected)


def test_same_name_zones_deduplicate_cells_and_shared_borders_do_not_overlap(run):
    zones = [
        ZONE,
        ("county", "0", "n", [[box(1, 0, 2.5, 1)]]),
        ("county", "2", "N", [[box(2.5, 0, 3, 1)]]),
    ]
    tables = {
        "zones": [*zones, ("huc", "3", None, ZONE[3])],
        "weather_cells": readings("pr", (1, 1, 4, 10, None)),
    }
    assert_rows_equal(
        run("historical_by_name", **tables).select("name", "ids", "value"),
        [("n", ["0", "1"], 2.5), ("N", ["2"], 10.0)],
    )
    problems_df = run("county_tiling_check", **tables).select(
        "cx", "problem", "county_ids"
    )
    assert_rows_equal(problems_df, [(1, "overlap", ["0", "1"]), (3, "gap", [])])
    counts_df = (
        run("zone_cell_counts", **tables)
        .filter("id = '0'")
        .select("grid_id", "held_cells", "covered_cells")
    )
    assert_rows_equal(counts_df, [("g", 1, 1.5), ("coarse", 1, 1.0)])


def test_missing_reading_makes_result_depend_on_aggregation_order(run):
    cells = readings("pr", (1, 1, 10), (2, 3, NAN), (2, 5))
    assert_rows_equal(
        run("reduce_order_gap", weather_cells=cells),
        [("county", "1", "pr", JANUARY, 9.0, 9.5, 1)],
    )
    daily_df = run("zonal_daily_weather", weather_cells=cells).select(
        "readings", "value", "lowest", "highest"
    )
    assert_rows_equal(daily_df, [(2, 5.5, 1.0, 10.0), (2, 4.0, 3.0, 5.0)])


def test_extreme_day_counts_at_threshold_boundaries(run):
    cells = readings("tmmx", (1, 305.15, 305.14), (1, 306), (2, 305.15, 300))
    cells += readings("tmmn", (1, 273.15, 273.14)) + readings(
        "pr", (1, 1, 5), (2, 0.99, None)
    )
    extremes_df = run("zonal_weather_extremes", weather_cells=cells).select(
        "indicator", "cells", "mean_days", "most_days"
    )
    assert_rows_equal(
        extremes_df,
        [("hot_days", 2, 1.0, 2), ("frost_days", 2, 0.5, 1), ("wet_days", 1, 1.0, 1)],
    )


def test_layer_gap_precedence_is_missing_then_duplicated_then_incomplete(run):
    gaps_df = run(
        "weather_layer_gaps",
        weather_cells=readings("pr", (1, 0, None), (3, 0), (3, 0), (4, 0)),
    )
    expected = [(2, "absent", 0, 0), (3, "doubled", 2, 1), (4, "incomplete", 1, 1)]
    assert_rows_equal(
        gaps_df, [("pr", date(1979, 1, day), *fields, 2) for day, *fields in expected]
    )


def test_unique_key_check_ignores_zone_name_and_null_keys(run):
    zones = [
        ("1", "a"),
        ("1", "b"),
        ("01", "a"),
        ("2", "a"),
        ("2", "a"),
        (None, "a"),
        (None, "b"),
    ]
    staged_rows = [
        ("county_mod16.csv", "2020-06-09", *zone, "ET", 20, ARRIVAL) for zone in zones
    ]
    stored_rows = make_historical_rows(
        "et_m16", {(2020, 6): None}, "2"
    ) + make_historical_rows("et_m16", {(2020, 6): 2}, None)
    conflicts_df = run(
        "unique_key_check", observations=staged_rows, stored_historical=stored_rows
    )
    assert_rows_equal(
        conflicts_df.select("id", "batch_rows", "already_stored"),
        [("1", 2, False), ("2", 1, True)],
    )


def test_clean_observations_keeps_valid_rows_before_cutoff(run):
    date_band_pairs = [
        ("2020-12-31T23:00:00", "mean"),
        ("2021-01-01", "mean"),
        ("2020-02-30", "ET"),
        ("2020-01-01", "LTR"),
    ]
    cleaned_df = run(
        "clean_observations",
        observations=[
            ("tribe_x.csv", day, "1", "n", band, 20, ARRIVAL)
            for day, band in date_band_pairs
        ],
    )
    assert_rows_equal(
        cleaned_df, [("tribes", "x", "n", "1", "gpp", date(2020, 12, 31), 0.002)]
    )


def test_ensemble_members_conflict_only_when_multiple_have_values(run):
    days = [date(2058, 1, 15), date(2058, 2, 15)]
    tables = {
        "projection_files": [
            (file_id, f"M_s_{member}_pr.nc", "g", days)
            for file_id, member in enumerate(["r2", "r10"])
        ],
        "projection_cells": [
            (0, 1, 0, 0, 1.0004),
            (1, 1, 0, 0, 2),
            (0, 2, 0, 0, 3),
            (1, 2, 0, 0, NAN),
            (1, 3, 0, 0, 9),
        ],
    }
    assert_rows_equal(
        run("projection_member_clashes", **tables),
        [("county", "1", "M", "s", "pr", days[0], ["r10", "r2"], 1.0, 2.0)],
    )
    expected_layers = [
        ("r2", days[0], 1.0004),
        ("r10", days[0], 2.0),
        ("r2", days[1], 3.0),
        ("r10", days[1], None),
    ]
    assert_rows_equal(
        run("layer_dates", **tables).select("member", "date", "value"), expected_layers
    )


def test_projected_change_period_bounds_are_inclusive(run):
    rows = future(
        "A",
        "pr",
        {(2014, 12, 31): 99, (2015, 1, 1): 1, (2034, 12, 31): 3, (2035, 1, 1): 99},
    )
    rows += future(
        "A",
        "pr",
        {(2039, 12, 31): 99, (2040, 1, 1): 5, (2069, 12, 31): 7, (2070, 1, 1): 99},
    )
    rows += future("B", "pr", {(2020, 2, 1): 4, (2050, 2, 1): 4 + 1e-10}) + future(
        "C", "pr", {(2020, 2, 1): 50}
    )
    assert_rows_equal(
        run("projected_change", stored_future=rows),
        [("county", "1", "s", "pr", "DJF", 2, 3.0, 2.0, 0.0, 4.0, 1)],
    )


def test_bias_correction_is_multiplicative_for_precipitation_and_additive_for_temperature(
    run,
):
    rows = future(
        "A",
        "pr",
        {(2015, 1, 15): 2, (2050, 1, 15): 3, (2015, 2, 15): 0, (2050, 3, 15): 1},
    )
    rows += future("A", "tasmax", {(2015, 1, 1): 280, (2016, 1, 1): 282})
    observed_rows = make_historical_rows(
        "pr", {(2015, 1): 4, (2015, 2): 1}
    ) + make_historical_rows("tmmx", {(2015, 1): 270, (2016, 1): 276})
    corrected_df = run(
        "projection_bias_correction",
        stored_future=rows,
        stored_historical=observed_rows,
    )
    expected = [
        (2.0, 1, 4.0),
        (3.0, 1, 6.0),
        (0.0, 1, None),
        (1.0, 0, None),
        (280.0, 2, 272.0),
        (282.0, 2, 274.0),
    ]
    assert_rows_equal(corrected_df.select("value", "pairs", "corrected"), expected)


def test_ensemble_summary_weights_models_equally(run):
    rows = future("A", "pr", {(2050, 1, 1): 0, (2050, 1, 16): 2}) + 2 * future(
        "B", "pr", {(2050, 1, 15): 11}
    )
    summary_df = run(
        "ensemble_summary", stored_future=rows + future("C", "pr", {(2050, 1, 15): NAN})
    )
    assert_rows_equal(
        summary_df.select("models", "mean", "p10", "p50", "p90"),
        [(2, 6.0, 2.0, 6.0, 10.0)],
    )


def test_series_gaps_include_missing_values_and_skip_annual_series(run):
    monthly_values = {
        (2019, 10): None,
        (2019, 11): 1,
        (2019, 12): NAN,
        (2020, 2): 1,
        (2020, 3): 1,
    }
    gaps_df = run(
        "stored_series_gaps",
        stored_historical=make_historical_rows("pr", monthly_values)
        + make_historical_rows("tre", monthly_values)
        + make_historical_rows("xnpp", monthly_values),
    )
    assert_rows_equal(
        gaps_df, [("county", "1", "pr", date(2019, 12, 1), date(2020, 1, 1), 2)]
    )


def test_stored_zones_are_reconciled_by_exact_id_and_name(run):
    rows = [
        row
        for zone in [("1", "n"), ("1", "n "), ("1", None), ("01", "x"), (None, "n")]
        for row in make_historical_rows("pr", {(2020, 1): 1}, *zone)
    ]
    audit_df = run("stored_zone_audit", stored_historical=rows, stored_future=[]).drop(
        "zone_type"
    )
    expected_historical = [
        ("historical", "1", "outdated_name", 3, 2),
        ("historical", "01", "unknown_zone", 1, 0),
    ]
    assert_rows_equal(
        audit_df, [*expected_historical, ("future", "1", "not_loaded", 0, 0)]
    )


def test_normals_cover_thirty_years_and_ties_share_a_rank(run):
    rows = 2 * make_historical_rows(
        "pr", {(1990, 1): 9, (1991, 1): 1, (2020, 1): 3, (2021, 1): 3, (2021, 2): 5}
    )
    normals_df = run("climate_normals", stored_historical=rows).drop(
        "zone_type", "id", "variable"
    )
    assert_rows_equal(normals_df, [(1, 2, 2.0, 2**0.5, 1.0, 3.0)])
    anomalies_df = run("monthly_anomalies", stored_historical=rows).select(
        "value", "anomaly", "years", "rank_high", "percentile"
    )
    expected_january = [
        (9.0, 7.0, 4, 1, 100.0),
        (1.0, -1.0, 4, 4, 25.0),
        *2 * [(3.0, 1.0, 4, 2, 75.0)],
    ]
    assert_rows_equal(anomalies_df, [*expected_january, (5.0, None, 1, 1, 100.0)])


def test_trend_requires_ten_complete_years_and_median_slope_ignores_outlier(run):
    monthly_values = {
        (2000 + year, month): year + 55 * (year == 9)
        for year in range(10)
        for month in range(1, 13)
    }
    trends_df = run(
        "series_trends",
        stored_historical=make_historical_rows("pr", monthly_values)
        + make_historical_rows("etr", monthly_values | {(2003, 5): None}),
    )
    assert_rows_equal(trends_df, [("county", "1", "pr", 10, 2000, 2009, 40.0, 10.0)])


def test_drought_requires_three_consecutive_months_in_lowest_quartile(run):
    dry_months = {
        (2000, 11): 1,
        (2000, 12): 2,
        (2001, 1): 3,
        (2002, 3): 1,
        (2002, 4): 1,
        (2002, 5): 1,
        (2003, 5): 1,
    }
    monthly_values = {
        (year, month): 10 for year in range(2000, 2004) for month in range(1, 13)
    } | dry_months
    spells_df = run(
        "drought_spells", stored_historical=make_historical_rows("pr", monthly_values)
    )
    assert_rows_equal(
        spells_df, [("county", "1", date(2000, 11, 1), date(2001, 1, 1), 3, 6.0)]
    )


def test_rolling_water_balance_is_null_when_window_has_gap(run):
    months = [(2020, month) for month in range(1, 13)] + [(2021, 2)]
    precipitation_rows = make_historical_rows(
        "pr", {month: month[1] + 1 for month in [*months, (2021, 1)]}
    )
    balances_df = run(
        "water_balance",
        stored_historical=precipitation_rows
        + make_historical_rows("etr", dict.fromkeys(months, 1)),
    )
    balances_df = balances_df.filter("date >= '2020-11-01'").drop(
        "zone_type", "id", "date"
    )
    assert_rows_equal(
        balances_df, [(11.0, 30.0, None), (12.0, 33.0, 78.0), (2.0, None, None)]
    )


def test_source_files_are_grouped_without_normalizing_names(run):
    weather_paths = [
        "weather/b/pr_1979.nc",
        "weather/a/pr-1980.nc",
        "weather/PR_1979.nc",
        "weather/pr.nc",
    ]
    staged_paths = [
        "staged/a/tribe_mod13.csv",
        "staged/a/tribe_myd13.csv",
        "staged/a/tribe_mod16.csv",
    ]
    groups_df = run(
        "group_sources",
        inbox_files=[(path, ARRIVAL, b"abc") for path in weather_paths + staged_paths],
    )
    weather_groups = [
        ("weather", "pr", "sum", 2, 6, weather_paths[1::-1]),
        ("weather", "PR", "mean", 1, 3, weather_paths[2:3]),
    ]
    assert_rows_equal(
        groups_df,
        [*weather_groups, ("satellite", "tribe", None, 2, 6, staged_paths[:2])],
    )
