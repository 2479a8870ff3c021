"""Tests that physical plans scale and that the code paths for large inputs produce the same results."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from gridfold import runtime
from gridfold.functions.cells import Grid
from gridfold.jobs import discover_jobs
from gridfold.operators import grids, imagery, screening
from gridfold.operators.zonal import ZoneIndex
from gridfold.plans.sql import load_statements
from tests.support import assert_rows_equal, box, connect_duckdb, write_tables

JOBS = discover_jobs()


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return session


@pytest.fixture
def nothing_fits(session, monkeypatch):
    """Return a session that treats every table as too large to broadcast."""
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(imagery, "MAX_LISTED_SCENES", 0)
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        "historical_upsert",
        "new_zone_backfill",
        "projection_resume_load",
        "routed_append",
        "satellite_extract",
        "zone_overlap",
        "stream_satellite_extract",
    ],
)
def test_results_match_without_broadcast_joins(nothing_fits, odd_dir, job):
    assert_rows_equal(
        JOBS[job](nothing_fits, odd_dir),
        connect_duckdb(odd_dir).sql(load_statements()[job]).fetchall(),
    )


@pytest.mark.parametrize(
    "job",
    [
        "crop_to_zones",
        "resample_coarser",
        "resample_finer",
        "zone_cell_counts",
        "zone_clear_share",
    ],
)
def test_results_match_with_grid_lookup_table(session, odd_dir, monkeypatch, job):
    monkeypatch.setattr(grids, "CONSTANT_GRIDS", 1)
    assert_rows_equal(
        JOBS[job](session, odd_dir),
        connect_duckdb(odd_dir).sql(load_statements()[job]).fetchall(),
    )


def test_supports_three_hundred_grids(session, tmp_path):
    grid_origins = {f"g{n}": (n % 20, n // 20 + 1) for n in range(300)}
    data_dir = write_tables(
        tmp_path,
        grids=[
            (name, x, y, 0.5, 0.5, 2, 2, "EPSG:4326")
            for name, (x, y) in grid_origins.items()
        ],
        zones=[("blm", "1", "n", [[box(2, 3, 12, 8)]])],
        weather_cells=[
            ("pr_1979.nc", "day=28854", name, 0, 0, x, datetime(2021, 1, 1))
            for name, (x, _) in grid_origins.items()
        ],
    )
    assert_rows_equal(
        JOBS["historical_table"](session, data_dir),
        [("blm", "n", "1", "pr", date(1979, 1, 1), 6.5)],
    )
    assert JOBS["crop_to_zones"](session, data_dir).count() == 50


def test_skewed_tile_is_spread_across_partitions(nothing_fits):
    nothing_fits.conf.set("spark.sql.shuffle.partitions", "20")
    zones_df = nothing_fits.createDataFrame(
        [("huc", "1", [[box(0, 0, 6, 8)]])], ["zone_type", "id", "geometry"]
    )
    pixels_df = nothing_fits.range(64 * 500).selectExpr(
        "id div 64 AS scene_id",
        "'g' AS grid_id",
        "int(id % 8) AS cx",
        "int(id % 64 div 8) AS cy",
    )
    joined_df = ZoneIndex.by_coverage(
        zones_df, [Grid("g", 0.0, 8.0, 1.0, 1.0, 8, 8)]
    ).attach(pixels_df)
    partition_sizes = [
        row_count
        for _, row_count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 48 * 500
    assert len(partition_sizes) == 20 and max(partition_sizes) < 0.1 * sum(
        partition_sizes
    )


def test_key_conflict_check_shuffles_only_multi_member_runs(
    session, odd_dir, monkeypatch
):
    checked_dfs = []
    original_check = screening.key_clashes
    monkeypatch.setattr(
        screening,
        "key_clashes",
        lambda df, *args: checked_dfs.append(df) or original_check(df, *args),
    )
    JOBS["projection_table"](session, odd_dir)
    assert_rows_equal(
        checked_dfs[0].select("model", "variable").distinct(), [("M-1", "pr")]
    )


def test_comparison_period_filter_is_pushed_down(session, sample_dir, plan_of):
    plan = plan_of(JOBS["projected_change"](session, sample_dir))
    assert re.search(r"PushedFilters: \[[^\n]*LessThanOrEqual\(date,2069-12-31", plan)


def test_large_layer_lookup_is_not_broadcast(session, sample_dir, plan_of, monkeypatch):
    assert "BroadcastHashJoin" in plan_of(JOBS["layer_dates"](session, sample_dir))
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    assert "Broadcast" not in plan_of(JOBS["layer_dates"](session, sample_dir))


def test_small_index_avoids_shuffling_pixels(session, sample_dir, plan_of):
    plan = plan_of(JOBS["zone_clear_share"](session, sample_dir))
    assert len(re.findall(r"- Exchange ", plan)) == 1
    assert re.search(r"PushedFilters: \[[^\n]*In\(scene_id", plan)
    assert "ReadSchema: struct<scene_id:bigint,cx:int,cy:int,qa:int>" in plan


def test_large_index_shuffles_pixels_once_by_tile(
    session, sample_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    shuffles = re.findall(
        r"- Exchange (.*)", plan_of(JOBS["zone_clear_share"](session, sample_dir))
    )
    assert ["bucket" in shuffle for shuffle in shuffles] == [False, True, True]


def test_bounding_box_is_pushed_down_and_all_joins_are_equi_joins(
    session, sample_dir, plan_of
):
    plan = plan_of(JOBS["historical_by_coverage"](session, sample_dir))
    assert re.search(r"PushedFilters: \[[^\n]*LessThanOrEqual\(cx,", plan)
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.mark.parametrize(
    "job",
    [
        "climate_normals",
        "monthly_anomalies",
        "series_trends",
        "drought_spells",
        "water_balance",
        "ensemble_summary",
    ],
)
def test_series_statistics_shuffle_once(session, sample_dir, plan_of, job):
    assert plan_of(JOBS[job](session, sample_dir)).count("Exchange") == 1
