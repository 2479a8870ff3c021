"""Tests that driver and per-task memory usage stay bounded as tables grow."""

from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from gridfold import runtime
from gridfold.jobs import discover_jobs
from gridfold.operators import zonal
from gridfold.operators.screening import validate_rows
from gridfold.plans.sql import load_statements
from gridfold.plans.zones import DEFAULT_STATE
from gridfold.schemas import HISTORICAL
from gridfold.sinks.outputs import Outputs
from gridfold.sinks.table import Table
from tests.support import assert_rows_equal, box, connect_duckdb, write_tables

JOBS = discover_jobs()


@pytest.fixture
def session(spark):
    return spark.newSession()


@pytest.mark.parametrize(
    "job",
    [
        "cell_zone_coverage",
        "extraction_drift",
        "satellite_extract",
        "scenes_to_monthly",
        "stream_satellite_extract",
        "native_grid_extract",
        "zone_type_onboarding",
    ],
)
def test_large_index_from_small_geometries_is_not_broadcast(
    session, sample_dir, monkeypatch, capsys, job
):
    def explain_and_stop(spans_df):
        spans_df.explain()
        raise InterruptedError("stopped on purpose")

    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(zonal, "materialize", explain_and_stop)
    with pytest.raises(Exception, match="stopped on purpose"):
        JOBS[job](session, sample_dir)
    plans = capsys.readouterr().out
    assert "cx_lo" in plans and "Join" in plans and "Broadcast" not in plans


def read_rows_by_task(table_path):
    """Return the number of rows written to a Parquet table by each task of each write."""
    row_counts = Counter()
    for file in Path(table_path).rglob("part-*.parquet"):
        row_counts[file.name.partition(".")[0]] += pq.read_metadata(file).num_rows
    return list(row_counts.values())


def test_duplicate_rows_are_written_by_multiple_tasks(session, out_dir, monkeypatch):
    monkeypatch.setattr(runtime, "TASK_ROWS", 100)
    row = ("huc", "n", "1", "pr", date(2020, 1, 1), 1.0)
    duplicates_df = (
        session.range(0, 800, 1, 8).select(*map(lit, row)).toDF(*HISTORICAL.columns)
    )
    assert_rows_equal(
        Outputs(session, out_dir).series(HISTORICAL).adopt(duplicates_df).read(),
        [row] * 800,
    )
    assert max(read_rows_by_task(f"{out_dir}/historical")) <= 200


@pytest.mark.parametrize(
    "job",
    [
        "new_zone_backfill",
        "historical_bulk_load",
        "purge_satellite_variables",
        "satellite_purge_reload",
        "county_series_refresh",
        "historical_upsert",
        "routed_append",
        "satellite_product_refresh",
    ],
)
def test_large_shard_is_written_by_multiple_tasks(
    session, odd_dir, tmp_path, out_dir, monkeypatch, job
):
    stored_rows = [
        ("county", "n", f"z{n}", "pr", date(2020, 1, 1), 1.0) for n in range(6000)
    ]
    data_dir = write_tables(
        tmp_path / "in", stored_historical=stored_rows, county_outlines=[]
    )
    for table_path in Path(odd_dir).iterdir():
        if not Path(data_dir, table_path.name).exists():
            Path(data_dir, table_path.name).symlink_to(table_path)
    monkeypatch.setattr(runtime, "TASK_ROWS", 1000)
    JOBS[job](session, data_dir, out_dir)
    assert max(read_rows_by_task(f"{out_dir}/historical")) < 2000
    assert_rows_equal(
        Outputs(session, out_dir)
        .series(HISTORICAL)
        .read()
        .filter("id RLIKE '^z[0-9]+$'"),
        stored_rows,
    )


def write_skewed_month(input_dir):
    """Write new weather data for two counties, one already stored, plus unrelated stored rows skewed to that month.

    Return the data directory and the unrelated rows.
    """
    month = date(1979, 1, 1)
    unchanged_rows = [("county", "n", f"z{n}", "pr", month, 1.0) for n in range(6000)]
    unchanged_rows += [("county", "n", None, "pr", month, 1.0)] * 2 + [
        ("county", "n", "z0", "pr", date(1978, 1, 1), 1.0)
    ]
    data_dir = write_tables(
        input_dir,
        grids=[("g", -101.0, 46.0, 2.0, 2.0, 1, 1, "EPSG:4326")],
        zones=[
            ("county", zone_id, "n", [[box(-101, 44, -99, 46)]]) for zone_id in "12"
        ],
        weather_cells=[
            ("pr_1979.nc", "day=28854", "g", 0, 0, 3.0, datetime(2021, 1, 1))
        ],
        stored_historical=[("county", "n", "1", "pr", month, 2.0), *unchanged_rows],
    )
    return data_dir, unchanged_rows


def max_rows_per_partition(df):
    return max(
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    )


def test_large_upsert_labels_changes_in_bounded_partitions(
    session, tmp_path, monkeypatch
):
    data_dir, unchanged_rows = write_skewed_month(tmp_path)
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(runtime, "TASK_ROWS", 1000)
    result_df = JOBS["historical_upsert"](session, data_dir)
    changes = {"1": "updated", "2": "inserted"}
    changed_rows = [
        ("county", "n", zone_id, "pr", date(1979, 1, 1), 3.0, change)
        for zone_id, change in changes.items()
    ]
    assert_rows_equal(
        result_df, changed_rows + [(*row, "kept") for row in unchanged_rows]
    )
    assert max_rows_per_partition(result_df) < 2000


def test_large_refresh_labels_changes_in_bounded_partitions(
    session, tmp_path, monkeypatch
):
    data_dir, unchanged_rows = write_skewed_month(tmp_path)
    geometry = [[box(-1000, -1000, 1000, 1000)]]
    write_tables(
        tmp_path,
        county_outlines=[(zone_id, "n", DEFAULT_STATE, geometry) for zone_id in "12"],
    )
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 200)
    monkeypatch.setattr(runtime, "TASK_ROWS", 1000)
    result_df = JOBS["county_series_refresh"](session, data_dir)
    changes = {"1": (2.0, "recomputed"), "2": (None, "added")}
    changed_rows = [
        ("n", zone_id, "pr", date(1979, 1, 1), 3.0, *change)
        for zone_id, change in changes.items()
    ]
    assert_rows_equal(
        result_df, changed_rows + [(*row[1:], None, "kept") for row in unchanged_rows]
    )
    assert max_rows_per_partition(result_df) < 2000


def test_large_shard_is_merged_in_bounded_partitions(session, out_dir, monkeypatch):
    def make_rows(value, *zone_ids):
        return [
            ("huc", "n", zone_id, "pr", date(2020, 1, 1), value) for zone_id in zone_ids
        ]

    unchanged_rows = make_rows(1.0, *map(str, range(6000)))
    upsert_rows = make_rows(3.0, "old", "new", None)
    stored_df = session.createDataFrame(
        unchanged_rows + make_rows(2.0, "old", "old", None), HISTORICAL.schema
    )
    tables = Outputs(session, out_dir).series(HISTORICAL).adopt(stored_df)
    max_partition_sizes = []
    original_write = Table._write

    def count_and_write(table, df, **options):
        max_partition_sizes.append(max_rows_per_partition(df))
        return original_write(table, df, **options)

    monkeypatch.setattr(runtime, "TASK_ROWS", 1000)
    monkeypatch.setattr(Table, "_write", count_and_write)
    tables.upsert(session.createDataFrame(upsert_rows, HISTORICAL.schema))
    assert_rows_equal(tables.read(), unchanged_rows + upsert_rows)
    assert max(max_partition_sizes) < 2000


def test_large_csv_datasets_are_written_by_multiple_tasks(
    session, out_dir, monkeypatch
):
    monkeypatch.setattr(runtime, "TASK_ROWS", 1000)
    df = session.range(6000).selectExpr("string(id) AS id")
    datasets = Outputs(session, out_dir).csv("large").replace(df, lit("one"), ["id"])
    assert (
        max(
            len(file.read_text().splitlines())
            for file in Path(out_dir).rglob("part-*.csv")
        )
        < 2000
    )
    assert_rows_equal(datasets.read().select("id"), df)


def test_readings_are_written_and_joined_in_bounded_partitions(
    session, tmp_path, out_dir, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "in",
        grids=[("g", 0.0, 10.0, 1.0, 1.0, 10, 10, "EPSG:4326")],
        zones=[("blm", "1", "n", [[box(0, 0, 10, 10)]])],
        weather_cells=[
            (
                f"{variable}_1979.nc",
                f"day={28854 + day}",
                "g",
                cell % 10,
                cell // 10,
                value,
                datetime(2021, 1, 1),
            )
            for variable, value in (("pr", 3.0), ("etr", 1.0))
            for day in range(30)
            for cell in range(100)
        ],
    )
    partition_sizes = []
    original_attach = zonal.ZoneIndex.attach

    def count_and_attach(index, cells_df):
        partition_sizes.extend(
            row_count
            for _, row_count in cells_df.groupBy(spark_partition_id()).count().collect()
        )
        return original_attach(index, cells_df)

    monkeypatch.setattr(runtime, "TASK_ROWS", 500)
    monkeypatch.setattr(zonal.ZoneIndex, "attach", count_and_attach)
    balances_df = JOBS["stream_daily_water_balance"](session, data_dir, out_dir)
    assert_rows_equal(
        balances_df,
        [("blm", "1", date(1979, 1, 1 + day), 100, 3.0, 1.0, 2.0) for day in range(30)],
    )
    assert (
        max(read_rows_by_task(f"{out_dir}/balance_readings")) < 1000
        and max(partition_sizes) < 1000
    )


def test_ensemble_summary_partition_count_scales_with_row_count(
    session, tmp_path, monkeypatch
):
    stored_rows = [
        ("huc", "n", str(n), model, "ssp245", "pr", date(2030, 1, 1), n)
        for n in range(1000)
        for model in "AB"
    ]
    data_dir = write_tables(tmp_path, stored_future=stored_rows)
    monkeypatch.setattr(runtime, "TASK_ROWS", 600)
    summary_df = JOBS["ensemble_summary"](session, data_dir)
    assert (
        max(
            row_count
            for _, row_count in summary_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < 150
    )
    assert_rows_equal(
        summary_df,
        connect_duckdb(data_dir).sql(load_statements()["ensemble_summary"]).fetchall(),
    )


@pytest.mark.parametrize("with_stored", [True, False])
def test_large_key_conflict_set_is_not_reshuffled_per_consumer(
    session, monkeypatch, capsys, with_stored
):
    def make_rows(*zone_ids):
        return [
            ("huc", "n", zone_id, "pr", date(2020, 1, 1), 1.0) for zone_id in zone_ids
        ]

    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 0)
    incoming_df = session.createDataFrame(
        make_rows("new", "old", "twice", "twice", None, None, "x" * 65),
        HISTORICAL.schema,
    )
    stored_df = session.createDataFrame(
        make_rows("old", "old", "twice", "other", None), HISTORICAL.schema
    )
    valid_df, rejected_df = validate_rows(
        incoming_df, HISTORICAL, stored_df if with_stored else None
    )
    valid_df.explain()
    rejected_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_rows_equal(
        valid_df,
        make_rows("new", None, None) + ([] if with_stored else make_rows("old")),
    )
    reasons = [
        ("x" * 65, "long_label"),
        ("twice", "repeated_key"),
        ("twice", "repeated_key"),
    ]
    assert_rows_equal(
        rejected_df.select("id", "reason"),
        reasons + ([("old", "stored_key")] if with_stored else []),
    )
