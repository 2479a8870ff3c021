"""Tests for incremental loads of changed input into already populated tables."""

from datetime import date, datetime
from itertools import count

import pytest

from gridfold.identity import InputChangedError
from gridfold.plans import satellite
from gridfold.plans.bulk_loads import historical_bulk_load
from gridfold.plans.database import database_rebuild
from gridfold.schemas import HISTORICAL
from gridfold.sinks.outputs import Outputs
from tests.support import assert_rows_equal, stopping_at, write_tables

ARRIVAL = datetime(2021, 1, 1)
JANUARY = date(2020, 1, 1)


@pytest.fixture
def inputs(tmp_path):
    """Return a factory that writes input tables to a new directory on each call."""
    counter = count()
    return lambda **tables: write_tables(
        tmp_path / f"in{next(counter)}", **{"stored_historical": [], **tables}
    )


@pytest.fixture
def stored(spark, out_dir):
    return (
        lambda: Outputs(spark, out_dir).series(HISTORICAL).read().select("id", "value")
    )


@pytest.fixture
def bulk_load(spark, inputs, out_dir):
    """Return a function that loads one CSV row per batch and returns the loaded values and rejection reasons."""

    def run_load(**batches):
        files = [
            (
                f"load/{batch}/huc_historical.csv",
                ARRIVAL,
                f"header\nn,{zone_id},pr,2020-01-01,{value}".encode(),
            )
            for batch, (zone_id, value) in batches.items()
        ]
        loaded_rows = historical_bulk_load(
            spark, inputs(inbox_files=files), out_dir
        ).collect()
        rejected_files = (
            Outputs(spark, out_dir)
            .table("reports/historical_refused_files")
            .read()
            .collect()
        )
        return sorted(row.value for row in loaded_rows), {
            row.path.split("/")[1]: row.reason for row in rejected_files
        }

    return run_load


def cover(zone_id, value, prefix="tribe"):
    return f"{prefix}_cover.csv", "2020-01-01", zone_id, "n", "TRE", value, ARRIVAL


def test_corrected_file_is_rejected_and_not_returned(bulk_load, stored):
    assert bulk_load(a=("1", 1)) == ([1], {})
    assert bulk_load(a=("1", 99)) == ([], {"a": "stored_key"})
    assert_rows_equal(stored(), [("1", 1.0)])


def test_added_file_does_not_duplicate_rows_or_change_rejections(bulk_load, stored):
    initial_batches = {
        "keyless": ("", 1),
        "keyed": ("1", 2),
        "twin": ("2", 3),
        "other_twin": ("2", 4),
    }
    expected_rejections = {"twin": "repeated_key", "other_twin": "repeated_key"}
    assert bulk_load(**initial_batches) == ([1, 2], expected_rejections)
    with stopping_at("historical", 1):
        bulk_load(**initial_batches, added=("", 5))
    assert bulk_load(**initial_batches, added=("", 5)) == (
        [1, 2, 5],
        expected_rejections,
    )
    assert_rows_equal(stored(), [(None, 1.0), ("1", 2.0), (None, 5.0)])

    assert bulk_load(twin=("2", 3)) == ([3], {})


def test_routed_batch_is_rejected_when_revised_and_reloaded_after_purge(
    spark, inputs, out_dir, stored
):
    def append(*rows):
        return satellite.routed_append(spark, inputs(observations=rows), out_dir).drop(
            "product", "offered_rows"
        )

    null_key_row = cover(None, 7.0, "huc")
    assert_rows_equal(
        append(cover("1", 1.0), null_key_row),
        [("tribes", "loaded", 1, 1), ("huc", "loaded", 1, 1)],
    )
    assert_rows_equal(
        append(cover("1", 99.0), null_key_row),
        [("tribes", "stored_key", 0, 1), ("huc", "loaded", 1, 1)],
    )
    satellite.purge_satellite_variables(spark, out_dir, out_dir)
    assert_rows_equal(
        append(cover("1", 1.0), null_key_row),
        [("tribes", "loaded", 1, 1), ("huc", "loaded", 1, 1)],
    )
    assert_rows_equal(stored(), [("1", 1.0), (None, 7.0)])


def test_null_key_rows_are_inserted_without_duplicating_existing_rows(
    spark, inputs, out_dir, stored
):
    for rows in (
        [cover(None, 1.0)],
        [cover(None, 1.0), cover("1", 2.0)],
        [cover(None, 3.0)],
    ):
        satellite.satellite_monthly(spark, inputs(observations=rows), out_dir)
        assert (
            Outputs(spark, out_dir)
            .table("reports/satellite_refused_rows")
            .read()
            .isEmpty()
        )
    assert_rows_equal(stored(), [(None, 1.0), ("1", 2.0), (None, 3.0)])


def test_raises_when_stored_input_changes_after_initial_load(spark, inputs, out_dir):
    def purge(value):
        rows = [("huc", "n", "1", "pr", JANUARY, value)]
        return satellite.purge_satellite_variables(
            spark, inputs(stored_historical=rows), out_dir
        )

    assert purge(1.0).count() == purge(1.0).count() == 1
    with pytest.raises(InputChangedError):
        purge(2.0)


def test_rebuild_raises_when_resumed_with_changed_input(spark, tmp_path, out_dir):
    empty_tables = dict.fromkeys(
        ["projection_cells", "projection_files", "weather_cells", "grids", "zones"], []
    )
    input_dir = tmp_path / "an input"
    database_rebuild(
        spark,
        write_tables(input_dir, observations=[cover("1", 1.0)], **empty_tables),
        out_dir,
    )
    with pytest.raises(InputChangedError):
        database_rebuild(
            spark, write_tables(input_dir, observations=[cover("1", 2.0)]), out_dir
        )
