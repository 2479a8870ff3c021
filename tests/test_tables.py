"""Tests for table writes, constraint validation and CSV export."""

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from gridfold.identity import fingerprint
from gridfold.operators.screening import validate_batches, validate_rows
from gridfold.schemas import FUTURE, HISTORICAL
from gridfold.sinks.outputs import Outputs
from gridfold.sinks.table import Step, Table
from tests.support import NAN, assert_rows_equal, stopping_at

DAY = date(2020, 1, 1)


@pytest.fixture
def open_table(spark, out_dir):
    return lambda: Table(spark, f"{out_dir}/t", {"parity": expr("coalesce(k % 2, 0)")})


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "k int, v string")


@pytest.fixture
def history(spark):
    return lambda *rows: spark.createDataFrame(rows, HISTORICAL.schema)


def test_merge_rewrites_only_affected_partitions(open_table, pairs):
    table = open_table()
    table.append(pairs((1, "a"), (2, "b"), (2, "b"), (4, "c"), (None, "d")))
    snapshot_df = table.read()
    odd_partition_dirs = table.folders(["parity=1"])
    table.merge(pairs((2, "B"), (6, "E"), (None, "D")), ["k"])
    assert_rows_equal(
        open_table().read(), [(1, "a"), (2, "B"), (4, "c"), (6, "E"), (None, "D")]
    )
    assert table.folders(["parity=1"]) == odd_partition_dirs
    assert snapshot_df.filter("v = 'b'").count() == 2


def test_interrupted_write_leaves_table_unchanged(open_table, pairs):
    open_table().append(pairs((1, "a")), Step("load", 1))
    with stopping_at("t", 1):
        open_table().replace(pairs((3, "b")), step=Step("load", 2))
    table = open_table()
    assert_rows_equal(table.read(), [(1, "a")])
    assert table.has_done(Step("load", 1))
    assert not table.has_done(Step("load", 2))


def test_second_concurrent_writer_fails(open_table, pairs):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.append(pairs((1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.append(pairs((1, "b")))
    assert_rows_equal(open_table().read(), [(1, "a")])


def test_reading_missing_table_raises(open_table):
    with pytest.raises(FileNotFoundError):
        open_table().read()


def test_series_tables_match_columns_by_name_and_enforce_max_label_length(
    spark, out_dir, history
):
    tables = Outputs(spark, out_dir).series(HISTORICAL)
    valid_row = ("huc", "é" * 64, "09040001", "pr", DAY, 1.0)
    tables.append(
        history(valid_row).select(*reversed(HISTORICAL.columns), lit("extra"))
    )
    with pytest.raises(Exception, match="no label over 64"):
        tables.append(
            history(
                ("blm", "a", "1", "pr", DAY, 1.0), ("blm", "a", "2", "p" * 65, DAY, 1.0)
            )
        )
    assert_rows_equal(tables.read(), [valid_row])
    tables.create_views()
    assert_rows_equal(spark.sql("SELECT * FROM historical_huc"), [valid_row[1:]])
    assert spark.table("historical_blm").isEmpty()


def test_delete_variables_matches_exactly_and_is_idempotent(spark, out_dir, history):
    retained_rows = [
        ("tribes", "n", "1", variable, DAY, NAN)
        for variable in ("NDVI", "ndvi ", "evi", "pr", None)
    ]
    retained_rows.append(("blm", "n", "1", "ndvi", DAY, 1.0))
    deleted_rows = [
        ("tribes", None, None, "ndvi", None, None),
        ("tribes", "n", "1", "tmmx", DAY, 1.0),
    ]
    tables = (
        Outputs(spark, out_dir)
        .series(HISTORICAL)
        .adopt(history(*retained_rows, *deleted_rows))
    )
    for _ in range(2):
        tables.delete_variables(["ndvi", "tmmx", "absent"], ["tribes"])
        assert_rows_equal(tables.read(), retained_rows)


def test_clustering_colocates_series_in_few_files(spark, out_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "20")
    stored_df = session.range(12_000).selectExpr(
        "'huc' AS zone_type",
        "'n' AS name",
        "if(id % 2 = 0, 'pr', 'etr') AS variable",
        "make_date(2020, id div 1000 + 1, 1) AS date",
        "1D AS value",
        "lpad(id div 2 % 500, 4, '0') AS id",
    )
    tables = Outputs(session, out_dir).series(HISTORICAL)
    tables.cluster(stored_df)

    series_df = tables.fetch_series("huc", "0123", "pr")
    assert [row.date.month for row in series_df.collect()] == list(range(12, 0, -1))
    rows_per_file = [
        pq.ParquetFile(path).read().to_pylist()
        for path in Path(out_dir).rglob("*.parquet")
    ]
    keys_per_file = [
        [(row["variable"], row["id"], -row["date"].month) for row in rows]
        for rows in rows_per_file
    ]
    assert len(rows_per_file) == 20
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert (
        sum(keys[0][:2] <= ("pr", "0123") <= keys[-1][:2] for keys in keys_per_file)
        <= 2
    )


def test_rows_are_rejected_with_first_matching_reason(history):
    cases = [
        (("a", "new"), None),
        (("a", "twice"), "repeated_key"),
        (("b", "twice"), "repeated_key"),
        (("é" * 65, "long twin"), "long_label"),
        (("short", "long twin"), None),
        (("renamed", "old"), "stored_key"),
        (("a", None), None),
        (("a", None), None),
        (("keyless twin", None), None),
    ]
    stored_df = history(
        ("huc", "a", "old", "pr", DAY, 2.0),
        ("huc", "keyless twin", None, "pr", DAY, 1.0),
    )
    valid_df, rejected_df = validate_rows(
        history(*(("huc", *zone, "pr", DAY, 1.0) for zone, _ in cases)),
        HISTORICAL,
        stored_df,
    )
    assert_rows_equal(
        valid_df.select("name", "id"), [zone for zone, reason in cases if not reason]
    )
    assert_rows_equal(
        rejected_df.select("name", "id", "reason"),
        [(*zone, reason) for zone, reason in cases if reason],
    )


def test_future_rows_differing_only_by_model_do_not_conflict(spark):
    df = spark.createDataFrame(
        [("huc", "n", "1", model, "s", "pr", DAY, 1.0) for model in "AB"], FUTURE.schema
    )
    validation_df = validate_batches(df, ["model"], FUTURE, df.filter("model = 'B'"))
    assert_rows_equal(validation_df, [("A", 1, None), ("B", 1, "stored_key")])


def test_fingerprint_depends_on_content_not_row_order(spark):
    def hash_rows(*rows):
        return fingerprint(spark.createDataFrame(rows, "a string, b string"))

    assert (
        hash_rows(("x", None), ("y", "z"))
        == hash_rows(("y", "z"), ("x", None))
        != hash_rows((None, "x"), ("y", "z"))
    )


labels = st.none() | st.text(" \t\r\n,\"\\#'NA0é’😀", max_size=6)
series_rows = st.tuples(
    labels, labels, labels, st.none() | st.dates(), st.none() | st.floats()
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(series_rows, min_size=40, max_size=40))
@example([(None,) * 5, ("a\r\nb", "09040001", "\r", DAY, 0.1 + 0.2)])
@example(
    [
        ("#", '""', "NA", None, 5e-324),
        ("\\", " ", "\n", DAY, 1e22),
        ("\0", "a\0b", "\ufeff", DAY, -0.0),
    ]
)
def test_csv_export_round_trips_with_spark_and_stdlib_readers(spark, rows):
    df = spark.createDataFrame([("huc", *row) for row in rows], HISTORICAL.schema)
    exported = Outputs(spark).export(HISTORICAL, df)
    expected = [
        (
            *(label or None for label in row[:3]),
            row[3],
            row[4] if row[4] == row[4] else None,
        )
        for row in rows
    ]
    assert_rows_equal(exported.read().drop("dataset"), expected, tolerance=0)

    (path,) = Path(exported.folders()["huc_historical"]).glob("*.csv")
    with open(path, newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file)
    assert header == ["name", "id", "variable", "date", "value"]
    assert sorted(record[:4] for record in records) == sorted(
        [str(field or "") for field in row[:4]] for row in rows
    )
