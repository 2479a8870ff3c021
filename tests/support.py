"""Helpers for building small test inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridfold.schemas import INPUT_TABLES
from gridfold.storage import Folder

NAN = float("nan")


def write_rows(path: Path, table: str, rows: Iterable[tuple | dict]) -> None:
    """Write one Parquet file with an input table's schema. Columns missing from a dict row are set to null."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write the named input tables and return the data directory to pass to a job."""
    for name, rows in tables.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_loose_files(folder: Path, files: dict[str, bytes]) -> str:
    """Write raw files to their relative paths in the inbox and return the data directory to pass to a job."""
    for path, content in files.items():
        (folder / "inbox" / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / "inbox" / path).write_bytes(content)
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each input table in the data directory."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        if Path(f"{data_dir}/{name}.parquet").exists():
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
    return connection


@contextmanager
def stopping_at(table: str, commit: int) -> Iterator[None]:
    """Simulate a crash during the nth commit to a table, after its data is written, and assert that the block fails."""
    original_create_text = Folder.create_text
    commit_counter = count(1)

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if (
            folder.path.endswith(f"/out/{table}/_versions")
            and next(commit_counter) >= commit
        ):
            raise InterruptedError("stopped on purpose")
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def ring(*points: tuple[float, float]) -> list[list[float]]:
    return [[float(x), float(y)] for x, y in (*points, points[0])]


def box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    return ring((west, south), (east, south), (east, north), (west, north))


def assert_rows_equal(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order but counting duplicates. Floats are compared within a tolerance."""
    actual, expected = _to_multiset(actual), _to_multiset(expected)
    assert (
        actual.total() == expected.total()
    ), f"{actual.total()} rows instead of {expected.total()}"
    unmatched_rows = (
        sorted(diff.elements(), key=_row_sort_key)
        for diff in (actual - expected, expected - actual)
    )
    mismatches = [
        pair for pair in zip(*unmatched_rows) if not _approx_equal(*pair, tolerance)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def _to_multiset(rows: DataFrame | Iterable) -> Counter:
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def _to_hashable(values: Iterable) -> tuple:
    return tuple(
        [_to_hashable(value) if type(value) is list else value for value in values]
    )


def _row_sort_key(row: tuple) -> tuple:
    exact_fields = [
        repr(value) for value in row if not isinstance(value, float | tuple)
    ]
    return exact_fields, [
        _format_rounded(value) for value in row if isinstance(value, float | tuple)
    ]


def _format_rounded(value) -> str:
    if isinstance(value, tuple):
        return " ".join(map(_format_rounded, value))
    return f"{value:.6f}" if isinstance(value, float) else repr(value)


def _approx_equal(left, right, tolerance: float) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(
            _approx_equal(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float | int):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
