"""Check that every job with a reference SQL query returns the same result as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from gridfold.jobs import discover_jobs
from gridfold.plans.sql import load_statements
from tests.support import assert_rows_equal, connect_duckdb

JOBS = discover_jobs()
STATEMENTS = load_statements()


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the jobs for all selected test cases up front; they are too small to saturate Spark when run serially."""

    def run_job(job, data_dir):
        df = JOBS[job](spark, data_dir)
        return df.columns, df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(
            run_job, case["job"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_reference_sql(request, results, job, tables):
    expected = connect_duckdb(request.getfixturevalue(tables)).sql(STATEMENTS[job])
    columns, rows = results.pop((job, tables)).result()
    assert columns == expected.columns
    assert rows
    assert_rows_equal(rows, expected.fetchall())
