"""Check that jobs with reference SQL match DuckDB's rows and types on realistic, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from feedgauge.catalog import discover_jobs, restatement
from tests.support import assert_same_rows, query_duckdb_table, collect_dicts

JOBS = discover_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name, job in JOBS.items() if restatement(job)]
DATA_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected test case. Jobs run concurrently because small jobs leave most cores idle."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = dict.fromkeys(
        (params["name"], params["data"]) for params in selected_params
    )
    data_dirs = {
        fixture_name: request.getfixturevalue(fixture_name) for _, fixture_name in cases
    }
    pool = ThreadPoolExecutor(6)

    def run_job(job_name, fixture_name):
        return JOBS[job_name](spark, data_dirs[fixture_name]).toArrow()

    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


def get_column_types(table):
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


@pytest.mark.parametrize("data", DATA_FIXTURES)
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(request, results, name, data):
    actual = results[name, data].result()
    expected = query_duckdb_table(
        restatement(JOBS[name]), request.getfixturevalue(data)
    )
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(collect_dicts(actual), collect_dicts(expected))
    assert actual.num_rows or data == "empty_dir"


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_REFERENCE_SQL]
)
def test_job_without_reference_sql_returns_only_finite_numbers(results, name, data):
    rows = collect_dicts(results[name, data].result())
    assert all(
        abs(value) < float("inf")
        for row in rows
        for value in row.values()
        if isinstance(value, float)
    )
    assert rows or data == "empty_dir"


@pytest.mark.parametrize("data", ["awkward_dir"])
@pytest.mark.parametrize("name", JOBS)
def test_job_output_matches_documented_schema(results, name, data):
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    (documented_schema,) = re.findall(rf"\*\*{name}\*\*.*\n  `(.*)`", jobs_doc)
    schema = from_arrow_schema(results[name, data].result().schema)
    assert documented_schema == ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
