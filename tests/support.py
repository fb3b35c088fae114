"""Helpers for building small test tables and comparing results. All rows built here are synthetic."""

from __future__ import annotations

import itertools
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feedgauge.sources import tables

TABLES = {
    "feed": tables.FEED,
    "messages": tables.MESSAGES,
    "posts": tables.POSTS,
    "exports": tables.FEED_EXPORTS,
    "experiments": tables.EXPERIMENTS,
    "campaigns": tables.CAMPAIGNS,
    "metrics": tables.USER_METRICS,
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def _make_event(user_id: int, time: str | datetime, **columns) -> dict:
    time = at(time) if isinstance(time, str) else time
    defaults = {
        "gender": 0,
        "age": 30,
        "os": "iOS",
        "source": "ads",
        "country": "Aland",
        "received_at": time,
    }
    return {"user_id": user_id, "time": time, **defaults, **columns}


def action(
    user_id: int, time: str | datetime, kind: str | None = "view", **columns
) -> dict:
    """Build a row for the feed table."""
    return _make_event(
        user_id, time, **{"action": kind, "post_id": 1, "exp_group": 1, **columns}
    )


def message(
    user_id: int, time: str | datetime, receiver_id: int | None, **columns
) -> dict:
    """Build a row for the messages table."""
    return _make_event(user_id, time, receiver_id=receiver_id, **columns)


def make_records(table_name: str, *rows: tuple) -> list[dict]:
    """Convert tuples in the table's schema order to dictionaries keyed by column name."""
    return [
        dict(zip(TABLES[table_name].schema.names, row, strict=True)) for row in rows
    ]


def add_files(data_dir: Path, **rows_by_table: Iterable[Mapping]) -> str:
    """Append one Parquet file to each named table in a data directory. Other missing tables are created empty."""
    for name, table in TABLES.items():
        table_path = Path(table.location(str(data_dir)))
        if name in rows_by_table or not table_path.exists():
            table_path.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                list(rows_by_table.get(name, ())), to_arrow_schema(table.schema)
            )
            pq.write_table(arrow_table, table_path / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def make_df(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Create a DataFrame from column names and their values."""
    return spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )


def list_data_files(directory: Path | str) -> set[str]:
    """List Parquet data files recursively. Writes use unique names, so an unchanged name means an unchanged file."""
    files = (
        path.relative_to(directory)
        for path in Path(directory).rglob("*.parquet")
        if path.is_file()
    )
    return {str(file) for file in files if "_progress" not in file.parts}


@contextmanager
def fail_on_call(
    owner: type, method: str, number: int, after: bool = True
) -> Iterator[None]:
    """Simulate a crash right after, or instead of, the given call of a method."""
    original_method = getattr(owner, method)
    call_counter = itertools.count(1)

    def call_or_fail(*args):
        should_fail = next(call_counter) == number
        result = original_method(*args) if after or not should_fail else None
        if should_fail:
            raise InterruptedError("simulated crash")
        return result

    with mock.patch.object(owner, method, call_or_fail):
        yield


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with all timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = [
        f.with_type(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(fields)).to_pylist()


def collect_by_key(result: DataFrame | list[dict], *key_cols: str) -> dict:
    """Index rows by the given key columns, asserting that the keys are unique."""
    rows = result if isinstance(result, list) else collect_dicts(result)
    by_key = {
        (
            tuple(row[name] for name in key_cols)
            if len(key_cols) > 1
            else row[key_cols[0]]
        ): row
        for row in rows
    }
    assert len(by_key) == len(rows)
    return by_key


def query_duckdb_table(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB with the tables in a data directory registered as views."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for table in TABLES.values():
            table_path = Path(table.location(data_dir))
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table.name)
        return connection.sql(sql).to_arrow_table()


def query_duckdb_rows(sql: str, data_dir: str) -> list[dict]:
    """Return the result of :func:`query_duckdb_table` as a list of dictionaries."""
    return collect_dicts(query_duckdb_table(sql, data_dir))


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that two results have the same rows, ignoring order and floating-point rounding differences."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_dicts(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    float_cols = {
        name
        for row in (*actual, *expected)
        for name, value in row.items()
        if isinstance(value, float)
    }

    def get_sort_key(row: dict) -> tuple:
        exact_values = [
            repr(row[name]) for name in sorted(row) if name not in float_cols
        ]
        return exact_values, [
            math.inf if row[name] is None else round(row[name], 6)
            for name in sorted(float_cols)
        ]

    for actual_row, expected_row in zip(
        sorted(actual, key=get_sort_key), sorted(expected, key=get_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        for name, value in expected_row.items():
            if name in float_cols and None not in (value, actual_row[name]):
                assert math.isclose(
                    actual_row[name], value, rel_tol=1e-8, abs_tol=1e-9
                ), (name, actual_row, expected_row)
            else:
                assert actual_row[name] == value, (name, actual_row, expected_row)
