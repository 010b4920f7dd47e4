"""Helpers for comparing Spark results with DuckDB results, ignoring row order."""

import math
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from kithdex.plans.scratch import scratch_scope
from kithdex.queries import Query
from kithdex.sources.tables import SCHEMAS, table_path

_MAX_CONCURRENT_QUERIES = 5
_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "array<bigint>": "BIGINT[]",
    "array<string>": "VARCHAR[]",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        files = f"{path}/*.parquet" if Path(path).is_dir() else path
        connection.read_parquet(files).create_view(name)
    return connection


def _arrow_to_rows(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sorted_rows(rows: Iterable[tuple]) -> list[tuple]:
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    rows = [tuple(map(strip_timezone, row)) for row in rows]
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(
            expected_row
        ), f"got {actual_row}, expected {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> list[tuple]:
    """Assert that column names, types and rows match ``sql`` run in DuckDB, and return the rows."""
    relation = connect_duckdb(data_dir).sql(sql)
    schema = [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert schema == list(zip(relation.columns, map(str, relation.types))), schema
    rows = _arrow_to_rows(df.toArrow())
    assert_same_rows(rows, _arrow_to_rows(relation.to_arrow_table()))
    return rows


def get_selected_names(request: pytest.FixtureRequest) -> list[str]:
    """Return the ``name`` parameter of each selected test in the requesting class."""
    tests = [item for item in request.session.items if item.cls is request.cls]
    return [test.callspec.params["name"] for test in tests]


@contextmanager
def checking_concurrently(
    spark: SparkSession, data_dir: str, cases: Mapping[str, tuple[Query, str | None]]
) -> Iterator[dict[str, Future]]:
    """Run queries concurrently, validating each against its reference SQL if it has any.

    On small data, a single query leaves most cores idle. Yields a future per case, which returns
    the query's rows or re-raises any error from running or validating it.
    """

    def run_case(query: Query, sql: str | None) -> list[tuple]:
        with scratch_scope(spark):
            result = query(spark, data_dir)
            return (
                result.collect()
                if sql is None
                else assert_matches_sql(result, sql, data_dir)
            )

    pool = ThreadPoolExecutor(_MAX_CONCURRENT_QUERIES)
    try:
        yield {name: pool.submit(run_case, *case) for name, case in cases.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()))
