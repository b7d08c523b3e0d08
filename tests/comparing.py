"""Compare Spark results with DuckDB's, and with each other, regardless of row order."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starmart.definitions import inline_dependencies
from starmart.sources.landing import LANDING_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
    "BIGINT[]": "array<bigint>",
}


def connect_duckdb(landing_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the landing tables registered as views."""
    connection = duckdb.connect()
    for name in LANDING_SCHEMAS:
        path = Path(landing_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def rows(frame: DataFrame) -> list[tuple]:
    """Collect the rows as sorted plain tuples, nulls last."""
    return _sort_rows(frame.collect())


def run_reference_query(landing_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query that may reference the SQL definitions, and return its result sorted like `rows`."""
    with connect_duckdb(landing_dir) as connection:
        return _sort_rows(connection.sql(inline_dependencies(sql)).fetchall())


def _sort_rows(records: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, records), key=lambda row: [(value is None, value) for value in row]
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12)
    return one == other


def assert_matches_sql(frame: DataFrame, sql: str, landing_dir: str) -> None:
    """Assert that `frame` has the same column names, column types and rows as the DuckDB query result."""
    with connect_duckdb(landing_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert frame.dtypes == list(zip(relation.columns, types))
        expected = _sort_rows(relation.fetchall())
    actual = rows(frame)
    mismatches = [
        (left, right)
        for left, right in zip(actual, expected)
        if not all(map(_values_equal, left, right))
    ]
    assert (
        not mismatches
    ), f"{len(actual)} and {len(expected)} rows; first difference: {mismatches[0]}"
    assert len(actual) == len(expected)
