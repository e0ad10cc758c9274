"""Helpers for comparing a DataFrame with a DuckDB query over the same landing directory."""

import math
from pathlib import Path

import duckdb

from tillhouse.schemas import LANDED_TABLES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def run_in_duckdb(query, data_dir):
    """Run the query and return its (column name, Spark type name) pairs and its rows."""
    with duckdb.connect() as conn:
        for name in LANDED_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = conn.sql(query)
        dtypes = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, dtypes)), result.fetchall()


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, tolerating float error caused by summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, but {len(expected)} were expected"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, query, data_dir):
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    columns, rows = run_in_duckdb(query, data_dir)
    assert df.dtypes == columns, f"{df.dtypes} != {columns}"
    assert_same_rows(df.collect(), rows)
