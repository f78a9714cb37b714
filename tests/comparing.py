"""Helpers for comparing DataFrames with expected rows and DuckDB results on the same files."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(path.stem)
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    return [
        tuple(row) for row in (frame.select(*columns) if columns else frame).collect()
    ]


def _row_sort_key(row: Sequence) -> tuple:
    key_parts = [
        (value is None, repr(value) if isinstance(value, list) else value)
        for value in row
    ]
    return tuple(
        (False, round(v, 6)) if isinstance(v, float) else (is_null, v)
        for is_null, v in key_parts
    )


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
    return left == right


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, counting duplicates; floats use relative `tolerance`."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(frame: DataFrame, data_dir: str, sql: str) -> list[tuple]:
    """Assert that a DataFrame matches the SQL result, and return its rows in collected order.

    A leading `*_key` column missing from the SQL result is treated as a surrogate key and only
    has to be unique and non-null.
    """
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        columns = relation.columns
        expected = relation.fetchall()
    rows = rows_of(frame)
    if frame.columns[1:] == columns and frame.columns[0].endswith("_key"):
        surrogate_keys = {row[0] for row in rows}
        assert len(surrogate_keys) == len(rows)
        assert None not in surrogate_keys
        assert_same_rows([row[1:] for row in rows], expected)
    else:
        assert frame.columns == columns
        assert_same_rows(rows, expected)
    return rows
