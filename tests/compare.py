"""Helpers for comparing results against expected rows and DuckDB queries."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_duckdb_query(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query on the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        result = connection.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that column names and rows match the DuckDB result, and return the row count."""
    columns, expected = run_duckdb_query(query, data_dir)
    assert df.columns == columns
    assert_same_rows(df, expected)
    return len(expected)


def assert_same_rows(
    actual: DataFrame | Iterable,
    expected: DataFrame | Iterable,
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match, ignoring order and comparing floats within ``tolerance``."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    """Return a sorted list of row tuples, with nested lists and structs converted to tuples."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(_to_nested_tuples, rows), key=_sort_key)


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def _to_nested_tuples(value):
    if isinstance(value, dict):
        return tuple(map(_to_nested_tuples, value.values()))
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, tuple(map(_sort_key, value)))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        pairs = zip(actual, expected, strict=False)
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
