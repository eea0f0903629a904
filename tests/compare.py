"""Helpers for comparing Spark results with expected rows."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickloom.schemas import INPUT_SCHEMAS


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps as naive UTC datetimes."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return sort_rows([tuple(map(_strip_timezone, row)) for row in zip(*columns)])


def sort_rows(rows) -> list[tuple]:
    """Sort rows by their non-float values first, so rounding errors do not misalign the comparison."""

    def sort_key(row):
        exact = [
            (value is not None, value)
            for value in row
            if not isinstance(value, float) and value is not None
        ]
        return [(type(value).__name__, value) for _, value in exact], repr(row)

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows_equal(
    df: DataFrame, expected_rows, relative: float = 1e-9, absolute: float = 0.0
) -> None:
    """Assert that the DataFrame matches the expected rows within float tolerance, ignoring row order."""
    actual = collect_sorted_rows(df)
    expected = sort_rows(expected_rows)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, expected {len(expected)}: {actual[:5]} and {expected[:5]}"
    for row, expected_row in zip(actual, expected):
        matches = len(row) == len(expected_row) and all(
            _values_match(a, b, relative, absolute) for a, b in zip(row, expected_row)
        )
        assert matches, f"found {row}, expected {expected_row}"


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query against the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, absolute: float = 0.0
) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns, f"columns {df.columns}, expected {columns}"
    assert_rows_equal(df, rows, absolute=absolute)


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _values_match(actual, expected, relative: float, absolute: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=relative, abs_tol=absolute
        )
    return actual == expected
