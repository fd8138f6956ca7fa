"""Order-insensitive comparison of Spark DataFrames with DuckDB results and Python rows."""

from __future__ import annotations

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(pattern)).create_view(path.stem)
        return pa.table(connection.sql(query))


def records(table: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts, normalizing timestamps to naive UTC."""
    raw_rows = _to_arrow(table).to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in raw_rows
    ]


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving row order and optionally selecting `columns`."""
    return [tuple(row[name] for name in columns or row) for row in records(table)]


def assert_same_rows(
    actual: list[tuple], expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows are equal as multisets, comparing floats within `tolerance`."""
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        rows_match = all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(table: DataFrame | pa.Table, data_dir: str, query: str) -> None:
    """Assert that the table's columns, types and rows match the query result."""
    actual = _to_arrow(table)
    expected = run_sql(data_dir, query)
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert_same_rows(rows(actual), rows(expected))


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
