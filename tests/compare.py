"""Assertion helpers for comparing DataFrames with expected rows and DuckDB results."""

from __future__ import annotations

import importlib
import importlib.util
from collections.abc import Callable, Iterable

import duckdb
import pytest
from pyspark.sql import DataFrame

from tests.odd_tables import INPUT_TABLES

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def ordered(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows as tuples by a null-safe key, skipping floats so rounding cannot affect order."""

    def sort_key(row: tuple) -> list[str]:
        return [repr(value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(
    actual: DataFrame | Iterable[Iterable], expected: Iterable[Iterable]
) -> None:
    """Assert that both inputs contain the same rows, ignoring order."""
    actual_rows = ordered(actual.collect() if isinstance(actual, DataFrame) else actual)
    expected_rows = ordered(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == tuple(
            pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for v in expected_row
        )
    assert len(actual_rows) == len(expected_rows)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with an export's tables registered as views."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
            table.name
        )
    return connection


def get_reference_sql(plan: Callable) -> str | None:
    """Return a plan's equivalent SQL from its companion ``_sql`` module, if there is any."""
    if not importlib.util.find_spec(f"{plan.__module__}_sql"):
        return None
    return getattr(
        importlib.import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result on an export."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert actual.dtypes == list(zip(result.columns, types))
        assert_rows(actual, result.fetchall())
