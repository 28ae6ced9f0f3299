"""Publish the category mart, and query it and the core tables with SQL."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from newsloom.jobs.counts import mart_counts
from newsloom.operators.mart import (
    MART_NAME,
    build_mart,
    choose_mart_action,
    mart_columns,
    build_mart_table,
    build_source_columns,
    source_tokens,
)
from newsloom.schemas import ARCHIVED_NEWS, CORE_TABLES, SOURCES, Table
from newsloom.session import run_in_parallel
from newsloom.sources.catalog import CATALOG_LOCK
from newsloom.sources.warehouse import Warehouse

SOURCE_TOKENS = Table("source_tokens", {"source_id": "bigint", "token": "string"})
READ_ERRORS = (PySparkException, Py4JJavaError)


def get_mart_table(warehouse: Warehouse) -> Table:
    """Return the mart's table definition with its last published schema."""
    return build_mart_table(warehouse.batches(MART_NAME).columns or mart_columns())


def read_mart(warehouse: Warehouse) -> DataFrame:
    """Read the last published mart."""
    return warehouse.read(get_mart_table(warehouse))


def is_mart_stale(warehouse: Warehouse) -> bool:
    """Return whether any upstream table has been written since the mart was last published."""
    mart_batch = warehouse.batches(MART_NAME).last
    return any(
        warehouse.batches(t.name).last > mart_batch
        for t in (*CORE_TABLES, ARCHIVED_NEWS)
    )


def _query(warehouse: Warehouse, statement: str, *tables: Table) -> DataFrame:
    with CATALOG_LOCK:
        with warehouse.transaction():
            for table in (*tables, get_mart_table(warehouse)):
                warehouse.expose(table)
        return warehouse.spark.sql(statement)


def query_mart(
    warehouse: Warehouse, statement: str = f"SELECT * FROM {MART_NAME}"
) -> DataFrame:
    """Run SQL in which ``categories_summary_view`` is this warehouse's mart."""
    return _query(warehouse, statement)


def query_warehouse(warehouse: Warehouse, statement: str) -> DataFrame:
    """Register the core tables and mart in the catalog and run SQL. They stay current afterwards.

    ``news`` also exposes ``item_day``, and filtering by day prunes partitions.
    """
    return _query(warehouse, statement, *CORE_TABLES)


def write_mart(warehouse: Warehouse, mart: DataFrame) -> None:
    """Atomically replace the published mart. The previous version stays readable on failure."""
    with warehouse.transaction():
        warehouse.replace(build_mart_table(mart.columns), mart)
        warehouse.expose(build_mart_table(mart.columns))


def published_columns(warehouse: Warehouse) -> list[str] | None:
    """Return the published mart's columns, or None if it is missing or unreadable."""
    locations = [
        part.location for part in warehouse.partitions(get_mart_table(warehouse))
    ]
    if not locations:
        return list(warehouse.batches(MART_NAME).columns) or None
    try:
        return warehouse.spark.read.parquet(*locations).columns
    except READ_ERRORS:
        return None


def get_source_tokens(warehouse: Warehouse) -> DataFrame:
    """Return the stored ``source_tokens``, recomputing them only if the sources have changed."""
    with warehouse.transaction():
        if (
            warehouse.batches(SOURCES.name).last
            > warehouse.batches(SOURCE_TOKENS.name).last
        ):
            warehouse.replace(SOURCE_TOKENS, source_tokens(warehouse.read(SOURCES)))
    return warehouse.read(SOURCE_TOKENS)


def recreate_mart(warehouse: Warehouse, as_of: datetime) -> None:
    """Publish the mart with a pair of columns for every current source."""
    with warehouse.transaction():
        sources = build_source_columns(get_source_tokens(warehouse))
        write_mart(warehouse, build_mart(mart_counts(warehouse, as_of), sources))


def refresh_mart(warehouse: Warehouse, as_of: datetime) -> None:
    """Recompute the mart, keeping its schema. Rows can change with ``as_of`` without new data."""
    with warehouse.transaction():
        sources = build_source_columns(get_source_tokens(warehouse))
        columns = warehouse.batches(MART_NAME).columns or None
        write_mart(
            warehouse, build_mart(mart_counts(warehouse, as_of), sources, columns)
        )


def publish_mart(warehouse: Warehouse, as_of: datetime) -> str:
    """Refresh the mart, or recreate it on schema drift from the sources. Return the action."""
    with warehouse.transaction():
        counts, sources, columns = run_in_parallel(
            warehouse.spark,
            partial(mart_counts, warehouse, as_of),
            lambda: build_source_columns(get_source_tokens(warehouse)),
            partial(published_columns, warehouse),
        )
        schema_matches = columns == mart_columns(sources)
        action = (
            "refresh"
            if schema_matches
            else choose_mart_action(columns, get_source_tokens(warehouse))
        )
        write_mart(
            warehouse,
            build_mart(counts, sources, columns if action == "refresh" else None),
        )
    return action
