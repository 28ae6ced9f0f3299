"""Initialize a warehouse and import existing data into it."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from newsloom.operators.mart import mart_columns, build_mart_table
from newsloom.schemas import CORE_TABLES, Table
from newsloom.session import run_in_parallel
from newsloom.sources.database import Database
from newsloom.sources.export import table_scan
from newsloom.sources.warehouse import Warehouse


class ReconciliationError(RuntimeError):
    """Rows were lost or duplicated while writing a table, so the job was not committed."""


def init_warehouse(warehouse: Warehouse) -> None:
    """Create the core tables and an empty mart if they do not exist."""
    with warehouse.transaction():
        for table in (*CORE_TABLES, build_mart_table(mart_columns())):
            warehouse.create(table)


def import_export(
    warehouse: Warehouse, folder: str, tables: Iterable[Table] = CORE_TABLES
) -> None:
    """Import tables from an export, skipping any that have already been written."""

    def import_table(table: Table) -> None:
        warehouse.append(table, table_scan(warehouse.spark, folder, table))

    with warehouse.transaction():
        empty_tables = [table for table in tables if not warehouse.partitions(table)]
        run_in_parallel(
            warehouse.spark, *(partial(import_table, table) for table in empty_tables)
        )


def import_database(warehouse: Warehouse, database: Database) -> None:
    """Atomically overwrite the core tables from a database, failing on a row count mismatch."""

    def import_table(table: Table) -> None:
        source_df, expected = database.read(warehouse.spark, table)
        warehouse.replace(table, source_df)
        actual = warehouse.read(table).count()
        if actual != expected:
            raise ReconciliationError(
                f"{table.name}: imported {actual} of {expected} rows"
            )

    with warehouse.transaction():
        init_warehouse(warehouse)
        run_in_parallel(
            warehouse.spark, *(partial(import_table, table) for table in CORE_TABLES)
        )
