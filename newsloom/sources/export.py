"""Read input tables exported to a folder, one Parquet file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.schemas import Table
from newsloom.sources.commits import has_commits
from newsloom.sources.warehouse import Warehouse


def table_scan(
    spark: SparkSession, folder: str, table: Table, *columns: str
) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` with its declared schema, optionally selecting columns.

    If ``folder`` is the root of a warehouse that contains the table, read from the warehouse.
    """
    warehouse = Warehouse(spark, folder) if has_commits(spark, folder) else None
    if warehouse and warehouse.batches(table.name).columns:
        df = warehouse.read(table)
    else:
        df = spark.read.schema(table.ddl).parquet(f"{folder}/{table.name}.parquet")
    return df.select(*columns) if columns else df


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    """Read several exported tables in the given order."""
    return [table_scan(spark, folder, table) for table in tables]
