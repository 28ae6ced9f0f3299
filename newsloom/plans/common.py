"""Shared helpers for the plans."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from newsloom.jobs.publish import read_mart, get_source_tokens
from newsloom.jobs.setup import import_export
from newsloom.operators.dedup import news_dedup
from newsloom.operators.enrich import with_category
from newsloom.operators.joins import lookup, repartition_small_scan
from newsloom.operators.mart import build_source_columns, unpivot_mart_by_source
from newsloom.schemas import (
    CATEGORIES,
    CATEGORY_GROUPS,
    NEWS,
    PAYLOADS,
    SNAPSHOT_KEY,
    SOURCES,
    Table,
)
from newsloom.sources.export import read_tables, table_scan
from newsloom.sources.scratch import new_scratch_path
from newsloom.sources.warehouse import Warehouse

# Default refresh timestamp, fixed so that plan results are reproducible.
DEFAULT_AS_OF = datetime(2024, 4, 9, 12)


def create_scratch_warehouse(
    spark: SparkSession, folder: str, *tables: Table
) -> Warehouse:
    """Create a scratch warehouse and import the given tables from an export."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    if tables:
        import_export(warehouse, folder, tables)
    return warehouse


def stored(table: Table, df: DataFrame) -> DataFrame:
    """Write a DataFrame to a table in a new scratch warehouse and read it back."""
    warehouse = Warehouse(
        df.sparkSession, new_scratch_path(df.sparkSession, "warehouse")
    )
    warehouse.replace(table, df)
    return warehouse.read(table)


def read_repartitioned_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Read exported payloads, partitioned across all cores like the downloader's output."""
    return repartition_small_scan(
        table_scan(spark, folder, PAYLOADS), xxhash64(*SNAPSHOT_KEY)
    )


def with_category_names(df: DataFrame, folder: str) -> DataFrame:
    """Add category and group names from the export, joining on ``categ_id``."""
    return with_category(
        df, *read_tables(df.sparkSession, folder, CATEGORIES, CATEGORY_GROUPS)
    )


def read_enriched_news(spark: SparkSession, folder: str) -> DataFrame:
    """Read all news rows, including duplicates, and add category names."""
    return with_category_names(table_scan(spark, folder, NEWS), folder)


def read_deduplicated_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read news, keep the first occurrence of each item and add category names."""
    return with_category_names(news_dedup(table_scan(spark, folder, NEWS)), folder)


def with_old_id(df: DataFrame, folder: str, dimension: Table) -> DataFrame:
    """Add ``old_<id>``: the row's ID if in the exported dimension, null if a job inserted it."""
    (key,) = dimension.required
    old_ids = table_scan(df.sparkSession, folder, dimension).selectExpr(
        key, f"{key} AS old_{key}"
    )
    return lookup(df, old_ids, key)


def read_unpivoted_mart(warehouse: Warehouse) -> DataFrame:
    """Read the published mart, unpivoted to one row per category and stored source."""
    return unpivot_mart_by_source(
        read_mart(warehouse), build_source_columns(get_source_tokens(warehouse))
    )


def read_mart_by_feed(warehouse: Warehouse, folder: str) -> DataFrame:
    """Read the unpivoted mart, identifying each source by its URL and exported ID."""
    sources = warehouse.read(SOURCES)
    unpivoted = read_unpivoted_mart(warehouse)
    return with_old_id(lookup(unpivoted, sources, "source_id"), folder, SOURCES).select(
        "categ_name", "source_url", "old_source_id", *unpivoted.columns[2:]
    )
