"""Plans that build, publish and maintain the category mart."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from newsloom.functions.expressions import timestamp_literal
from newsloom.jobs import publish, retention, running_counts, upkeep
from newsloom.jobs.counts import read_recent_news
from newsloom.operators import mart, metrics
from newsloom.operators.enrich import filter_last_24h
from newsloom.operators.ordering import split_by_range
from newsloom.plans.common import (
    DEFAULT_AS_OF,
    read_deduplicated_items,
    create_scratch_warehouse,
    stored,
    read_unpivoted_mart,
    with_category_names,
)
from newsloom.reports import history
from newsloom.reports.sources import drift_report
from newsloom.schemas import (
    ARCHIVED_NEWS,
    CATEGORIES,
    CATEGORY_EDITS,
    CATEGORY_GROUPS,
    CORE_TABLES,
    MART_COLUMNS,
    NEWS,
    SOURCE_LISTS,
    SOURCES,
)
from newsloom.sources.export import read_tables, table_scan
from newsloom.sources.warehouse import Warehouse

SECOND_REFRESH_AFTER = timedelta(hours=12)
MERGE_BATCHES = 3
ARCHIVE_CUTOFFS = (datetime(2024, 2, 1), datetime(2024, 3, 1))
ITEMS_BY_SOURCE_AND_NAME = """
    SELECT source_id, coalesce(categ_group_name, categ_name) AS categ_name, source_name,
        count(*) AS item_count, max(item_id) AS last_item_id, max(item_date) AS last_item_date
    FROM news
    LEFT JOIN sources USING (source_id)
    LEFT JOIN categories USING (categ_id)
    LEFT JOIN category_groups USING (categ_group_id)
    GROUP BY ALL"""
PERIODS = {
    "day": "item_day = DATE '2024-04-08'",
    "month": "item_day BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'",
    "until": "item_day <= DATE '2023-12-31'",
    "since": "item_day >= DATE '2024-04-09'",
}
ITEMS_OF_PERIOD = """
    SELECT '{}' AS period, item_day, source_id,
        coalesce(categ_group_name, categ_name) AS categ_name, source_name,
        count(*) AS item_count, max(item_id) AS last_item_id
    FROM news
    LEFT JOIN sources USING (source_id)
    LEFT JOIN categories USING (categ_id)
    LEFT JOIN category_groups USING (categ_group_id)
    WHERE {}
    GROUP BY ALL"""


def _read_exported_columns(spark: SparkSession, folder: str) -> list[str] | None:
    """Return the exported mart's column names, or None if the catalog is missing or unreadable."""
    try:
        catalog = table_scan(spark, folder, MART_COLUMNS).dropna().collect()
    except publish.READ_ERRORS:
        return None
    return [name for _, name in sorted(catalog)]


def _create_warehouse_with_mart(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, folder, *CORE_TABLES)
    if columns := _read_exported_columns(spark, folder):
        warehouse.create(mart.build_mart_table(columns))
    return warehouse


def _publish_scratch_mart(
    spark: SparkSession, folder: str, as_of: datetime
) -> tuple[Warehouse, mart.SourceColumnsList]:
    news, sources, categories, groups = read_tables(spark, folder, *CORE_TABLES)
    source_columns = mart.build_source_columns(mart.source_tokens(sources))
    warehouse = create_scratch_warehouse(spark, folder)
    publish.write_mart(
        warehouse,
        mart.category_summary(news, categories, groups, source_columns, as_of),
    )
    return warehouse, source_columns


def _with_total(
    rows: DataFrame, news: DataFrame, folder: str, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the count of ``news`` rows for each ``categ_name``."""
    totals = metrics.category_total(with_category_names(news, folder)).toDF(
        "name", output_column
    )
    joined = rows.join(totals, expr("categ_name <=> name"), "left")
    return joined.drop("name").fillna({output_column: 0})


def category_summary(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the mart from all news rows; return one row per category and source."""
    warehouse, source_columns = _publish_scratch_mart(spark, folder, as_of)
    return mart.unpivot_mart_by_source(publish.read_mart(warehouse), source_columns)


def mart_read(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Publish the mart and query it in full by name, as an analyst would."""
    warehouse, _ = _publish_scratch_mart(spark, folder, as_of)
    return publish.query_mart(warehouse)


def mart_drift_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the exported mart for schema drift against the sources; choose refresh or recreate."""
    sources, news = read_tables(spark, folder, SOURCES, NEWS)
    return drift_report(_read_exported_columns(spark, folder), sources, news)


def mart_recreate(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Recreate the exported mart with columns for all current sources; return its cells."""
    warehouse = _create_warehouse_with_mart(spark, folder)
    publish.recreate_mart(warehouse, as_of)
    return mart.unpivot_mart_to_cells(publish.read_mart(warehouse))


def mart_refresh(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh the exported mart twice, 12 hours apart with no new data; return its cells."""
    warehouse = _create_warehouse_with_mart(spark, folder)
    publish.refresh_mart(warehouse, as_of)
    publish.refresh_mart(warehouse, as_of + SECOND_REFRESH_AFTER)
    cells = mart.unpivot_mart_to_cells(publish.read_mart(warehouse))
    catalog = table_scan(spark, folder, MART_COLUMNS)
    return cells.drop("column_no").join(catalog, "column_name").select(*cells.columns)


def mart_maintenance(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Deduplicate news, then recreate or refresh the exported mart; return its cells."""
    warehouse = _create_warehouse_with_mart(spark, folder)
    upkeep.mart_maintenance(warehouse, as_of)
    return mart.unpivot_mart_to_cells(publish.read_mart(warehouse))


def category_regroup(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Apply manual group edits; return the updated mart with each category's previous total."""
    warehouse = create_scratch_warehouse(spark, folder, *CORE_TABLES)
    upkeep.regroup_categories(
        warehouse, table_scan(spark, folder, CATEGORY_EDITS), as_of
    )
    news = table_scan(spark, folder, NEWS)
    mart_df = _with_total(publish.read_mart(warehouse), news, folder, "previous_count")
    return mart_df.select("categ_name", "previous_count", *metrics.METRIC_EXPRESSIONS)


def warehouse_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Run the same SQL query on the warehouse before and after deduplication and regrouping."""
    warehouse = create_scratch_warehouse(spark, folder, *CORE_TABLES)
    before = publish.query_warehouse(warehouse, ITEMS_BY_SOURCE_AND_NAME)
    upkeep.remove_duplicates(warehouse)
    upkeep.merge_edits(warehouse, table_scan(spark, folder, CATEGORY_EDITS))
    after = spark.sql(ITEMS_BY_SOURCE_AND_NAME)
    return before.selectExpr("'before' AS stage", "*").union(
        after.selectExpr("'after'", "*")
    )


def sql_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Append news in two batches, then run one date-filtered SQL query per period."""
    warehouse = create_scratch_warehouse(
        spark, folder, SOURCES, CATEGORIES, CATEGORY_GROUPS
    )
    for batch in split_by_range(table_scan(spark, folder, NEWS), "item_id", 2):
        warehouse.append(NEWS, batch)
    queries = (ITEMS_OF_PERIOD.format(*period) for period in PERIODS.items())
    return reduce(
        DataFrame.union, (publish.query_warehouse(warehouse, sql) for sql in queries)
    )


def news_retention(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Archive old items in two steps; return the mart with live and archived row counts."""
    warehouse = create_scratch_warehouse(spark, folder, *CORE_TABLES)
    for cutoff in ARCHIVE_CUTOFFS:
        retention.archive_news(warehouse, cutoff, as_of)
    mart_df = publish.read_mart(warehouse)
    for table, column in ((NEWS, "live_count"), (ARCHIVED_NEWS, "archived_count")):
        mart_df = _with_total(mart_df, warehouse.read(table), folder, column)
    return mart_df.select(
        "categ_name", "live_count", "archived_count", *metrics.METRIC_EXPRESSIONS
    )


def source_retire(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Retire feeds that are no longer listed; return the updated mart by category and source."""
    warehouse = create_scratch_warehouse(spark, folder, *CORE_TABLES)
    publish.publish_mart(warehouse, as_of)
    retention.retire_sources(warehouse, table_scan(spark, folder, SOURCE_LISTS), as_of)
    mart_df = read_unpivoted_mart(warehouse).drop(*metrics.WEEKDAY_COLUMNS)
    return _with_total(
        mart_df, warehouse.read(retention.RETIRED_NEWS), folder, "removed_count"
    )


def mart_incremental_merge(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Incrementally merge news batches into stored counts, then derive the mart metrics."""
    warehouse = create_scratch_warehouse(spark, folder)
    for batch in split_by_range(
        table_scan(spark, folder, NEWS), "item_id", MERGE_BATCHES
    ):
        running_counts.merge_batch(warehouse, batch)
    categories, groups = read_tables(spark, folder, CATEGORIES, CATEGORY_GROUPS)
    return running_counts.build_mart_from_counts(warehouse, categories, groups, as_of)


def mart_history(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill snapshots of the mart's key metrics as of noon on each day with news."""
    return stored(
        history.MART_HISTORY,
        history.mart_history(read_deduplicated_items(spark, folder)),
    )


def category_grouping_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Count items by their reporting category at publication time and after all edits."""
    tables = read_tables(
        spark, folder, NEWS, CATEGORIES, CATEGORY_GROUPS, CATEGORY_EDITS
    )
    return history.compute_grouping_as_of(*tables)


def recent_news(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Store news by day and list the items in the 24-hour counts, scanning only recent days."""
    warehouse = create_scratch_warehouse(spark, folder, NEWS)
    recent = filter_last_24h(read_recent_news(warehouse, as_of), as_of)
    return with_category_names(recent, folder).selectExpr(
        "item_id",
        "item_date",
        "item_title",
        "item_url",
        "source_id",
        "categ_name",
        f"item_date > {timestamp_literal(as_of)} AS in_future",
    )
