"""Plans that run a single ingestion step or compute a single mart metric, for inspection."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions import dates, names
from newsloom.functions.expressions import aliased_exprs
from newsloom.jobs import load, register
from newsloom.jobs.counts import get_max_ids
from newsloom.operators import (
    cutoff,
    dimensions,
    enrich,
    feeds,
    mart,
    metrics,
    ordering,
)
from newsloom.plans.common import (
    DEFAULT_AS_OF,
    read_enriched_news,
    create_scratch_warehouse,
    with_category_names,
)
from newsloom.plans.mart import mart_drift_check
from newsloom.reports.sources import drift_report
from newsloom.schemas import (
    CATEGORIES,
    ENTRY_KEY,
    FEED_ENTRIES,
    MART_COLUMNS,
    NEWS,
    PAYLOADS,
    SOURCE_LISTS,
    SOURCES,
)
from newsloom.sources.export import read_tables, table_scan


def _read_distinct_entries(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.deduplicate_feed_entries(table_scan(spark, folder, FEED_ENTRIES))


def _compute_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.category_daily_counts(read_enriched_news(spark, folder))


def _compute_source_counts(
    spark: SparkSession, folder: str, as_of: datetime
) -> tuple[DataFrame, mart.SourceColumnsList]:
    news, sources = read_tables(spark, folder, NEWS, SOURCES)
    source_columns = mart.build_source_columns(mart.source_tokens(sources))
    return with_category_names(mart.count_items(news, as_of), folder), source_columns


def _compute_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    report = drift_report(None, *read_tables(spark, folder, SOURCES, NEWS))
    return report.select("token", "source_id", "item_count")


def news_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read only the news columns that the mart needs, using the declared schema."""
    return table_scan(
        spark, folder, NEWS, "item_id", "item_date", "source_id", "categ_id"
    )


def source_list(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the manually entered source lists into URLs and count the polls of each URL."""
    source_lists, payloads = read_tables(spark, folder, SOURCE_LISTS, PAYLOADS)
    poll_counts = payloads.groupBy("source_url").agg(
        *aliased_exprs(polls="count(DISTINCT poll_id)")
    )
    return (
        dimensions.parse_source_urls(source_lists)
        .join(poll_counts, "source_url", "left")
        .fillna(0)
    )


def source_name(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the short name of every feed that was polled."""
    urls = table_scan(spark, folder, PAYLOADS, "source_url").distinct()
    return urls.withColumn("source_name", names.source_name("source_url"))


def source_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Insert polled feeds that are missing from sources, assigning ids not already used in news."""
    warehouse = create_scratch_warehouse(spark, folder, SOURCES)
    payloads, news = read_tables(spark, folder, PAYLOADS, NEWS)
    register.upsert_sources(warehouse, payloads, get_max_ids(news))
    return warehouse.read(SOURCES)


def item_project(spark: SparkSession, folder: str) -> DataFrame:
    """Project each well-formed entry to its date, title, link, description and first category."""
    items = feeds.item_project(feeds.parse_entries(table_scan(spark, folder, PAYLOADS)))
    return items.filter("NOT malformed").select(*feeds.ENTRY_COLUMNS)


def published_at(spark: SparkSession, folder: str) -> DataFrame:
    """Count entries with a parseable, unparseable or missing date per feed."""
    agg_exprs = aliased_exprs(
        readable="count(item_date)",
        unreadable="count_if(date_text <> '' AND item_date IS NULL)",
        absent="count_if(nvl(date_text, '') = '')",
        first_date="min(item_date)",
        last_date="max(item_date)",
    )
    return (
        feeds.feed_dates(table_scan(spark, folder, PAYLOADS))
        .groupBy("source_url")
        .agg(*agg_exprs)
    )


def category_present(spark: SparkSession, folder: str) -> DataFrame:
    """Count entries with a category per feed, treating an empty category as null."""
    agg_exprs = aliased_exprs(entries="count(*)", categorised="count(categ_name)")
    return _read_distinct_entries(spark, folder).groupBy("source_url").agg(*agg_exprs)


def key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the source and category surrogate keys for each entry."""
    sources, categories = read_tables(spark, folder, SOURCES, CATEGORIES)
    entries = dimensions.with_dimension_ids(
        _read_distinct_entries(spark, folder), sources, categories
    )
    return entries.select(*ENTRY_KEY, "source_id", "categ_id")


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign item ids to entries in load order, starting after the highest stored id."""
    entry_keys = table_scan(spark, folder, FEED_ENTRIES, *ENTRY_KEY).distinct()
    max_item_id = get_max_ids(table_scan(spark, folder, NEWS)).item_id
    return ordering.surrogate_keys(entry_keys, "item_id", ENTRY_KEY, max_item_id)


def ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load all polls into an empty warehouse with no watermarks, then summarize each feed."""
    warehouse = create_scratch_warehouse(spark, folder)
    load.ingest_batch(warehouse, table_scan(spark, folder, PAYLOADS))
    agg_exprs = aliased_exprs(item_count="count(*)", mark="max(item_date)")
    return (
        warehouse.read(SOURCES)
        .join(
            warehouse.read(NEWS).groupBy("source_id").agg(*agg_exprs),
            "source_id",
            "left",
        )
        .selectExpr("source_url", "nvl(item_count, 0) AS item_count", "mark")
    )


def source_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest stored item date for each source."""
    return cutoff.source_high_water_mark(table_scan(spark, folder, NEWS))


def last_24h(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Filter news to the last 24 hours."""
    return enrich.filter_last_24h(table_scan(spark, folder, NEWS), as_of)


def effective_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category name that each item is reported under."""
    return read_enriched_news(spark, folder).select("item_id", "categ_name")


def item_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count news rows per calendar day."""
    news_by_day = table_scan(spark, folder, NEWS).groupBy(
        dates.item_day().alias("item_day")
    )
    return news_by_day.agg(*aliased_exprs(item_count="count(*)"))


def iso_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Count news rows per weekday."""
    news_by_weekday = table_scan(spark, folder, NEWS).groupBy(
        dates.iso_weekday().alias("iso_weekday")
    )
    return news_by_weekday.agg(*aliased_exprs(item_count="count(*)"))


def mart_column_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's two mart column names and its news row count."""
    return _compute_token_counts(spark, folder).select(
        "source_id",
        names.mart_column_name("token").alias("count_column"),
        names.mart_column_name("token", recent=True).alias("recent_column"),
        "item_count",
    )


def mart_column_source(spark: SparkSession, folder: str) -> DataFrame:
    """Map each per-source column of the exported mart to its source and that source's row count."""
    return (
        table_scan(spark, folder, MART_COLUMNS)
        .withColumn("token", names.extract_source_token("column_name"))
        .filter("token IS NOT NULL")
        .join(_compute_token_counts(spark, folder), "token", "left")
        .selectExpr(
            "column_name", "token", "source_id", "nvl(item_count, 0) AS item_count"
        )
    )


def mart_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report schema drift in the exported mart: missing and stale per-source columns."""
    drifted = mart_drift_check(spark, folder).filter("status <> 'ok'")
    sources = table_scan(spark, folder, SOURCES)
    return enrich.with_source_name(drifted, sources).select(
        "token", "source_name", "status", "item_count"
    )


def category_total(spark: SparkSession, folder: str) -> DataFrame:
    """Count news rows per effective category."""
    return metrics.category_total(read_enriched_news(spark, folder))


def category_total_24h(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count news rows from the last 24 hours per effective category."""
    return metrics.category_total_24h(read_enriched_news(spark, folder), as_of)


def category_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Count news rows per effective category, pivoted by source."""
    return mart.category_by_source(
        *_compute_source_counts(spark, folder, DEFAULT_AS_OF)
    )


def category_by_source_24h(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Count news rows from the last 24 hours per effective category, pivoted by source."""
    return mart.category_by_source_24h(*_compute_source_counts(spark, folder, as_of))


def category_active_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count the days on which each effective category has news."""
    return metrics.category_active_days(_compute_daily_counts(spark, folder))


def category_daily_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each effective category's average news row count per active day."""
    return metrics.category_daily_avg(_compute_daily_counts(spark, folder))


def category_peak_day(spark: SparkSession, folder: str) -> DataFrame:
    """Find the day with the most news rows for each effective category."""
    return metrics.category_peak_day(_compute_daily_counts(spark, folder))


def category_peak_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Return all days tied for each effective category's highest daily count."""
    return metrics.category_peak_ties(_compute_daily_counts(spark, folder))


def category_weekdays(spark: SparkSession, folder: str) -> DataFrame:
    """Count news rows per effective category and weekday."""
    return metrics.category_weekdays(_compute_daily_counts(spark, folder))
