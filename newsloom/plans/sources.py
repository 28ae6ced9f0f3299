"""Plans that report on sources."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators.dedup import news_dedup
from newsloom.plans.common import DEFAULT_AS_OF, read_deduplicated_items
from newsloom.reports import sources
from newsloom.schemas import NEWS, SOURCES
from newsloom.sources.export import read_tables, table_scan


def source_marks(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each source's load watermark and flag sources blocked by a future-dated item."""
    return sources.source_marks(*read_tables(spark, folder, NEWS, SOURCES), as_of)


def source_summary(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the mart metrics and top category per source over deduplicated items."""
    registered_sources = table_scan(spark, folder, SOURCES)
    return sources.source_summary(
        read_deduplicated_items(spark, folder), registered_sources, as_of
    )


def publishing_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution of each source's deduplicated items by weekday and hour."""
    return sources.publishing_hours(news_dedup(table_scan(spark, folder, NEWS)))


def source_publishing_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each source's typical and longest publishing gap, for setting stale-feed alerts."""
    return sources.publishing_gaps(table_scan(spark, folder, NEWS))


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of sources that share articles, and which source publishes them first."""
    return sources.source_overlap(table_scan(spark, folder, NEWS))


def source_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Rank sources by how often others, especially influential ones, republish their headlines."""
    return sources.source_influence(table_scan(spark, folder, NEWS))
