"""Plans that report on categories."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import enrich, metrics
from newsloom.plans.common import (
    DEFAULT_AS_OF,
    read_deduplicated_items,
    read_enriched_news,
    stored,
    with_category_names,
)
from newsloom.reports import categories, estimates, taxonomy
from newsloom.schemas import CATEGORIES, CORE_TABLES, FEED_ENTRIES, NEWS, SOURCES
from newsloom.sources.export import read_tables, table_scan


def category_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Return one denormalized row per item with its source, category, group, day and weekday."""
    return enrich.category_enrich(*read_tables(spark, folder, *CORE_TABLES))


def category_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count news rows per category and day, with a trailing weekly average and a running total."""
    return categories.compute_daily_trend(
        metrics.category_daily_counts(read_enriched_news(spark, folder))
    )


def category_peak_days(spark: SparkSession, folder: str) -> DataFrame:
    """List every day on which a category reached its maximum count, including ties the mart omits."""
    return categories.find_peak_days(
        metrics.category_daily_counts(read_enriched_news(spark, folder))
    )


def category_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each category's longest streak and gap, to distinguish regular from short-lived topics."""
    return categories.compute_streaks(
        metrics.category_daily_counts(read_enriched_news(spark, folder))
    )


def category_spike_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which a category's distinct item count spiked above its recent baseline."""
    return categories.find_spike_days(
        metrics.category_daily_counts(read_deduplicated_items(spark, folder))
    )


def category_rollup(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Roll up distinct item counts by feed category, reporting category and grand total."""
    return categories.rollup(read_deduplicated_items(spark, folder), as_of)


def category_trending(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compare each category's distinct item count in the last 24 hours with the preceding four weeks."""
    return categories.compute_trending_categories(
        read_deduplicated_items(spark, folder), as_of
    )


def weekly_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each week's top ten categories by distinct item count, with their previous week's rank."""
    return categories.rank_weekly_categories(read_deduplicated_items(spark, folder))


def category_source_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each source's share of a category and each category's share of a source."""
    return categories.compute_source_share(read_deduplicated_items(spark, folder))


def latest_headlines(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build a front page of the ten latest distinct articles per category, with their sources."""
    news, sources = read_tables(spark, folder, NEWS, SOURCES)
    front_page = categories.build_front_page(
        with_category_names(categories.get_latest_articles(news, as_of), folder)
    )
    return enrich.with_source_name(front_page, sources).drop("source_id")


def headline_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the ten most characteristic headline keywords from each category's distinct items."""
    return categories.headline_keywords(read_deduplicated_items(spark, folder))


def category_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """List categories whose names differ only in case, whitespace or Unicode normalization form."""
    return taxonomy.find_name_variants(*read_tables(spark, folder, CATEGORIES, NEWS))


def category_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often each pair of categories appears on the same article."""
    return taxonomy.compute_cooccurrence(table_scan(spark, folder, FEED_ENTRIES))


def category_families(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest groups by clustering categories that frequently appear on the same articles."""
    return taxonomy.find_category_families(table_scan(spark, folder, FEED_ENTRIES))


def approx_distinct_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Store daily URL sketches per category and use them to estimate weekly and all-time distinct counts."""
    sketches = estimates.build_daily_url_sketches(read_enriched_news(spark, folder))
    return estimates.estimate_distinct_urls(stored(estimates.URL_SKETCHES, sketches))
