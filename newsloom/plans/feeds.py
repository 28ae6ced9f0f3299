"""Plans that parse raw responses and report on polling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsloom.operators import feeds
from newsloom.plans.common import read_repartitioned_payloads, stored
from newsloom.reports import estimates
from newsloom.reports import feeds as reports
from newsloom.schemas import (
    FEED_ENTRIES,
    NEWS,
    PAYLOADS,
    REJECTS,
    SOURCE_LISTS,
    SOURCES,
)
from newsloom.sources.export import read_tables, table_scan


def feed_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse RSS and Atom responses, including malformed ones, into ordered, typed entries."""
    return feeds.feed_parse(read_repartitioned_payloads(spark, folder))


def feed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entry's raw publication date and its parsed UTC timestamp."""
    return feeds.feed_dates(read_repartitioned_payloads(spark, folder))


def feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid responses and entries with their rejection reasons."""
    rejects = feeds.rejects(
        feeds.read_feeds(read_repartitioned_payloads(spark, folder))
    )
    return stored(REJECTS, rejects).drop("fetched_at")


def feed_entry_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Recover title, link, description, date and category from entries with malformed markup."""
    return feeds.feed_entry_repair(read_repartitioned_payloads(spark, folder))


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Report per feed how often downloads fail or return no valid or no new entries."""
    return reports.compute_feed_health(
        *read_tables(spark, folder, PAYLOADS, SOURCE_LISTS)
    )


def feed_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Compare consecutive responses to find feeds that are polled too infrequently."""
    return reports.compute_feed_turnover(table_scan(spark, folder, FEED_ENTRIES))


def missed_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List articles never ingested because of the watermark cutoff, with the reason for each."""
    return reports.find_missed_entries(
        *read_tables(spark, folder, FEED_ENTRIES, NEWS, SOURCES)
    )


def approx_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the lag between an article's publication and its first fetch, per feed."""
    return estimates.estimate_ingest_lag(table_scan(spark, folder, FEED_ENTRIES))
