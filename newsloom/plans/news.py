"""Plans that clean and audit stored news and link related items."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs import upkeep
from newsloom.operators import enrich
from newsloom.operators.joins import lookup
from newsloom.plans.common import DEFAULT_AS_OF, create_scratch_warehouse, stored
from newsloom.reports import estimates, quality, stories
from newsloom.schemas import CATEGORIES, CORE_TABLES, NEWS, SOURCES
from newsloom.sources.export import read_tables, table_scan


def news_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Load news into a scratch warehouse, deduplicate it, and return the remaining rows."""
    warehouse = create_scratch_warehouse(spark, folder, NEWS)
    upkeep.remove_duplicates(warehouse)
    return warehouse.read(NEWS)


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report what deduplication would remove, by the sources of the kept and dropped rows."""
    return quality.build_duplicate_report(table_scan(spark, folder, NEWS))


def warehouse_audit(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write every row that fails an integrity check and summarize the findings by check."""
    news, sources, categories, groups = read_tables(spark, folder, *CORE_TABLES)
    findings = quality.audit_findings(news, sources, categories, groups, as_of)
    stored_findings = stored(quality.AUDIT_FINDINGS, findings)
    return quality.summarize_audit(
        stored_findings, news=news, sources=sources, categories=categories
    )


def dimension_consolidate(spark: SparkSession, folder: str) -> DataFrame:
    """Merge duplicate sources and categories; return each item's ids and whether they changed."""
    warehouse = create_scratch_warehouse(spark, folder, NEWS, SOURCES, CATEGORIES)
    upkeep.consolidate_dimensions(warehouse)
    ids_expr = "struct(source_id, categ_id)"
    original_ids = table_scan(spark, folder, NEWS).selectExpr(
        "item_id", f"{ids_expr} AS given"
    )
    return (
        lookup(warehouse.read(NEWS), warehouse.read(CATEGORIES), "categ_id")
        .join(original_ids, "item_id")
        .selectExpr(
            "item_id",
            "source_id",
            "categ_id",
            "categ_group_id",
            f"{ids_expr} <> given changed",
        )
    )


def description_sanitize(spark: SparkSession, folder: str) -> DataFrame:
    """Sanitize descriptions for display, preserving safe HTML."""
    return enrich.description_sanitize(table_scan(spark, folder, NEWS))


def url_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Build the version history of articles republished under the same URL."""
    return stories.url_revisions(table_scan(spark, folder, NEWS))


def story_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster an article's duplicates, revisions and reprints into one story."""
    return stories.story_clusters(table_scan(spark, folder, NEWS))


def followup_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each follow-up to the root article of its thread by traversing parent links."""
    return stories.followup_chains(table_scan(spark, folder, NEWS))


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the most frequent headline words per week without counting every word."""
    return estimates.estimate_frequent_words(table_scan(spark, folder, NEWS))
