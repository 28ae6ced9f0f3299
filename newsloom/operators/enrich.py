"""Enrich news with dimension attributes. The lookups never drop or duplicate rows, for any ids."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from newsloom.functions.dates import is_recent, iso_weekday, item_day
from newsloom.functions.html import sanitize_html
from newsloom.functions.names import effective_category
from newsloom.operators.joins import lookup, repartition_small_scan


def with_category(df: DataFrame, categories: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``own_name``, ``group_name`` and the reporting name ``categ_name`` by ``categ_id``."""
    category_names = categories.selectExpr(
        "categ_id", "categ_group_id", "categ_name AS own_name"
    )
    group_names = groups.selectExpr("categ_group_id", "categ_group_name AS group_name")
    return (
        lookup(lookup(df, category_names, "categ_id"), group_names, "categ_group_id")
        .drop("categ_group_id")
        .withColumn("categ_name", effective_category("group_name", "own_name"))
    )


def with_source_name(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Add ``source_name`` by ``source_id``; null for a source that is not registered."""
    return lookup(df, sources.select("source_id", "source_name"), "source_id")


def category_enrich(
    news: DataFrame, sources: DataFrame, categories: DataFrame, groups: DataFrame
) -> DataFrame:
    """Denormalize each item with its source, category, group, reporting name, day and weekday."""
    return with_source_name(with_category(news, categories, groups), sources).select(
        "item_id",
        "source_name",
        "own_name",
        "group_name",
        "categ_name",
        item_day().alias("item_day"),
        iso_weekday().alias("iso_weekday"),
    )


def filter_last_24h(news: DataFrame, as_of: datetime) -> DataFrame:
    """Return the items included in the mart's 24-hour counts for a refresh at ``as_of``."""
    return news.filter(is_recent(as_of))


def description_sanitize(news: DataFrame) -> DataFrame:
    """Sanitize each item's HTML description for display and flag whether it ``changed``."""
    return (
        repartition_small_scan(news.select("item_id", "item_description"))
        .withColumn("safe", sanitize_html(col("item_description")))
        .selectExpr(
            "item_id",
            "safe AS safe_description",
            "NOT safe <=> item_description AS changed",
        )
    )
