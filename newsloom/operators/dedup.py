"""Deduplication of news items.

Rows with the same date and URL are duplicates, regardless of source, title or category. URLs must
match exactly, and a row with a null URL is never a duplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from newsloom.functions.expressions import aliased_exprs
from newsloom.schemas import ITEM_KEY


def group_duplicates(news: DataFrame) -> GroupedData:
    """Group duplicate rows. Each row with a null URL gets its own group, which also avoids skew."""
    return news.groupBy(*ITEM_KEY, expr("if(item_url IS NULL, item_id, NULL)"))


def news_dedup(news: DataFrame) -> DataFrame:
    """Deduplicate items, keeping the row with the lowest ``item_id``.

    This uses an aggregate rather than a window, so partial aggregation collapses any number of
    duplicates before the shuffle, and columns that the caller does not use are pruned.
    """
    value_columns = [
        name for name in news.columns if name not in ("item_id", *ITEM_KEY)
    ]
    agg_exprs = aliased_exprs(
        item_id="min(item_id)",
        **{name: f"min_by({name}, item_id)" for name in value_columns},
    )
    return group_duplicates(news).agg(*agg_exprs).selectExpr(*news.columns)


def summarize_duplicates(
    news: DataFrame, *value_columns: str, **figures: str
) -> DataFrame:
    """Return one row per duplicated item, with ``kept_<column>`` values from the surviving row.

    ``figures`` are additional aggregate expressions over each group of duplicates.
    """
    survivor_exprs = {
        f"kept_{name}": f"min_by({name}, item_id)"
        for name in ("item_id", *value_columns)
    }
    return (
        news.filter("item_url IS NOT NULL")
        .groupBy(*ITEM_KEY)
        .agg(*aliased_exprs(copies="count(*)", **survivor_exprs, **figures))
        .filter("copies > 1")
    )


def deduplicate_entries(entries: DataFrame, order_by: list[str]) -> DataFrame:
    """Deduplicate entries that have no ids yet, keeping the first according to ``order_by``."""
    sort_key = f"struct({', '.join(order_by)})"
    value_columns = [name for name in entries.columns if name not in ITEM_KEY]
    return (
        entries.groupBy(*ITEM_KEY, expr(f"if(item_url IS NULL, {sort_key}, NULL)"))
        .agg(
            *aliased_exprs(
                kept=f"min_by(struct({', '.join(value_columns)}), {sort_key})"
            )
        )
        .select(*ITEM_KEY, "kept.*")
    )
