"""Individual metrics of the category mart.

``enriched`` is news with the reporting category added by ``with_category``. ``daily_counts`` is the
output of ``category_daily_counts``. All metrics are computed per ``categ_name``, including null.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from newsloom.functions.dates import is_recent, item_day
from newsloom.functions.expressions import aliased_exprs

WEEKDAY_COLUMNS = [
    f"{day}_count" for day in ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
]

# The SQL expression for each metric, aggregating over a category's daily counts.
METRIC_EXPRESSIONS = {
    "total_count": "sum(item_count)",
    "total_count_24": "sum(count_24)",
    "avg_count": "sum(item_count) div count(item_day)",
    "max_date": "max(struct(item_count, item_day)).item_day",
    **{
        name: f"sum(if(weekday(item_day) = {n}, item_count, 0))"
        for n, name in enumerate(WEEKDAY_COLUMNS)
    },
}


def _aggregate_metrics(daily_counts: DataFrame, *names: str) -> DataFrame:
    return daily_counts.groupBy("categ_name").agg(
        *aliased_exprs(**{name: METRIC_EXPRESSIONS[name] for name in names})
    )


def category_daily_counts(enriched: DataFrame) -> DataFrame:
    """Count items per category and ``item_day``, so a per-category window has at most one row per day."""
    by_day = enriched.groupBy("categ_name", item_day().alias("item_day"))
    return by_day.agg(*aliased_exprs(item_count="count(*)"))


def category_total(enriched: DataFrame) -> DataFrame:
    """Count all items per category."""
    return enriched.groupBy("categ_name").agg(*aliased_exprs(total_count="count(*)"))


def category_total_24h(enriched: DataFrame, as_of: datetime) -> DataFrame:
    """Count items per category in the last 24 hours. Categories with no recent items get 0."""
    return enriched.groupBy("categ_name").agg(
        count_if(is_recent(as_of)).alias("total_count_24")
    )


def category_active_days(daily_counts: DataFrame) -> DataFrame:
    """Count the days on which each category has at least one item."""
    return daily_counts.groupBy("categ_name").agg(
        *aliased_exprs(active_days="count(*)")
    )


def category_daily_avg(daily_counts: DataFrame) -> DataFrame:
    """Return each category's average item count per active day, truncated to an integer."""
    return _aggregate_metrics(daily_counts, "avg_count")


def category_peak_day(daily_counts: DataFrame) -> DataFrame:
    """Return the day with the most items for each category, breaking ties by the latest date."""
    return _aggregate_metrics(daily_counts, "max_date")


def category_weekdays(daily_counts: DataFrame) -> DataFrame:
    """Count each category's items by day of the week."""
    return _aggregate_metrics(daily_counts, *WEEKDAY_COLUMNS)


def category_peak_ties(daily_counts: DataFrame) -> DataFrame:
    """Return every day on which a category reached its maximum daily count."""
    max_count_expr = "max(item_count) OVER (PARTITION BY categ_name) AS record"
    return (
        daily_counts.selectExpr("*", max_count_expr)
        .filter("item_count = record")
        .drop("record")
    )
