"""Category reports, aggregated by reporting name.

``items`` is news joined to its category names, as returned by ``with_category``, and ``daily`` is
the result of ``category_daily_counts``. The category key is low-cardinality and skewed, so items
are always aggregated before applying a window partitioned by category.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode, expr

from newsloom.functions.dates import RECENT_PERIOD, is_recent, item_day, week_start
from newsloom.functions.expressions import aliased_exprs, timestamp_literal
from newsloom.functions.text import distinct_words
from newsloom.operators.metrics import category_peak_ties
from newsloom.sources.scratch import materialize

TOP_N = 10
BASELINE_DAYS = 28
SPIKE_MIN_ITEMS = 5
SPIKE_STDDEV_THRESHOLD = 3
KEYWORD_MIN_ITEMS = 2

_CATEGORY_WINDOW = "PARTITION BY categ_name"
_CATEGORY_DAY_WINDOW = f"{_CATEGORY_WINDOW} ORDER BY unix_date(item_day)"


def compute_daily_trend(daily: DataFrame) -> DataFrame:
    """Add a trailing seven-day average and a running total to the daily counts."""
    return daily.selectExpr(
        "*",
        f"sum(item_count) OVER ({_CATEGORY_DAY_WINDOW} RANGE 6 PRECEDING) / 7 AS avg_7_days",
        f"sum(item_count) OVER ({_CATEGORY_DAY_WINDOW}) AS running_total",
    )


def find_peak_days(daily: DataFrame) -> DataFrame:
    """Return each category's peak days, with ties. The mart shows only the ``is_latest`` row."""
    with_active_days = daily.selectExpr(
        "*", f"count(*) OVER ({_CATEGORY_WINDOW}) AS active_days"
    )
    is_latest = f"item_day = max(item_day) OVER ({_CATEGORY_WINDOW}) AS is_latest"
    return category_peak_ties(with_active_days).selectExpr("*", is_latest)


def find_spike_days(daily: DataFrame) -> DataFrame:
    """Find days more than three standard deviations above the category's prior four-week mean."""
    days = BASELINE_DAYS
    baseline_window = (
        f"OVER ({_CATEGORY_DAY_WINDOW} RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING)"
    )
    count = "CAST(item_count AS DECIMAL(14, 0))"
    # Both sides of the inequality are multiplied by 28 and squared to keep integer arithmetic.
    return (
        daily.selectExpr(
            "*",
            f"nvl(sum({count}) {baseline_window}, 0) AS total",
            f"nvl(sum({count} * {count}) {baseline_window}, 0) AS squares",
        )
        .selectExpr(
            "*",
            f"{days} * {count} - total AS excess",
            f"{days} * squares - total * total AS scatter",
        )
        .filter(f"item_count >= {SPIKE_MIN_ITEMS} AND excess > 0")
        .filter(f"excess * excess > {SPIKE_STDDEV_THRESHOLD**2} * scatter")
        .selectExpr(
            *daily.columns,
            f"double(total) / {days} AS baseline_mean",
            f"sqrt(scatter) / {days} AS baseline_stddev",
        )
    )


def compute_streaks(daily: DataFrame) -> DataFrame:
    """Compute each category's longest streak of consecutive days with news and its longest gap."""
    gap_expr = f"datediff(item_day, lag(item_day) OVER ({_CATEGORY_DAY_WINDOW})) - 1L AS silence"
    return (
        daily.selectExpr("categ_name", "item_day", gap_expr)
        .selectExpr(
            "*", f"count_if(silence > 0) OVER ({_CATEGORY_DAY_WINDOW}) AS streak"
        )
        .groupBy("categ_name", "streak")
        .agg(
            *aliased_exprs(
                days="count(*)", start="min(item_day)", silence="max(silence)"
            )
        )
        .groupBy("categ_name")
        .agg(
            *aliased_exprs(
                active_days="sum(days)",
                streak_count="count(*)",
                longest_streak="max(days)",
                streak_start="max(struct(days, start)).start",
                longest_silence="nvl(max(silence), 0)",
            )
        )
    )


def rollup(items: DataFrame, as_of: datetime) -> DataFrame:
    """Roll up metrics by original category, reporting name and overall; ``level`` is the grain."""
    counts = items.groupBy(
        "categ_name", "own_name", "source_id", item_day().alias("item_day")
    ).agg(
        F.count("*").alias("item_count"), count_if(is_recent(as_of)).alias("count_24")
    )
    level = (
        "CASE grouping_id() WHEN 0 THEN 'category' WHEN 1 THEN 'group' ELSE 'all' END"
    )
    return (
        counts.rollup("categ_name", "own_name")
        .agg(
            *aliased_exprs(
                level=level,
                total_count="sum(item_count)",
                total_count_24="sum(count_24)",
                source_count="count(DISTINCT source_id)",
                active_days="count(DISTINCT item_day)",
            )
        )
        .selectExpr(
            "level", "* EXCEPT (level)", "total_count div active_days AS avg_count"
        )
    )


def compute_trending_categories(items: DataFrame, as_of: datetime) -> DataFrame:
    """Compare each category's last 24 hours with the preceding four weeks.

    A ``growth`` of 1 means the recent count equals the baseline daily average.
    """
    start = as_of - RECENT_PERIOD

    def between(after: datetime, until: datetime) -> str:
        return f"item_date > {timestamp_literal(after)} AND item_date <= {timestamp_literal(until)}"

    in_baseline = between(start - timedelta(days=BASELINE_DAYS), start)
    return (
        items.groupBy("categ_name", "source_id")
        .agg(
            *aliased_exprs(
                recent=f"count_if({between(start, as_of)})",
                usual=f"count_if({in_baseline})",
            )
        )
        .groupBy("categ_name")
        .agg(
            *aliased_exprs(
                recent_count="sum(recent)",
                recent_sources="count_if(recent > 0)",
                baseline_count="sum(usual)",
                growth=f"try_divide(sum(recent) * {BASELINE_DAYS}, sum(usual))",
            )
        )
    )


def rank_weekly_categories(items: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each week's top categories by item count, with their share and prior-week rank."""
    week_window = "PARTITION BY week_start"
    previous_week_frame = (
        "ORDER BY unix_date(week_start) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    )
    return (
        items.filter("categ_name IS NOT NULL")
        .groupBy(week_start().alias("week_start"), "categ_name")
        .agg(*aliased_exprs(item_count="count(*)"))
        .selectExpr(
            "week_start",
            f"row_number() OVER ({week_window} ORDER BY item_count DESC, categ_name) AS place",
            "categ_name",
            "item_count",
            f"item_count / sum(item_count) OVER ({week_window}) AS share",
        )
        .selectExpr(
            "*",
            f"max(place) OVER ({_CATEGORY_WINDOW} {previous_week_frame}) AS previous_place",
        )
        .filter(f"place <= {top_n}")
    )


def compute_source_share(items: DataFrame) -> DataFrame:
    """Compute each source-category pair's share of its category and of its source.

    A ``lift`` above 1 means the category is overrepresented in that source.
    """
    counts = materialize(
        items.groupBy("categ_name", "source_id").agg(
            *aliased_exprs(item_count="count(*)")
        )
    )
    return (
        counts.withColumn("overall", counts.agg(F.sum("item_count")).scalar())
        .selectExpr(
            "*",
            f"sum(item_count) OVER ({_CATEGORY_WINDOW}) AS of_category",
            "sum(item_count) OVER (PARTITION BY source_id) AS of_source",
        )
        .selectExpr(
            *counts.columns,
            "item_count / of_category AS share_of_category",
            "item_count / of_source AS share_of_source",
            "(item_count / of_source) / (of_category / overall) AS lift",
        )
    )


def _get_top_n_per_category(
    df: DataFrame, order_by: str, top_n: int, *columns: str
) -> DataFrame:
    """Return the top N rows per category. Each task keeps its local top N before the shuffle."""
    rank_expr = f"row_number() OVER ({_CATEGORY_WINDOW} ORDER BY {order_by}) AS place"
    return df.selectExpr("categ_name", rank_expr, *columns).filter(f"place <= {top_n}")


def get_latest_articles(news: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest row per URL up to ``as_of``. Rows without a URL are not deduplicated."""
    value_columns = ["item_id", "item_date", "item_title", "source_id", "categ_id"]
    return (
        news.filter(f"item_date <= {timestamp_literal(as_of)}")
        .groupBy("item_url", expr("if(item_url <> '', NULL, item_id)"))
        .agg(
            *aliased_exprs(
                newest=f"max_by(struct({', '.join(value_columns)}), struct(item_date, ~item_id))"
            )
        )
        .select("item_url", "newest.*")
    )


def build_front_page(articles: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the ``top_n`` most recent articles per category.

    ``articles`` is the output of ``get_latest_articles`` joined to its category names.
    """
    columns = ["item_id", "item_date", "item_title", "item_url", "source_id"]
    return _get_top_n_per_category(articles, "item_date DESC, item_id", top_n, *columns)


def headline_keywords(items: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return each category's top headline keywords: words frequent in it and rare elsewhere."""
    word_scores = (
        items.select("categ_name", explode(distinct_words("item_title")).alias("word"))
        .groupBy("categ_name", "word")
        .agg(*aliased_exprs(item_count="count(*)"))
        .selectExpr("*", "sum(item_count) OVER (PARTITION BY word) AS all_count")
        .filter(f"item_count >= {KEYWORD_MIN_ITEMS}")
        .selectExpr("*", "double(item_count) * item_count / all_count AS score")
    )
    return _get_top_n_per_category(
        word_scores,
        "score DESC, word",
        top_n,
        "word",
        "item_count",
        "all_count",
        "score",
    )
