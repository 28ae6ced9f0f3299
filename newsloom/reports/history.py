"""Point-in-time reports: historical mart metrics and the retroactive effect of category regrouping."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsloom.functions.dates import item_day
from newsloom.functions.expressions import aliased_exprs
from newsloom.operators.joins import lookup
from newsloom.operators.ordering import surrogate_keys
from newsloom.schemas import Table, partition_by_month
from newsloom.sources.scratch import materialize

REFRESH_HOUR = 12

MART_HISTORY = Table(
    "mart_history",
    {
        "refresh_day": "date",
        "categ_name": "string",
        "total_count": "bigint",
        "total_count_24": "bigint",
        "avg_count": "bigint",
        "max_date": "date",
    },
    partitioning=partition_by_month("refresh_day"),
)


def mart_history(items: DataFrame, hour: int = REFRESH_HOUR) -> DataFrame:
    """Reconstruct the mart's key metrics as of ``hour`` o'clock on each day that has news.

    Items are aggregated once per category and day, split at the refresh hour. Running totals give
    a category's metrics on each of its active days, and these are forward-filled across refresh
    days until its next active day.
    """
    published_by_refresh = (
        f"item_date <= CAST(date(item_date) AS TIMESTAMP_NTZ) + INTERVAL {hour} HOURS"
    )
    daily = materialize(
        items.groupBy("categ_name", item_day().alias("day")).agg(
            *aliased_exprs(items="count(*)", early=f"count_if({published_by_refresh})")
        )
    )
    calendar = surrogate_keys(daily.select("day").distinct(), "day_no", ["day"])
    day_window = "PARTITION BY categ_name ORDER BY day"
    prior_days_window = f"{day_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    running_totals = lookup(daily, calendar, "day").selectExpr(
        "*",
        f"sum(items) OVER ({day_window}) AS total",
        f"count(*) OVER ({day_window}) AS days",
        f"max(struct(items, day)) OVER ({prior_days_window}) AS peak",
        f"lag(struct(day, items - early AS late)) OVER ({day_window}) AS previous",
        f"nvl(lead(day_no) OVER ({day_window}) - 1, {calendar.count()}) AS last_day_no",
    )
    refreshes = lookup(
        running_totals.selectExpr(
            "*", "explode(sequence(day_no, last_day_no)) AS refresh_no"
        ),
        calendar.selectExpr("day_no AS refresh_no", "day AS refresh_day"),
        "refresh_no",
    )
    recent_count = """CASE datediff(refresh_day, day)
                WHEN 0 THEN early + if(datediff(day, previous.day) = 1, previous.late, 0)
                WHEN 1 THEN items - early
                ELSE 0 END"""
    return (
        refreshes.selectExpr("*", "if(refresh_day = day, early, items) AS seen")
        .filter("total - items + seen > 0")
        .selectExpr(
            "refresh_day",
            "categ_name",
            "total - items + seen AS total_count",
            f"{recent_count} AS total_count_24",
            "(total - items + seen) div (days - int(seen = 0)) AS avg_count",
            "nvl2(categ_name, greatest(peak, struct(seen AS items, day)).day, NULL) AS max_date",
        )
    )


def compute_grouping_as_of(
    news: DataFrame, categories: DataFrame, groups: DataFrame, edits: DataFrame
) -> DataFrame:
    """Count items by their reporting name at publication time and their current reporting name.

    This is an as-of join of items to their category's edits. Items are pre-aggregated into daily
    intervals, split at each edit, and only those counts are merged with the edits in time order.
    """
    edits = lookup(edits, categories, "categ_id", "left_semi").distinct()
    edit_times = edits.groupBy("categ_id", item_day("edited_at").alias("day")).agg(
        *aliased_exprs(times="collect_set(edited_at)")
    )
    items_with_day = news.select(
        "item_id", "categ_id", "item_date", item_day().alias("day")
    )
    interval_start = "nvl(array_max(filter(times, time -> time <= item_date)), CAST(day AS TIMESTAMP_NTZ))"
    interval_counts = (
        lookup(items_with_day, edit_times, ["categ_id", "day"])
        .groupBy("categ_id", *aliased_exprs(since=interval_start))
        .agg(
            *aliased_exprs(
                items="count(*)",
                first_date="min(item_date)",
                last_date="max(item_date)",
            )
        )
    )
    changes = edits.selectExpr(
        "categ_id",
        "edited_at AS since",
        "struct(edited_at, edit_id, categ_group_id) AS edit",
    )
    timeline = (
        interval_counts.unionByName(changes, allowMissingColumns=True)
        .selectExpr(
            "*",
            "max(edit) OVER (PARTITION BY categ_id ORDER BY since) AS edit_then",
            "max(edit) OVER (PARTITION BY categ_id) AS edit_now",
        )
        .filter("items IS NOT NULL")
    )
    enriched = lookup(timeline, categories, "categ_id")
    for suffix in ("then", "now"):
        group_id = f"nvl2(edit_{suffix}, edit_{suffix}.categ_group_id, categ_group_id) AS id_{suffix}"
        group_names = groups.selectExpr(
            f"categ_group_id id_{suffix}", f"categ_group_name group_{suffix}"
        )
        enriched = lookup(
            enriched.selectExpr("*", group_id), group_names, f"id_{suffix}"
        )
    return enriched.groupBy(
        *aliased_exprs(
            name_then="nvl(group_then, categ_name)",
            name_now="nvl(group_now, categ_name)",
        )
    ).agg(
        *aliased_exprs(
            item_count="sum(items)",
            first_date="min(first_date)",
            last_date="max(last_date)",
        )
    )
