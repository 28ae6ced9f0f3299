"""Aggregate mart counts incrementally from item batches, without storing or rescanning full items.

Counts are keyed by ``categ_id`` and joined to names on read, so regrouping needs no recount.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from newsloom.functions.dates import RECENT_PERIOD, hour_end, is_recent, item_day
from newsloom.functions.expressions import to_naive_utc, aliased_exprs
from newsloom.operators.dedup import news_dedup
from newsloom.operators.enrich import with_category
from newsloom.operators.joins import lookup
from newsloom.operators.mart import build_mart
from newsloom.schemas import BY_ITEM_DAY, ITEM_KEY, Table, partition_by_month
from newsloom.session import run_in_parallel
from newsloom.sources.scratch import materialize
from newsloom.sources.warehouse import Warehouse

HOURLY_COUNTS = Table(
    "hourly_counts",
    {
        "categ_id": "bigint",
        "item_day": "date",
        "hour_end": "timestamp_ntz",
        "item_count": "bigint",
    },
    partitioning=partition_by_month("item_day"),
)
COUNTED_ITEMS = Table(
    "counted_items",
    {"item_url": "string", "item_date": "timestamp_ntz", "categ_id": "bigint"},
    partitioning=BY_ITEM_DAY,
)


def merge_batch(warehouse: Warehouse, news: DataFrame) -> None:
    """Merge a batch into the stored counts, skipping duplicates of items already counted.

    Batches must arrive in ascending ``item_id`` order. Replaying a batch has no effect.
    """
    with warehouse.transaction():
        last_merged_id = warehouse.bookmark(HOURLY_COUNTS.name)
        batch = (
            news
            if last_merged_id is None
            else news.filter(f"item_id > {last_merged_id}")
        )
        daily_max_ids = (
            batch.groupBy(item_day().cast("string")).agg(F.max("item_id")).collect()
        )
        if not daily_max_ids:
            return
        days = [day for day, _ in daily_max_ids]
        items = news_dedup(batch.select("item_id", *ITEM_KEY, "categ_id"))
        counted_items = warehouse.read(COUNTED_ITEMS, days)
        new_items = materialize(lookup(items, counted_items, ITEM_KEY, "left_anti"))
        counts = (
            new_items.select("categ_id", item_day(), hour_end("item_date"), lit(1))
            .toDF(*HOURLY_COUNTS.columns)
            .unionByName(warehouse.read(HOURLY_COUNTS, days))
            .groupBy("categ_id", "item_day", "hour_end")
            .agg(*aliased_exprs(item_count="sum(item_count)"))
        )
        run_in_parallel(
            warehouse.spark,
            partial(warehouse.replace, HOURLY_COUNTS, counts, days),
            partial(warehouse.append, COUNTED_ITEMS, new_items),
        )
        warehouse.set_bookmark(
            HOURLY_COUNTS.name, max(max_id for _, max_id in daily_max_ids)
        )


def build_mart_from_counts(
    warehouse: Warehouse, categories: DataFrame, groups: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the mart from the stored counts, without per-source columns.

    If the 24-hour window starts mid-hour, that hour's items before the window are subtracted.
    """
    window_start = to_naive_utc(as_of) - RECENT_PERIOD
    hourly_counts = warehouse.read(HOURLY_COUNTS).withColumn(
        "count_24", when(is_recent(as_of, "hour_end"), col("item_count")).otherwise(0)
    )
    adjustments = (
        warehouse.read(COUNTED_ITEMS, [str(window_start.date())])
        .withColumn("hour_end", hour_end("item_date"))
        .filter(is_recent(as_of, "hour_end") & ~is_recent(as_of))
        .selectExpr("categ_id", "date(item_date)", "hour_end", "0L", "-1L")
    )
    counts = hourly_counts.union(adjustments).withColumn(
        "source_id", lit(0).cast("bigint")
    )
    return build_mart(with_category(counts, categories, groups), sources=())
