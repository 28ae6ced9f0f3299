"""Summary tables for news: counts by day, source and category, and per-source watermarks.

Watermarks, the next available ids and the mart are all derived from these tables. Updates are
incremental: only rows written since the last update are read, and only their months are rewritten.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col

from newsloom.functions.dates import RECENT_PERIOD
from newsloom.functions.expressions import to_naive_utc, aliased_exprs
from newsloom.operators.dimensions import get_current_ids
from newsloom.operators.enrich import with_category
from newsloom.operators.mart import count_items
from newsloom.schemas import (
    ARCHIVED_NEWS,
    CATEGORIES,
    CATEGORY_GROUPS,
    ITEM_TABLES,
    NEWS,
    SOURCES,
    Table,
    partition_by_month,
)
from newsloom.session import run_in_parallel
from newsloom.sources.scratch import CONTENT_BYTES_EXPR, with_known_size
from newsloom.sources.warehouse import Warehouse

_COUNTS_SCHEMA = {
    "item_day": "date",
    "source_id": "bigint",
    "categ_id": "bigint",
    "item_count": "bigint",
    "last_item_date": "timestamp_ntz",
    "last_item_id": "bigint",
}
_ID_COLUMNS = ("last_item_id", "source_id", "categ_id")
# One row per source that has news or that a URL resolves to. Only the latter have a source_url.
SOURCE_WATERMARKS = Table(
    "source_marks",
    {"source_id": "bigint", "source_url": "string", "mark": "timestamp_ntz"},
)


class MaxIds(NamedTuple):
    """The maximum ids in news, including ids missing from their dimension; 0 if there are none."""

    item_id: int = 0
    source_id: int = 0
    categ_id: int = 0


def counts_table(items: Table) -> Table:
    """Return the counts table definition for news or for the archive."""
    return Table(
        f"{items.name}_counts",
        _COUNTS_SCHEMA,
        partitioning=partition_by_month("item_day"),
    )


def _get_overwritten_days(
    warehouse: Warehouse, items: Table, after_batch: int
) -> list[str] | None:
    """Return the days overwritten since an earlier ``last_write``, or None if all may have been."""
    batches = warehouse.batches(items.name)
    days = [day for day, batch in batches.replaced.items() if batch > after_batch]
    return None if batches.first > after_batch else days


def _update_counts(warehouse: Warehouse, items: Table) -> None:
    summary = counts_table(items)
    bookmark = warehouse.bookmark(summary.name, 0)
    if (last_batch := warehouse.batches(items.name).last) <= bookmark:
        return
    exprs = ("date(item_date)", "source_id", "categ_id", "1L", "item_date", "item_id")
    rows = (
        warehouse.read(items, written_after=bookmark)
        .selectExpr(*exprs)
        .toDF(*_COUNTS_SCHEMA)
    )
    if (changed_days := _get_overwritten_days(warehouse, items, bookmark)) is not None:
        still_valid = ~col("item_day").cast("string").isin(changed_days)
        changed_days += warehouse.periods(items, bookmark)
        rows = rows.union(warehouse.read(summary, changed_days).filter(still_valid))
    counts = rows.groupBy("item_day", "source_id", "categ_id").agg(
        *aliased_exprs(
            item_count="sum(item_count)",
            last_item_date="max(last_item_date)",
            last_item_id="max(last_item_id)",
        )
    )
    if changed_days != []:
        max_id_exprs = aliased_exprs(
            **{name: f"nvl(max({name}), 0)" for name in _ID_COLUMNS}
        )
        observed = counts.observe(observation := Observation(), *max_id_exprs)
        warehouse.replace(summary, observed, changed_days, rebalance=False)
        reserve_ids(
            warehouse, MaxIds(*(observation.get.get(name, 0) for name in _ID_COLUMNS))
        )
    warehouse.set_bookmark(summary.name, last_batch)


def refresh_counts(warehouse: Warehouse, items: Table) -> DataFrame:
    """Refresh the changed months of an item table's counts and return the full counts."""
    with warehouse.transaction():
        _update_counts(warehouse, items)
    return warehouse.read(counts_table(items))


def get_news_counts(warehouse: Warehouse) -> DataFrame:
    """Return the counts for all items, including archived ones."""
    return refresh_counts(warehouse, NEWS).union(
        refresh_counts(warehouse, ARCHIVED_NEWS)
    )


def read_items_for_days(warehouse: Warehouse, days: Collection[str]) -> DataFrame:
    """Read the items for the given days, including archived ones."""
    return warehouse.read(NEWS, days).union(warehouse.read(ARCHIVED_NEWS, days))


def get_max_ids(news: DataFrame) -> MaxIds:
    """Return the maximum ids in ``news``.

    New ids must exceed these, or orphaned items would join to a new source or category.
    """
    return MaxIds(
        *news.selectExpr(*(f"nvl(max({name}), 0)" for name in MaxIds._fields)).first()
    )


def reserve_ids(warehouse: Warehouse, ids: MaxIds) -> None:
    """Prevent ids up to these values from being reused, even if their rows are deleted."""
    warehouse.set_bookmark(
        "used_ids", list(map(max, ids, warehouse.bookmark("used_ids", ids)))
    )


def used_ids(warehouse: Warehouse) -> MaxIds:
    """Update the counts and return the maximum ids recorded so far (see ``get_max_ids``)."""
    with warehouse.transaction():
        for items in ITEM_TABLES:
            _update_counts(warehouse, items)
    return MaxIds(*warehouse.bookmark("used_ids", ()))


def _may_have_deleted_rows(warehouse: Warehouse) -> bool:
    """Return whether items may have been deleted since the last watermark update."""
    bookmark = warehouse.bookmark(SOURCE_WATERMARKS.name, 0)
    return any(
        _get_overwritten_days(warehouse, items, bookmark) != [] for items in ITEM_TABLES
    )


def _update_watermarks(warehouse: Warehouse) -> None:
    """Update the per-source watermarks.

    New items can only advance a watermark, so the counts are read only after possible deletes.
    """
    bookmark = warehouse.bookmark(SOURCE_WATERMARKS.name, 0)
    if (
        last_batch := max(
            warehouse.batches(t.name).last for t in (*ITEM_TABLES, SOURCES)
        )
    ) <= bookmark:
        return
    urls = existing = warehouse.read(SOURCE_WATERMARKS)
    if warehouse.batches(SOURCES.name).last > bookmark:
        urls = get_current_ids(warehouse.read(SOURCES), "source_url", "source_id")
    if _may_have_deleted_rows(warehouse):
        dates = get_news_counts(warehouse).selectExpr(
            "source_id", "last_item_date AS mark"
        )
    else:
        dates = existing.select("source_id", "mark")
        for items in ITEM_TABLES:
            new_items = warehouse.read(items, written_after=bookmark)
            dates = dates.union(new_items.select("source_id", "item_date"))
    watermarks = (
        dates.unionByName(
            urls.select("source_id", "source_url").dropna(), allowMissingColumns=True
        )
        .groupBy("source_id")
        .agg(*aliased_exprs(source_url="max(source_url)", mark="max(mark)"))
        .observe(observation := Observation(), *aliased_exprs(size=CONTENT_BYTES_EXPR))
    )
    warehouse.replace(SOURCE_WATERMARKS, watermarks)
    warehouse.set_bookmark(SOURCE_WATERMARKS.name, last_batch)
    warehouse.set_bookmark("source_marks_bytes", observation.get.get("size", 0))


def _get_feed_lookup(warehouse: Warehouse, column: str) -> DataFrame:
    with warehouse.transaction():
        _update_watermarks(warehouse)
    feeds = warehouse.read(SOURCE_WATERMARKS).select("source_url", column).dropna()
    return with_known_size(feeds, warehouse.bookmark("source_marks_bytes", 0))


def get_watermarks(warehouse: Warehouse) -> DataFrame:
    """Return the watermark (``mark``) for each registered ``source_url`` that has news."""
    return _get_feed_lookup(warehouse, "mark")


def get_feed_ids(warehouse: Warehouse) -> DataFrame:
    """Return the ``source_id`` for each registered ``source_url``."""
    return _get_feed_lookup(warehouse, "source_id")


def update_summaries(warehouse: Warehouse) -> MaxIds:
    """Update counts and watermarks, in parallel unless the watermarks depend on the counts."""
    with warehouse.transaction():
        if _may_have_deleted_rows(warehouse):
            used_ids(warehouse)
        steps = partial(used_ids, warehouse), partial(_update_watermarks, warehouse)
        return run_in_parallel(warehouse.spark, *steps)[0]


@contextmanager
def same_items(warehouse: Warehouse) -> Iterator[None]:
    """Skip re-aggregation of files rewritten in this block. The block must not change any rows."""
    with warehouse.transaction():
        update_summaries(warehouse)
        start_batch = warehouse.last_write
        yield
        if warehouse.last_write > start_batch:
            for summary in (*map(counts_table, ITEM_TABLES), SOURCE_WATERMARKS):
                warehouse.set_bookmark(summary.name, warehouse.last_write)


def _first_recent_day(as_of: datetime) -> str:
    return (to_naive_utc(as_of) - RECENT_PERIOD).date().isoformat()


def read_recent_news(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Read only the news partitions that can contain items from the last 24 hours."""
    recent = warehouse.scan(NEWS).filter(
        f"item_day >= DATE '{_first_recent_day(as_of)}'"
    )
    return recent.drop("item_day")


def mart_counts(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the mart's input counts, scanning items only for the 24-hour window's first day."""
    first_day = _first_recent_day(as_of)
    daily_counts = (
        get_news_counts(warehouse)
        .filter(f"item_day <> DATE '{first_day}'")
        .selectExpr(
            "* EXCEPT (last_item_date, last_item_id)",
            f"if(item_day > DATE '{first_day}', item_count, 0) AS count_24",
        )
    )
    counts = daily_counts.unionByName(
        count_items(read_items_for_days(warehouse, [first_day]), as_of)
    )
    return with_category(
        counts, warehouse.read(CATEGORIES), warehouse.read(CATEGORY_GROUPS)
    )
