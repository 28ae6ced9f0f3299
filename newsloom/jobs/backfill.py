"""Backfill parsed entries into news, ignoring the cutoff. Sources and categories are unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsloom.jobs.counts import update_summaries
from newsloom.jobs.load import resolve_dimension_ids, find_existing_items
from newsloom.operators import feeds
from newsloom.operators.dedup import deduplicate_entries
from newsloom.operators.joins import lookup
from newsloom.operators.ordering import surrogate_keys
from newsloom.schemas import ENTRY_KEY, ITEM_KEY, NEWS, REJECTS
from newsloom.sources.scratch import materialize
from newsloom.sources.warehouse import Warehouse

APPEND_ORDER = ["poll_id", "source_id", "pos"]
# Reject reasons and their conditions, in order of precedence.
APPEND_REJECT_RULES = {
    "no_date": "item_date IS NULL",
    "unregistered_feed": "source_id IS NULL",
}
MERGE_REJECT_RULES = {**APPEND_REJECT_RULES, "no_url": "item_url IS NULL"}


def _quarantine_invalid_entries(
    warehouse: Warehouse, feed_entries_df: DataFrame, reject_rules: dict[str, str]
) -> tuple[DataFrame, int]:
    """Quarantine each invalid entry once; return the valid entries and the max stored item id."""
    max_ids = update_summaries(warehouse)
    entries_df = resolve_dimension_ids(
        warehouse, feeds.deduplicate_feed_entries(feed_entries_df)
    )
    entries_df = materialize(feeds.with_reject_reason(entries_df, reject_rules))
    existing_rejects_df = warehouse.read(REJECTS)
    join_keys = [*ENTRY_KEY, "reason"]
    warehouse.append(
        REJECTS,
        feeds.rejects(entries_df).join(existing_rejects_df, join_keys, "left_anti"),
    )
    valid_df = entries_df.filter("reason IS NULL").drop(
        "reason", "raw", "fetched_at", "categ_name"
    )
    return valid_df, max_ids.item_id


def append_news(warehouse: Warehouse, feed_entries_df: DataFrame) -> int:
    """Append all entries that have a date and a registered feed, including duplicates.

    New item ids are consecutive. Returns the maximum item id before the append.
    """
    with warehouse.transaction():
        valid_df, max_item_id = _quarantine_invalid_entries(
            warehouse, feed_entries_df, APPEND_REJECT_RULES
        )
        warehouse.append(
            NEWS, surrogate_keys(valid_df, "item_id", APPEND_ORDER, max_item_id)
        )
    return max_item_id


def merge_late_entries(warehouse: Warehouse, feed_entries_df: DataFrame) -> int:
    """Insert the first occurrence of each article missing from news, however late it arrives.

    Returns the maximum item id before the merge; all inserted rows have higher ids.
    """
    with warehouse.transaction():
        valid_df, max_item_id = _quarantine_invalid_entries(
            warehouse, feed_entries_df, MERGE_REJECT_RULES
        )
        missing_df = lookup(
            valid_df, find_existing_items(warehouse, valid_df), ITEM_KEY, "left_anti"
        )
        articles_df = deduplicate_entries(missing_df, APPEND_ORDER)
        warehouse.append(
            NEWS, surrogate_keys(articles_df, "item_id", APPEND_ORDER, max_item_id)
        )
    return max_item_id
