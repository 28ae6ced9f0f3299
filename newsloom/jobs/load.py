"""Load feed entries into the news table.

Snapshots are recorded as loaded in the same transaction as their items, so loads are idempotent:
an interrupted load can be retried with the same polls, and each snapshot is stored exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from newsloom.functions.html import sanitize_html
from newsloom.jobs.counts import (
    MaxIds,
    get_feed_ids,
    read_items_for_days,
    get_watermarks,
    update_summaries,
)
from newsloom.jobs.register import category_upsert, upsert_sources
from newsloom.operators import cutoff, feeds
from newsloom.operators.dedup import deduplicate_entries, news_dedup
from newsloom.operators.dimensions import lookup_surrogate_key
from newsloom.operators.joins import lookup
from newsloom.operators.ordering import surrogate_keys, surrogate_keys_with_metrics
from newsloom.schemas import (
    CATEGORIES,
    ENTRY_KEY,
    ITEM_KEY,
    ITEM_TABLES,
    NEWS,
    REJECTS,
    SNAPSHOT_KEY,
    Table,
    partition_by_month,
)
from newsloom.session import run_in_parallel
from newsloom.sources.scratch import (
    materialize_table,
    materialize_table_with_metrics,
    materialize_with_metrics,
)
from newsloom.sources.warehouse import Warehouse, build_day_list_expr

LOADED_SNAPSHOTS = Table(
    "loaded_snapshots",
    {"poll_id": "bigint", "source_url": "string", "fetched_at": "timestamp_ntz"},
    partitioning=partition_by_month("fetched_at"),
)
# Converts the output of ``_filter_new_snapshots`` to rows with the ``read_feeds`` schema.
Reader = Callable[[DataFrame, DataFrame, dict], DataFrame]


@dataclass(frozen=True)
class LoadRules:
    """Optional loading rules.

    ``carry_forward`` forward-fills missing categories within each response.
    ``repair`` loads what can be recovered from malformed entries instead of rejecting them.
    ``sanitize`` stores descriptions as sanitized HTML instead of verbatim.
    ``lenient`` accepts two-digit years and dates without a time, and falls back to a permalink
    ``guid`` for a missing link and to ``content`` for a missing Atom summary.
    """

    carry_forward: bool = False
    repair: bool = False
    sanitize: bool = False
    lenient: bool = False


DEFAULT_RULES = LoadRules()


@dataclass(frozen=True)
class IngestBatch:
    """Valid entries from new snapshots, with their poll range and the warehouse's maximum ids."""

    entries: DataFrame
    first_poll_id: int
    last_poll_id: int
    used: MaxIds


def get_last_fetch_time(warehouse: Warehouse) -> datetime | None:
    """Return the latest ``fetched_at`` across all loaded snapshots."""
    bookmark = warehouse.bookmark("last_fetched_at")
    return datetime.fromisoformat(bookmark) if bookmark else None


def _stage_snapshot_keys(
    warehouse: Warehouse, snapshots: DataFrame
) -> tuple[DataFrame, dict]:
    """Materialize a batch's snapshot keys and collect the load's metrics in the same pass."""
    return materialize_table_with_metrics(
        lookup(snapshots, get_feed_ids(warehouse), "source_url"),
        first="min(poll_id)",
        last="max(poll_id)",
        fetched_at="string(max(fetched_at))",
        unregistered="count_if(source_id IS NULL)",
        **feeds.DUPLICATE_AGGREGATES,
    )


def _filter_new_snapshots(
    warehouse: Warehouse, incoming: DataFrame
) -> tuple[DataFrame, DataFrame, dict]:
    """Return the rows of new snapshots, plus their keys and metrics from ``_stage_snapshot_keys``.

    ``loaded_snapshots`` is read only if the batch has a poll id at or below the last one loaded.
    """
    snapshots, metrics = _stage_snapshot_keys(
        warehouse, feeds.summarize_snapshots(incoming)
    )
    last_poll_id = warehouse.bookmark("last_poll_id")
    if (
        last_poll_id is None
        or metrics["first"] is None
        or metrics["first"] > last_poll_id
    ):
        return incoming, snapshots, metrics
    loaded = warehouse.read(LOADED_SNAPSHOTS).filter(col("poll_id") >= metrics["first"])
    new_snapshots = snapshots.drop("source_id").join(loaded, SNAPSHOT_KEY, "left_anti")
    snapshots, metrics = _stage_snapshot_keys(warehouse, new_snapshots)
    return lookup(incoming, snapshots, SNAPSHOT_KEY, "left_semi"), snapshots, metrics


def _begin_load(
    warehouse: Warehouse, incoming: DataFrame, reader: Reader
) -> IngestBatch | None:
    """Begin a load in the caller's transaction. Return None if there are no new snapshots.

    New snapshots are read once and recorded as loaded, their rejects are quarantined, and their
    feeds are registered.
    """
    max_ids = update_summaries(warehouse)
    new_rows, snapshots, metrics = _filter_new_snapshots(warehouse, incoming)
    if metrics["first"] is None:
        return None

    def parse_entries() -> DataFrame:
        columns = (*feeds.ENTRY_COLUMNS, "fetched_at", "reason", "raw")
        parsed = reader(new_rows, snapshots, metrics).select(*columns)
        rows, parse_metrics = materialize_with_metrics(parsed, rejects="count(reason)")
        if parse_metrics["rejects"]:
            warehouse.append(REJECTS, feeds.rejects(rows))
        return feeds.filter_valid_entries(rows)

    def record_snapshots() -> None:
        warehouse.append(LOADED_SNAPSHOTS, snapshots, rebalance=False)
        if metrics["unregistered"]:
            upsert_sources(warehouse, snapshots, max_ids)
            update_summaries(warehouse)

    entries, _ = run_in_parallel(warehouse.spark, parse_entries, record_snapshots)
    fetched_at = datetime.fromisoformat(metrics["fetched_at"])
    last_poll_id = metrics["last"]
    last_fetched_at = max(fetched_at, get_last_fetch_time(warehouse) or fetched_at)
    warehouse.set_bookmark("last_fetched_at", last_fetched_at.isoformat())
    warehouse.set_bookmark(
        "last_poll_id",
        max(last_poll_id, warehouse.bookmark("last_poll_id", last_poll_id)),
    )
    return IngestBatch(entries, metrics["first"], last_poll_id, max_ids)


def begin_payload_load(
    warehouse: Warehouse, payloads: DataFrame, rules: LoadRules
) -> IngestBatch | None:
    """Begin loading raw responses in the caller's transaction. Return None if none are new."""

    def read_payloads(
        new_rows: DataFrame, snapshots: DataFrame, metrics: dict
    ) -> DataFrame:
        responses = feeds.drop_duplicate_responses(new_rows, snapshots, metrics)
        return feeds.read_responses(responses, rules.repair, rules.lenient)

    return _begin_load(warehouse, payloads, read_payloads)


def find_existing_items(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Return the distinct (URL, date) keys of entries already stored, reading only their days."""
    keys = entries.filter("item_url IS NOT NULL").select(*ITEM_KEY).distinct()
    incoming, metrics = materialize_with_metrics(keys, days=build_day_list_expr())
    existing = (
        read_items_for_days(warehouse, metrics["days"].split())
        .groupBy(*ITEM_KEY)
        .count()
    )
    # Both sides are unique on the join key, so the join has no skew.
    return materialize_table(existing.join(incoming, ITEM_KEY).drop("count"))


def resolve_dimension_ids(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Add the ``source_id``, ``categ_id`` and (always null) ``author_id`` foreign keys."""
    with_source_id = lookup(entries, get_feed_ids(warehouse), "source_url")
    return _with_categ_id(warehouse, with_source_id).selectExpr(
        "*", "bigint(NULL) AS author_id"
    )


def _with_categ_id(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    return lookup_surrogate_key(
        entries, warehouse.read(CATEGORIES), "categ_name", "categ_id"
    )


def _apply_load_rules(entries: DataFrame, rules: LoadRules) -> DataFrame:
    if rules.carry_forward:
        entries = feeds.category_carry_forward(entries).select(*feeds.ENTRY_COLUMNS)
    if rules.sanitize:
        entries = entries.withColumn(
            "item_description", sanitize_html(col("item_description"))
        )
    return entries


def append_accepted_entries(
    warehouse: Warehouse,
    entries: DataFrame,
    max_ids: MaxIds,
    rules: LoadRules,
    skip_copies: bool = False,
) -> None:
    """Assign surrogate keys in load order, register new categories and append the entries to news.

    With ``skip_copies``, entries are deduplicated against existing items and each other before the
    write, which is far cheaper than deleting duplicates afterwards.
    """
    items, metrics = surrogate_keys_with_metrics(
        resolve_dimension_ids(warehouse, _apply_load_rules(entries, rules)),
        "item_id",
        ENTRY_KEY,
        max_ids.item_id,
        days=build_day_list_expr(),
        unregistered="count_if(categ_name IS NOT NULL AND categ_id IS NULL)",
    )
    if not (days := metrics["days"].split()):
        return
    if metrics["unregistered"]:
        category_upsert(warehouse, items.filter("categ_id IS NULL"), max_ids)
        items = _with_categ_id(warehouse, items.drop("categ_id"))
    if skip_copies:
        # Only the keys of existing items are needed. Their lower ids give them precedence.
        existing = (
            read_items_for_days(warehouse, days).select("item_id", *ITEM_KEY).dropna()
        )
        deduplicated = news_dedup(items.unionByName(existing, allowMissingColumns=True))
        items = deduplicated.filter(col("item_id") > max_ids.item_id)
    warehouse.append(NEWS, items)


def load_entries(
    warehouse: Warehouse,
    entries: DataFrame,
    max_ids: MaxIds,
    rules: LoadRules,
    skip_copies: bool,
) -> None:
    """Append the entries that pass their feed's watermark as it advances from poll to poll."""
    history = cutoff.compute_mark_history(entries, get_watermarks(warehouse))
    accepted = cutoff.accepted(cutoff.moving_cutoff(entries, history))
    append_accepted_entries(warehouse, accepted, max_ids, rules, skip_copies)


def ingest_batch(
    warehouse: Warehouse,
    payloads: DataFrame,
    rules: LoadRules = DEFAULT_RULES,
    skip_copies: bool = False,
) -> None:
    """Append the new entries from any number of polls, as if the polls were loaded sequentially.

    An entry dated exactly at its source's watermark is accepted again by every poll. These
    duplicates are also appended unless ``skip_copies`` is set.
    """
    with warehouse.transaction():
        if batch := begin_payload_load(warehouse, payloads, rules):
            load_entries(warehouse, batch.entries, batch.used, rules, skip_copies)


def ingest_entries(
    warehouse: Warehouse, feed_entries: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> None:
    """Load entries already parsed by another collector, with the semantics of ``ingest_batch``."""
    with warehouse.transaction():
        if batch := _begin_load(
            warehouse, feed_entries, lambda df, *_: feeds.read_entries(df)
        ):
            load_entries(warehouse, batch.entries, batch.used, rules, skip_copies=False)


def initial_load(
    warehouse: Warehouse, payloads: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> None:
    """Backfill from archived responses with no cutoff, keeping each item's first occurrence."""
    with warehouse.transaction():
        if not (batch := begin_payload_load(warehouse, payloads, rules)):
            return
        items = deduplicate_entries(_apply_load_rules(batch.entries, rules), ENTRY_KEY)
        if any(map(warehouse.partitions, ITEM_TABLES)):
            items = lookup(
                items,
                find_existing_items(warehouse, batch.entries),
                ITEM_KEY,
                "left_anti",
            )
        items_with_ids, _ = run_in_parallel(
            warehouse.spark,
            partial(surrogate_keys, items, "item_id", ENTRY_KEY, batch.used.item_id),
            partial(category_upsert, warehouse, batch.entries, batch.used),
        )
        warehouse.append(NEWS, resolve_dimension_ids(warehouse, items_with_ids))
