"""End-to-end pipeline, from configured feeds and their responses to the published mart."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame

from newsloom.jobs import load
from newsloom.jobs.compaction import compact_crowded
from newsloom.jobs.counts import same_items, get_watermarks
from newsloom.jobs.load import DEFAULT_RULES, LoadRules
from newsloom.jobs.publish import publish_mart
from newsloom.jobs.register import register_sources
from newsloom.jobs.setup import init_warehouse
from newsloom.jobs.upkeep import mart_maintenance, mark_deduplicated, remove_duplicates
from newsloom.operators import cutoff
from newsloom.operators.dimensions import parse_source_urls
from newsloom.operators.joins import lookup
from newsloom.schemas import CORE_TABLES, ITEM_KEY, REJECTS
from newsloom.session import run_in_parallel
from newsloom.sources.fetch import TIME_LIMIT_SECONDS, WEB_SCHEMES, feed_fetch
from newsloom.sources.inbox import deliver, last_delivery
from newsloom.sources.scratch import materialize
from newsloom.sources.warehouse import Warehouse


def poll_feeds(
    source_lists: DataFrame,
    inbox: str,
    time_limit: float = TIME_LIMIT_SECONDS,
    schemes: Collection[str] = WEB_SCHEMES,
) -> int:
    """Fetch all listed feeds, write the responses to the inbox as a new poll and return its id."""
    poll_id = last_delivery(source_lists.sparkSession, inbox) + 1
    feeds = parse_source_urls(source_lists).selectExpr(
        f"{poll_id}L AS poll_id", "source_url"
    )
    deliver(feed_fetch(feeds, time_limit, schemes), inbox, poll_id)
    return poll_id


def _get_refresh_time(warehouse: Warehouse) -> datetime:
    return load.get_last_fetch_time(warehouse) or datetime.now(timezone.utc)


def run_pipeline(
    warehouse: Warehouse,
    source_lists: DataFrame,
    payloads: DataFrame,
    as_of: datetime | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> None:
    """Register the listed feeds, load all polls, deduplicate once and publish the mart.

    The refresh time defaults to the latest fetch time. Reruns skip polls that are already loaded.
    """
    with warehouse.transaction():
        init_warehouse(warehouse)
        register_sources(warehouse, source_lists)
        load.ingest_batch(warehouse, payloads, rules, skip_copies=True)
    mart_maintenance(warehouse, as_of or _get_refresh_time(warehouse))


def _get_accepted_entries_per_poll(
    warehouse: Warehouse, batch: load.IngestBatch
) -> DataFrame:
    """Deduplicate stored news and return the entries accepted under per-poll deduplication."""
    # The first poll uses watermarks that may come from duplicates. Deduplication can only lower a
    # watermark, so entries accepted here also pass the cutoff applied to all polls below.
    first_poll = batch.entries.filter(f"poll_id = {batch.first_poll_id}")
    watermarks = get_watermarks(warehouse)
    accepted = cutoff.accepted(cutoff.incremental_cutoff(first_poll, watermarks))
    if batch.first_poll_id == batch.last_poll_id:
        remove_duplicates(warehouse)
        return accepted
    later_polls = batch.entries.filter(f"poll_id > {batch.first_poll_id}")
    existing = load.find_existing_items(warehouse, batch.entries)
    flagged = lookup(
        accepted.unionByName(later_polls),
        existing.selectExpr("*", "true AS stored"),
        ITEM_KEY,
    )

    def deduplicate_and_get_watermarks() -> DataFrame:
        return get_watermarks(warehouse) if remove_duplicates(warehouse) else watermarks

    entries, watermarks = run_in_parallel(
        warehouse.spark,
        partial(materialize, flagged.fillna({"stored": False})),
        deduplicate_and_get_watermarks,
    )
    history = cutoff.compute_deduplicated_mark_history(entries, watermarks)
    return cutoff.accepted(cutoff.moving_cutoff(entries.drop("stored"), history))


def load_polls(
    warehouse: Warehouse, payloads: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> None:
    """Load a batch of complete polls and compact partitions fragmented by repeated appends.

    This is equivalent to loading and deduplicating one poll at a time, regardless of how polls are
    batched. An item dropped as a duplicate of another source's item does not advance a watermark.
    """
    with warehouse.transaction():
        init_warehouse(warehouse)
        if batch := load.begin_payload_load(warehouse, payloads, rules):
            accepted = _get_accepted_entries_per_poll(warehouse, batch)
            load.append_accepted_entries(
                warehouse, accepted, batch.used, rules, skip_copies=True
            )
            with same_items(warehouse):
                compact_crowded(warehouse, *CORE_TABLES, REJECTS, load.LOADED_SNAPSHOTS)
            mark_deduplicated(warehouse)


def republish(warehouse: Warehouse) -> None:
    """Publish the mart as of the latest fetch time."""
    publish_mart(warehouse, _get_refresh_time(warehouse))


def run_poll_cycle(
    warehouse: Warehouse, payloads: DataFrame, rules: LoadRules = DEFAULT_RULES
) -> None:
    """Load a batch and republish. The load commits first and is retained if publishing fails."""
    load_polls(warehouse, payloads, rules)
    republish(warehouse)
