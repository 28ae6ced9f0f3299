"""Recover feeds whose ingestion is blocked by a future-dated item.

Such an item sets its source's watermark, so later polls stop at the first correctly dated entry.
The responses were still fetched, so their entries can be backfilled once the watermark is lowered.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from newsloom.functions.expressions import timestamp_literal
from newsloom.jobs import load
from newsloom.jobs.counts import get_feed_ids, update_summaries
from newsloom.jobs.publish import publish_mart
from newsloom.jobs.upkeep import remove_duplicates
from newsloom.operators import feeds
from newsloom.operators.joins import lookup
from newsloom.schemas import ITEM_TABLES, NEWS, SNAPSHOT_KEY, Table
from newsloom.session import run_in_parallel
from newsloom.sources.scratch import get_known_size, materialize, materialize_table
from newsloom.sources.warehouse import Warehouse, collect_distinct_days

MISDATED_NEWS = Table("misdated_news", NEWS.columns, NEWS.required, NEWS.partitioning)


def _quarantine_future_items(warehouse: Warehouse, max_date: datetime) -> DataFrame:
    """Quarantine items dated after ``max_date`` and return their feed URLs.

    Partitions for earlier days are not read.
    """
    is_misdated = f"item_date > {timestamp_literal(max_date)}"
    start_batch = warehouse.last_write
    for table in ITEM_TABLES:
        future_items = warehouse.scan(table).filter(
            f"item_day >= date({timestamp_literal(max_date)}) AND {is_misdated}"
        )
        if days := collect_distinct_days(future_items):
            valid_items = warehouse.read(table, days).filter(f"NOT {is_misdated}")
            run_in_parallel(
                warehouse.spark,
                partial(warehouse.append, MISDATED_NEWS, future_items),
                partial(warehouse.replace, table, valid_items, days),
            )
    source_ids = (
        warehouse.read(MISDATED_NEWS, written_after=start_batch)
        .select("source_id")
        .distinct()
    )
    return materialize_table(
        get_feed_ids(warehouse).join(source_ids, "source_id").select("source_url")
    )


def repair_source_watermarks(
    warehouse: Warehouse,
    payloads: DataFrame,
    max_date: datetime,
    as_of: datetime,
    rules: load.LoadRules = load.DEFAULT_RULES,
) -> None:
    """Move items after ``max_date`` to ``misdated_news``, backfill skipped entries and republish.

    Loaded snapshots of the affected sources are replayed against the lowered watermarks, excluding
    entries dated after ``max_date``. Responses that were never loaded are left for the next load.
    Duplicates are deleted, and the ids of quarantined items are never reused.

    The job is atomic and idempotent: an interruption changes nothing, and a rerun moves no rows.
    """
    with warehouse.transaction():
        update_summaries(warehouse)
        if get_known_size(
            affected_urls := _quarantine_future_items(warehouse, max_date)
        ):
            snapshots = lookup(
                warehouse.read(load.LOADED_SNAPSHOTS),
                affected_urls,
                "source_url",
                "left_semi",
            )
            responses = lookup(
                payloads, materialize_table(snapshots), SNAPSHOT_KEY, "left_semi"
            )
            parsed = feeds.filter_valid_entries(
                feeds.read_feeds(responses, rules.repair, rules.lenient)
            )
            entries = materialize(
                parsed.filter(f"item_date <= {timestamp_literal(max_date)}")
            )
            max_ids = update_summaries(warehouse)
            load.load_entries(warehouse, entries, max_ids, rules, skip_copies=True)
        remove_duplicates(warehouse)
        publish_mart(warehouse, as_of)
