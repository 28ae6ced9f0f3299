"""Streaming jobs over feed polls: ingestion, new entry filtering, and edit and outage tracking."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.expressions import aliased_exprs, timestamp_literal
from newsloom.functions.text import is_blank
from newsloom.jobs.compaction import compact_crowded
from newsloom.jobs.cycle import load_polls, republish
from newsloom.jobs.load import DEFAULT_RULES, LoadRules
from newsloom.jobs.upkeep import merge_edits, merge_group_changes
from newsloom.operators import cutoff
from newsloom.operators.feeds import deduplicate_feed_entries
from newsloom.operators.joins import lookup
from newsloom.operators.ordering import with_poll_block
from newsloom.schemas import (
    BY_ITEM_DAY,
    ITEM_COLUMNS,
    SNAPSHOT_KEY,
    Partitioning,
    Table,
    partition_by_month,
)
from newsloom.session import run_in_parallel
from newsloom.sources.inbox import deliver
from newsloom.sources.scratch import get_known_size, materialize, materialize_table
from newsloom.sources.warehouse import Warehouse, collect_distinct_days
from newsloom.streaming.runner import start

MIN_OUTAGE_FAILURES = 2
ARTICLE_BUCKETS = 32
# Placeholder end date that keeps all open outages in one partition.
SENTINEL_DATE = "9999-12-01"

_SNAPSHOT_COLUMNS = {"poll_id": "bigint", "source_url": "string"}

FEED_MARKS = Table(
    "feed_marks",
    {"source_url": "string", "mark": "timestamp_ntz", "last_poll_id": "bigint"},
)
ACCEPTED_ENTRIES = Table(
    "accepted_entries",
    {**_SNAPSHOT_COLUMNS, "pos": "int", **ITEM_COLUMNS, "categ_name": "string"},
    partitioning=BY_ITEM_DAY,
)
CUTOFF_LOG = Table(
    "cutoff_log",
    {
        **_SNAPSHOT_COLUMNS,
        "mark_before": "timestamp_ntz",
        "mark_after": "timestamp_ntz",
        "accepted": "bigint",
        "dropped": "bigint",
        "undated": "bigint",
    },
)
ARTICLES = Table(
    "articles",
    {
        "source_url": "string",
        **ITEM_COLUMNS,
        "last_poll_id": "bigint",
        "last_pos": "int",
        "first_title": "string",
        "first_poll_id": "bigint",
        "first_pos": "int",
    },
    partitioning=BY_ITEM_DAY,
)
# Index from the hash of an article's key to the day partitions it has been stored in.
ARTICLE_DAYS = Table(
    "article_days",
    {"digest": "bigint", "item_day": "date"},
    partitioning=Partitioning(f"pmod(digest, {ARTICLE_BUCKETS})", "bucket"),
)
_FAILURE_RUN_COLUMNS = {
    "source_url": "string",
    "first_poll_id": "bigint",
    "last_poll_id": "bigint",
    "failures": "bigint",
    "started_at": "timestamp_ntz",
    "first_error": "string",
}
FEED_OUTAGES = Table(
    "feed_outages",
    {**_FAILURE_RUN_COLUMNS, "recovered_at": "timestamp_ntz"},
    partitioning=partition_by_month(f"nvl(date(recovered_at), DATE '{SENTINEL_DATE}')"),
)
# Each feed's last processed poll and current run of consecutive failures, which may have length 0.
FEED_STATES = Table("feed_states", _FAILURE_RUN_COLUMNS)


def send_group_changes(
    groups: DataFrame, inbox: str, changed_at: datetime | None = None
) -> None:
    """Send new and renamed groups to a running ``ingest_stream``. ``changed_at`` defaults to now.

    This writes only to the inbox, so it is safe to call at any time, even during a load.
    """
    id_expr = "bigint(categ_group_id) AS categ_group_id"
    name_expr = "string(categ_group_name) AS categ_group_name"
    changed_at_expr = (
        f"{timestamp_literal(changed_at or datetime.now(timezone.utc))} AS changed_at"
    )
    deliver(groups.selectExpr(id_expr, name_expr, changed_at_expr), inbox)


def ingest_stream(
    warehouse: Warehouse,
    payloads: DataFrame,
    every: timedelta | None = None,
    rules: LoadRules = DEFAULT_RULES,
    edits: DataFrame | None = None,
    editable: DataFrame | None = None,
    groups: DataFrame | None = None,
    publish: Callable[[Warehouse], object] = republish,
) -> StreamingQuery:
    """Stream responses into the warehouse and mart. Polls must arrive complete and in order.

    Optional streams of category ``edits`` and changes to ``groups`` are merged by the same job, so
    neither needs a second writer. Every micro-batch is published, even if it contains no polls.

    If ``publish`` fails, loaded items are kept, the last good mart stays readable, and the query
    terminates with the error. On restart, it publishes first and does not reload any poll.
    """
    load = partial(load_polls, warehouse, rules=rules)
    publish_mart = partial(publish, warehouse)
    inputs = {"polls": payloads, "edits": edits, "groups": groups}
    streams = {kind: df for kind, df in inputs.items() if df is not None}
    if not (change_kinds := list(streams)[1:]):
        return start(warehouse, "ingest", payloads, load, every, publish_mart)
    merge_handlers = {
        "edits": partial(merge_edits, editable=editable),
        "groups": merge_group_changes,
    }

    def process_batch(batch_df: DataFrame) -> None:
        def filter_by_kind(kind: str) -> DataFrame:
            return batch_df.filter(col("kind") == kind).select(*streams[kind].columns)

        load(filter_by_kind("polls"))
        for kind in change_kinds:
            if get_known_size(changes := materialize_table(filter_by_kind(kind))):
                merge_handlers[kind](warehouse, changes)

    tagged_streams = (df.withColumn("kind", lit(kind)) for kind, df in streams.items())
    combined_stream = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged_streams
    )
    # Each combination of inputs tracks its own progress. Replayed records are not applied twice.
    return start(
        warehouse,
        f"ingest_with_{'_and_'.join(change_kinds)}",
        combined_stream,
        process_batch,
        every,
        publish_mart,
    )


def admit_entries(
    warehouse: Warehouse,
    feed_entries: DataFrame,
    every: timedelta | None = None,
    first_marks: DataFrame | None = None,
) -> StreamingQuery:
    """Append each feed's new entries to ``accepted_entries`` and log cutoff metrics per snapshot.

    Spark's watermark is global, so a fast feed would cause a slow feed's entries to be dropped.
    Instead, each feed has its own watermark, stored in ``feed_marks`` and seeded from ``first_marks``.
    """

    def process_batch(batch_df: DataFrame) -> None:
        if first_marks is not None and not warehouse.partitions(FEED_MARKS):
            warehouse.replace(
                FEED_MARKS, first_marks.selectExpr("*", "NULL AS last_poll_id")
            )
        watermarks = warehouse.read(FEED_MARKS)
        unprocessed = lookup(batch_df, watermarks, "source_url").filter(
            "nvl(poll_id > last_poll_id, true)"
        )
        entries = materialize(
            deduplicate_feed_entries(unprocessed).select(*ACCEPTED_ENTRIES.columns)
        )
        history = materialize(cutoff.compute_mark_history(entries, watermarks))
        decisions = cutoff.moving_cutoff(entries, history)
        decision_counts = decisions.groupBy(*SNAPSHOT_KEY).agg(
            *aliased_exprs(
                accepted="count_if(decision = 'accepted')",
                dropped="count_if(decision IN ('stop', 'behind_stop'))",
                undated="count_if(decision = 'undated')",
            )
        )
        updated_watermarks = (
            history.selectExpr(
                "source_url", "mark_after AS mark", "poll_id AS last_poll_id"
            )
            .unionByName(watermarks)
            .groupBy("source_url")
            .agg(*aliased_exprs(latest="max(struct(last_poll_id, mark))"))
            .select("source_url", "latest.*")
        )
        run_in_parallel(
            warehouse.spark,
            partial(warehouse.append, ACCEPTED_ENTRIES, cutoff.accepted(decisions)),
            partial(
                warehouse.append,
                CUTOFF_LOG,
                history.join(decision_counts, SNAPSHOT_KEY),
            ),
            partial(warehouse.replace, FEED_MARKS, updated_watermarks),
        )
        compact_crowded(warehouse, ACCEPTED_ENTRIES, CUTOFF_LOG)

    return start(warehouse, ACCEPTED_ENTRIES.name, feed_entries, process_batch, every)


def _get_first_and_latest_versions(versions: DataFrame) -> DataFrame:
    version_struct = (
        "struct(item_date, item_title, item_description, last_poll_id, last_pos)"
    )
    return (
        versions.groupBy("source_url", "item_url")
        .agg(
            *aliased_exprs(
                latest=f"max_by({version_struct}, struct(last_poll_id, ~last_pos))",
                first="min(struct(first_poll_id, first_pos, first_title))",
            )
        )
        .select("source_url", "item_url", "latest.*", "first.*")
    )


def track_articles(
    warehouse: Warehouse, feed_entries: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Upsert each article's latest version and first title into ``articles``; polls may be late.

    An edit can move an article to another day partition. Its previous partitions are looked up in
    the ``article_days`` buckets for the micro-batch's keys, and no other day is read or rewritten.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        changes = materialize(_get_first_and_latest_versions(batch_df))
        index_entries = changes.selectExpr(
            "xxhash64(source_url, item_url)", "date(item_date)"
        )
        index_entries = index_entries.toDF(*ARTICLE_DAYS.columns)
        buckets = index_entries.selectExpr(
            f"string({ARTICLE_DAYS.partitioning.expression})"
        ).distinct()
        day_index = warehouse.read(
            ARTICLE_DAYS, [bucket for (bucket,) in buckets.collect()]
        )
        existing_entries = materialize(
            day_index.join(index_entries, "digest", "left_semi")
        )
        if days := collect_distinct_days(existing_entries, "item_day"):
            changes = _get_first_and_latest_versions(
                warehouse.read(ARTICLES, days).unionByName(changes)
            )
        run_in_parallel(
            warehouse.spark,
            partial(warehouse.replace, ARTICLES, changes, days),
            partial(
                warehouse.append, ARTICLE_DAYS, index_entries.subtract(existing_entries)
            ),
        )
        compact_crowded(warehouse, ARTICLES, ARTICLE_DAYS)

    versions = feed_entries.filter(
        "item_date IS NOT NULL AND item_url <> ''"
    ).selectExpr(
        "source_url",
        *ITEM_COLUMNS,
        "poll_id AS last_poll_id",
        "pos AS last_pos",
        "item_title AS first_title",
        "poll_id AS first_poll_id",
        "pos AS first_pos",
    )
    return start(warehouse, ARTICLES.name, versions, upsert_batch, every)


def _merge_failure_runs(partial_runs: DataFrame) -> DataFrame:
    """Merge consecutive failure runs and add the time of the successful poll that ends each one.

    A success is a run with zero failures. The next success is searched for within the same block
    of polls, falling back to the earliest success in the feed's later blocks.
    """
    success_expr = (
        "if(failures = 0, struct(last_poll_id AS poll_id, started_at AS time), NULL)"
    )
    runs_with_block = partial_runs.selectExpr(
        "*", "last_poll_id AS poll_id", f"{success_expr} AS success"
    )
    runs_with_block = with_poll_block(runs_with_block)
    later_blocks = (
        "ORDER BY block DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    later_successes = (
        runs_with_block.groupBy("source_url", "block")
        .agg(*aliased_exprs(first="min(success)"))
        .selectExpr(
            "*", f"min(first) OVER (PARTITION BY source_url {later_blocks}) AS beyond"
        )
    )
    next_success_in_block = (
        "min(success) OVER (PARTITION BY source_url, block ORDER BY poll_id DESC)"
    )
    return (
        runs_with_block.join(later_successes, ["source_url", "block"])
        .selectExpr("*", f"coalesce({next_success_in_block}, beyond) AS recovery")
        .filter("failures > 0")
        .groupBy("source_url", "recovery")
        .agg(
            *aliased_exprs(
                start="min(struct(first_poll_id, started_at, first_error))",
                last_poll_id="max(last_poll_id)",
                failures="sum(failures)",
            )
        )
        .selectExpr(
            "source_url",
            "start.*",
            "last_poll_id",
            "failures",
            "recovery.time AS recovered_at",
        )
    )


def watch_outages(
    warehouse: Warehouse, payloads: DataFrame, every: timedelta | None = None
) -> StreamingQuery:
    """Track runs of failed polls in ``feed_outages``. An outage is open until the feed recovers.

    Closed outages are appended; only the partition of open outages is overwritten.
    """

    def process_batch(batch_df: DataFrame) -> None:
        states = warehouse.read(FEED_STATES)
        last_polls = states.selectExpr("source_url", "last_poll_id AS seen")
        unprocessed = lookup(batch_df, last_polls, "source_url").filter(
            "nvl(last_poll_id > seen, true)"
        )
        partial_runs = materialize(
            unprocessed.drop("seen").distinct().unionByName(states)
        )
        failure_runs = materialize(_merge_failure_runs(partial_runs))
        outages = failure_runs.filter(f"failures >= {MIN_OUTAGE_FAILURES}")
        state_struct = (
            "struct(last_poll_id, failures, first_poll_id, started_at, first_error)"
        )
        latest_states = (
            partial_runs.unionByName(failure_runs.drop("recovered_at"))
            .groupBy("source_url")
            .agg(*aliased_exprs(state=f"max({state_struct})"))
            .select("source_url", "state.*")
        )
        run_in_parallel(
            warehouse.spark,
            partial(warehouse.replace, FEED_OUTAGES, outages, [SENTINEL_DATE]),
            partial(warehouse.replace, FEED_STATES, latest_states),
        )
        compact_crowded(warehouse, FEED_OUTAGES)

    is_failure = col("error").isNotNull() | is_blank("body")
    snapshots = payloads.withColumn("failures", is_failure.cast("bigint")).selectExpr(
        "source_url",
        "poll_id AS first_poll_id",
        "poll_id AS last_poll_id",
        "failures",
        "fetched_at AS started_at",
        "error AS first_error",
    )
    return start(warehouse, FEED_OUTAGES.name, snapshots, process_batch, every)
