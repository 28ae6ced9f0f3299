"""Polling reports: feed failures, feeds that turn over between polls, and missed articles."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from newsloom.functions.expressions import aliased_exprs
from newsloom.operators import cutoff
from newsloom.operators.dimensions import parse_source_urls
from newsloom.operators.feeds import deduplicate_feed_entries, read_feeds
from newsloom.operators.joins import lookup
from newsloom.operators.ordering import (
    assign_poll_blocks,
    with_neighbours,
    with_poll_block,
)
from newsloom.schemas import ENTRY_KEY, ITEM_KEY, SNAPSHOT_KEY
from newsloom.sources.scratch import materialize

# Snapshots more than two polling intervals apart can legitimately have no overlap.
OVERRUN_MAX_INTERVAL = timedelta(minutes=10)


def compute_feed_health(payloads: DataFrame, source_lists: DataFrame) -> DataFrame:
    """Count snapshots that failed, had no valid entries or were unchanged, per polled or listed feed."""
    is_valid = "pos IS NOT NULL AND reason IS NULL"
    snapshots = materialize(
        read_feeds(payloads)
        .groupBy(*SNAPSHOT_KEY, "fetched_at", "digest")
        .agg(
            *aliased_exprs(
                failed="bool_or(reason <=> 'fetch_error')",
                entries=f"count_if({is_valid})",
                newest_item=f"max(if({is_valid}, item_date, NULL))",
            )
        )
    )
    feed_stats = snapshots.groupBy("source_url").agg(
        *aliased_exprs(
            snapshots="count(*)",
            failed="count_if(failed)",
            fruitless="count_if(NOT failed AND entries = 0)",
            entries="sum(entries)",
            last_good_at="max(if(entries > 0, fetched_at, NULL))",
            newest_item="max(newest_item)",
        )
    )
    successful_snapshots = with_poll_block(snapshots.filter("NOT failed"))
    unchanged_counts = (
        with_neighbours(
            successful_snapshots, "source_url", "poll_id", col("block"), ["digest"]
        )
        .groupBy("source_url")
        .agg(*aliased_exprs(unchanged="count_if(digest = previous.digest)"))
    )
    count_columns = ["snapshots", "failed", "fruitless", "unchanged", "entries"]
    return (
        feed_stats.join(unchanged_counts, "source_url", "left")
        .join(
            parse_source_urls(source_lists).selectExpr("*", "true AS listed"),
            "source_url",
            "full",
        )
        .fillna({"listed": False, **dict.fromkeys(count_columns, 0)})
        .select("source_url", "listed", *count_columns, "last_good_at", "newest_item")
    )


def compute_feed_turnover(feed_entries: DataFrame) -> DataFrame:
    """Count the links retained, added and removed between consecutive snapshots of each feed.

    ``overrun`` flags a complete turnover between polls, which indicates missed articles.
    """
    links = materialize(
        feed_entries.groupBy(
            *SNAPSHOT_KEY, *aliased_exprs(link="nullif(item_url, '')")
        ).agg(*aliased_exprs(fetched_at="min(fetched_at)"))
    )
    link_counts = links.groupBy(*SNAPSHOT_KEY).agg(
        *aliased_exprs(time="min(fetched_at)", links="count(link)")
    )
    link_counts = lookup(link_counts, assign_poll_blocks(links), "poll_id")
    snapshots = materialize(
        with_neighbours(
            link_counts, "source_url", "poll_id", col("block"), ["time", "links"]
        )
    )
    previous_links = links.selectExpr(
        "source_url", "poll_id AS previous_poll_id", "link"
    )
    previous_poll_ids = snapshots.selectExpr(
        *SNAPSHOT_KEY, "previous.poll_id AS previous_poll_id"
    )
    retained_counts = (
        links.join(previous_poll_ids, SNAPSHOT_KEY)
        .join(previous_links, previous_links.columns, "left_semi")
        .groupBy(*SNAPSHOT_KEY)
        .count()
    )
    within_interval = f"time <= previous.time + INTERVAL {OVERRUN_MAX_INTERVAL.total_seconds():.0f} SECONDS"
    return snapshots.join(retained_counts, SNAPSHOT_KEY, "left").selectExpr(
        *SNAPSHOT_KEY,
        "previous.poll_id AS previous_poll_id",
        "nvl(count, 0) AS kept_links",
        "links - kept_links AS new_links",
        "nvl(previous.links, 0) - kept_links AS gone_links",
        f"kept_links = 0 AND new_links > 0 AND gone_links > 0 AND {within_interval} AS overrun",
    )


def find_missed_entries(
    feed_entries: DataFrame, news: DataFrame, sources: DataFrame
) -> DataFrame:
    """Find feed articles that are missing from ``news`` and that the cutoff would never accept.

    The reason is ``late`` if the article was older than the high-water mark when first seen, and
    ``hidden`` if it was skipped only because it was listed after an older entry.
    """
    required_columns = [*ENTRY_KEY, *ITEM_KEY, "item_title"]
    entries = materialize(
        deduplicate_feed_entries(feed_entries).select(*required_columns)
    )
    watermark_history = cutoff.compute_mark_history(
        entries, cutoff.feed_marks(news, sources)
    )
    return (
        cutoff.moving_cutoff(entries, watermark_history)
        .filter("item_url IS NOT NULL AND item_date IS NOT NULL")
        .groupBy("source_url", *ITEM_KEY)
        .agg(
            *aliased_exprs(
                first="min(struct(poll_id, pos, item_title, mark))",
                sightings="count(*)",
                let_in="bool_or(decision = 'accepted')",
            )
        )
        .filter("NOT let_in")
        .join(news.groupBy(*ITEM_KEY).count(), ITEM_KEY, "left")
        .filter("count IS NULL")
        .selectExpr(
            "source_url",
            *ITEM_KEY,
            "first.poll_id AS first_poll_id",
            "first.item_title",
            "first.mark",
            "sightings",
            "if(item_date < first.mark, 'late', 'hidden') AS reason",
        )
    )
