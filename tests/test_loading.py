"""Tests that feed loading matches a row-by-row reference loader and is idempotent."""

from datetime import datetime, timedelta
from itertools import chain, groupby, takewhile
from random import Random

import pytest

from newsloom.jobs import backfill, cycle, load, register, unblock
from newsloom.jobs.counts import counts_table, get_watermarks
from newsloom.jobs.publish import read_mart
from newsloom.operators import cutoff, feeds
from newsloom.operators.metrics import METRIC_EXPRESSIONS
from newsloom.plans import loading
from newsloom.plans.common import create_scratch_warehouse
from newsloom.schemas import (
    CATEGORIES,
    CATEGORY_GROUPS,
    CORE_TABLES,
    FEED_ENTRIES,
    GROUP_CHANGES,
    NEWS,
    PAYLOADS,
    REJECTS,
    SOURCE_LISTS,
    SOURCES,
)
from newsloom.sources.export import read_tables, table_scan
from newsloom.streaming.polls import ingest_stream, send_group_changes
from tests import brute_force
from tests.compare import assert_rows
from tests.odd_tables import NOON, make_df, rss, make_rss_item


def minutes(count):
    return NOON + timedelta(minutes=count)


def test_initial_load_matches_brute_force(spark, odd):
    entries = list(chain(*map(brute_force.usable, brute_force.snapshots(odd))))
    loaded_df = loading.initial_load(spark, odd).drop("source_name")
    rows = sorted(loaded_df.collect(), key=lambda row: row.item_id)
    assert len({row.item_id for row in rows}) == len(rows)
    expected = brute_force.values(
        brute_force.deduplicate_keep_first(entries), loaded_df.columns[1:]
    )
    assert [row[1:] for row in rows] == expected


def test_incremental_load_matches_brute_force(spark, odd):
    loader = brute_force.ReferenceLoader(odd)
    last_id = loader.news[-1].item_id
    loader.load()
    for item_id, row in enumerate(loader.appended, last_id + 1):
        row.item_id, row.old_categ_id = item_id, row.categ_id
        row.old_source_id = None if row.source_id == row.source_url else row.source_id
    appended_df = loading.incremental_load(spark, odd)
    assert_rows(appended_df, brute_force.values(loader.appended, appended_df.columns))


def test_pipeline_matches_brute_force(spark, odd):
    loader = brute_force.ReferenceLoader(odd)
    for url in brute_force.read_listed_urls(odd):
        loader.source_id(url)
    loader.load()
    loader.news = brute_force.deduplicate_keep_first(loader.news)
    assert_rows(loading.feeds_to_mart(spark, odd), loader.mart())


def test_watermark_repair_matches_brute_force(spark, odd):
    loader = brute_force.ReferenceLoader(odd)
    loader.load()
    before = brute_force.deduplicate_keep_first(loader.news)
    max_valid_date = max(
        snapshot.fetched_at for snapshot in loader.snapshots
    ) + timedelta(days=1)
    quarantined = [row for row in before if row.item_date > max_valid_date]
    affected_source_ids = {row.source_id for row in quarantined}
    loader.news = [row for row in before if row.item_date <= max_valid_date]
    loader.snapshots = [
        s
        for s in loader.snapshots
        if loader.source_id(s.source_url) in affected_source_ids
    ]
    loader.load(until=max_valid_date)
    after = brute_force.deduplicate_keep_first(loader.news)
    recovered = after[len(before) - len(quarantined) :]
    expected = []
    for source_id, url in loader.sources.items():
        row_sets = (quarantined, recovered, after, before, after)
        dates = [
            [row.item_date for row in rows if row.source_id == source_id]
            for rows in row_sets
        ]
        watermarks = [max(source_dates, default=None) for source_dates in dates[3:]]
        expected.append(
            (
                url,
                None if source_id == url else source_id,
                *map(len, dates[:3]),
                *watermarks,
            )
        )
    assert quarantined
    assert_rows(loading.source_unblock(spark, odd), expected)


def test_watermark_repair_backfills_skipped_items_once_and_loading_resumes(
    spark, warehouse
):
    def make_poll(poll_id, *entries):
        return (
            poll_id,
            "feed",
            NOON,
            rss(*(make_rss_item(minutes(offset), link=url) for offset, url in entries)),
        )

    def read_items(table):
        return sorted(
            map(tuple, warehouse.read(table).select("item_id", "item_url").collect())
        )

    future_entry = (10**6, "ahead")
    polls = [
        make_poll(1, future_entry, (1, "a")),
        make_poll(2, (60, None), future_entry, (2, "b")),
        make_poll(3, (70, "c")),
    ]
    payloads_df = make_df(spark, PAYLOADS, polls)
    cycle.run_poll_cycle(warehouse, payloads_df.filter("poll_id < 3"))
    with pytest.raises(InterruptedError), warehouse.transaction():
        unblock.repair_source_watermarks(warehouse, payloads_df, minutes(100), NOON)
        raise InterruptedError
    assert (read_items(NEWS), read_items(unblock.MISDATED_NEWS)) == (
        [(1, "ahead"), (2, "a")],
        [],
    )
    for _ in range(2):
        unblock.repair_source_watermarks(warehouse, payloads_df, minutes(100), NOON)
        assert read_items(NEWS) == [(2, "a"), (4, None), (5, "b")]
        assert read_items(unblock.MISDATED_NEWS) == [(1, "ahead")]
    cycle.run_poll_cycle(warehouse, payloads_df)
    assert (
        read_items(NEWS)[3:] == [(6, "c")]
        and read_mart(warehouse).first().total_count == 4
    )


def test_recovered_entries_trigger_cutoff_advance_watermarks_and_forward_fill_categories(
    spark, odd
):
    parsed_df = feeds.read_feeds(
        table_scan(spark, odd, PAYLOADS), repair=True, lenient=True
    )
    entries = sorted(
        feeds.filter_valid_entries(parsed_df).collect(), key=lambda entry: entry[:3]
    )
    watermarks, expected = {}, []
    for (_, url), snapshot in groupby(entries, key=lambda entry: entry[:2]):
        watermark, category = watermarks.get(url, datetime.min), None
        for entry in takewhile(lambda entry: entry.item_date >= watermark, snapshot):
            watermarks[url] = max(watermarks.get(url, watermark), entry.item_date)
            category = entry.categ_name or category
            expected.append((len(expected) + 1, url, *entry[3:-1], category))
    assert_rows(loading.lenient_load(spark, odd), expected)


def make_single_item_payload(spark, poll_id):
    body = rss(make_rss_item(minutes(poll_id), link=f"u{poll_id}", categories=["Tech"]))
    return make_df(spark, PAYLOADS, [(poll_id, "feed", minutes(poll_id), body, None)])


def test_poll_cycle_handles_more_than_ten_thousand_sources(spark, warehouse):
    sources_df = spark.range(10_000).selectExpr(
        "id", "concat('feed', id)", "concat('feed', id)"
    )
    warehouse.append(SOURCES, sources_df.toDF(*SOURCES.columns))
    cycle.run_poll_cycle(warehouse, make_single_item_payload(spark, 1))
    mart_df = read_mart(warehouse)
    assert len(mart_df.columns) == 12 + 2 * 10_001
    assert_rows(mart_df.select("src_feed_count", "src_feed9999_count"), [(1, 0)])


@pytest.mark.parametrize("gap", [1, 300])
def test_watermark_history_across_poll_blocks_with_out_of_order_entries(spark, gap):
    rng = Random(3)
    rows, expected = [], []
    for feed, watermark in (("known", minutes(300)), ("new", None)):
        for poll_id in sorted(rng.sample(range(-300, 2500), 900)):
            offsets = rng.choices(
                [None, -400, -9, -3, 0, 2, 5, 40], k=rng.randrange(1, 5)
            )
            dates = [
                None if offset is None else minutes(poll_id + offset)
                for offset in offsets
            ]
            rows += [
                (gap * poll_id, feed, pos, NOON, date) for pos, date in enumerate(dates)
            ]
            accepted_dates = takewhile(
                lambda date: not watermark or date >= watermark, filter(None, dates)
            )
            expected.append(
                (
                    feed,
                    gap * poll_id,
                    watermark,
                    watermark := max(accepted_dates, default=watermark),
                )
            )
    watermarks_df = make_df(
        spark, FEED_ENTRIES, [{"source_url": "known", "item_date": minutes(300)}]
    )
    history_df = cutoff.compute_mark_history(
        make_df(spark, FEED_ENTRIES, rows),
        watermarks_df.selectExpr("source_url", "item_date AS mark"),
    )
    assert_rows(history_df, expected)


def test_cross_feed_duplicate_does_not_advance_watermark(spark, warehouse):
    snapshots = [
        (1, "a", [(50, "a1")]),
        # Feed a lists x first, but below its watermark. Feed b loads x, so its watermark excludes y.
        (2, "a", [(40, "x")]),
        (3, "b", [(40, "x")]),
        (4, "b", [(30, "y")]),
        # Feed c loads y, so its watermark excludes z. Feed d drops y as a duplicate,
        # so it has no watermark and loads z.
        (5, "c", [(30, "y")]),
        (5, "d", [(30, "y")]),
        (6, "c", [(20, "z")]),
        (6, "d", [(20, "z")]),
    ]
    payloads = [
        (
            poll_id,
            feed,
            NOON,
            rss(*(make_rss_item(minutes(offset), link=url) for offset, url in items)),
            None,
        )
        for poll_id, feed, items in snapshots
    ]
    cycle.run_poll_cycle(warehouse, make_df(spark, PAYLOADS, payloads))
    assert_rows(get_watermarks(warehouse), zip("abcd", map(minutes, (50, 40, 30, 20))))
    assert warehouse.read(NEWS).count() == 4


def test_applies_optional_load_rules_and_ignores_categories_of_skipped_entries(
    spark, warehouse
):
    warehouse.append(SOURCES, make_df(spark, SOURCES, [(1, "feed", "feed")]))
    warehouse.append(NEWS, make_df(spark, NEWS, [(5, NOON, None, None, None, 1, 70)]))
    body = rss(
        make_rss_item(minutes(3), "first", description="<b>x</b><script>y</script>"),
        make_rss_item(minutes(2), "A & B", categories=["Tech"]).replace("&amp;", "&"),
        make_rss_item(NOON, "at the mark", categories=[""]),
        make_rss_item(minutes(-1), "stops the feed", categories=["Late"]),
        make_rss_item(minutes(9), "behind the stop", categories=["Hidden"]),
    )
    rules = load.LoadRules(carry_forward=True, repair=True, sanitize=True)
    load.ingest_batch(
        warehouse, make_df(spark, PAYLOADS, [(1, "feed", NOON, body)]), rules
    )
    assert_rows(warehouse.read(CATEGORIES), [(71, None, "Tech")])
    assert_rows(
        warehouse.read(NEWS).select("item_description").dropna(), [("<b>x</b>",)]
    )
    assert_rows(
        warehouse.read(NEWS).select("item_id", "item_title", "categ_id"),
        [(5, None, 70), (6, "first", None), (7, "A & B", 71), (8, "at the mark", 71)],
    )


def test_pipeline_is_idempotent(spark, odd):
    warehouse = create_scratch_warehouse(spark, odd, *CORE_TABLES)
    source_lists_df, payloads_df = read_tables(spark, odd, SOURCE_LISTS, PAYLOADS)
    cycle.run_pipeline(warehouse, source_lists_df, payloads_df)
    tables = (*CORE_TABLES, REJECTS, load.LOADED_SNAPSHOTS)
    partitions_before = list(map(warehouse.partitions, tables))
    mart_before = read_mart(warehouse).collect()
    assert warehouse.read(REJECTS).select("reason").distinct().count() >= 6

    cycle.run_pipeline(warehouse, source_lists_df, payloads_df)
    register.category_upsert(warehouse, warehouse.read(CATEGORIES))
    assert list(map(warehouse.partitions, tables)) == partitions_before
    assert_rows(read_mart(warehouse), mart_before)


def test_merge_late_entries_is_idempotent(spark, odd):
    warehouse = create_scratch_warehouse(spark, odd, *CORE_TABLES)
    row_counts = []
    for _ in range(2):
        backfill.merge_late_entries(warehouse, table_scan(spark, odd, FEED_ENTRIES))
        row_counts.append(
            (warehouse.read(NEWS).count(), warehouse.read(REJECTS).count())
        )
    assert row_counts[0] == row_counts[1]
    assert warehouse.read(NEWS).select("item_id").distinct().count() == row_counts[0][0]
    reasons_df = warehouse.read(REJECTS).select("reason").distinct()
    assert_rows(reasons_df, [("no_date",), ("no_url",), ("unregistered_feed",)])
