"""Tests for the mart's aggregates, schema and publishing, based on a worked example."""

from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest

from newsloom.jobs import load, publish, retention, running_counts, upkeep
from newsloom.jobs.counts import get_watermarks, used_ids
from newsloom.operators import mart
from newsloom.plans import mart as plans
from newsloom.plans import mart_sql, steps
from newsloom.schemas import (
    ARCHIVED_NEWS,
    CATEGORIES,
    CATEGORY_EDITS,
    CATEGORY_GROUPS,
    NEWS,
    PAYLOADS,
    SOURCE_LISTS,
    SOURCES,
)
from tests.compare import assert_rows, connect_duckdb
from tests.odd_tables import make_df, rss, make_rss_item

AS_OF = datetime(2023, 1, 10, 12)
# (day and time in January 2023, source_id, categ_id) for each item.
ITEMS = [
    ("02 08:00:00", 1, 1),
    ("02 23:59:59", 2, 2),
    ("09 12:00:00", 1, 1),
    ("09 12:00:01", 2, 3),
    ("10 00:00:00", 1, 2),
    ("04 10:00:00", 1, 4),
    ("04 11:00:00", 1, 4),
    ("08 09:00:00", 1, 4),
    ("12 09:00:00", 2, 5),
    ("12 10:00:00", 2, 5),
    ("06 09:00:00", 2, 7),
    ("07 09:00:00", 1, 7),
    ("10 09:00:00", 1, None),
    ("03 09:00:00", 2, 42),
]
EXPECTED = [
    ("Sport", 5, 3, 2, 0, 2, 1, 1, 0, 1, date(2023, 1, 9), 4, 1, 0, 0, 0, 0, 0),
    ("Мир", 3, 3, 0, 0, 0, 0, 0, 0, 1, date(2023, 1, 4), 0, 0, 2, 0, 0, 0, 1),
    ("Tech", 2, 0, 2, 0, 2, 0, 2, 0, 2, date(2023, 1, 12), 0, 0, 0, 2, 0, 0, 0),
    ("Culture", 2, 1, 1, 0, 0, 0, 0, 0, 1, date(2023, 1, 7), 0, 0, 0, 0, 1, 1, 0),
    (None, 2, 1, 1, 0, 1, 1, 0, 0, 1, *[None] * 8),
]


def get_mart_columns(*tokens):
    source_columns = [
        mart.SourceColumns(0, f"src_{t}_count", f"src_{t}_count_24") for t in tokens
    ]
    return mart.mart_columns(source_columns)


@pytest.fixture
def filled(spark, warehouse):
    names = ["Football", "Hockey", "Sport", "Мир", "Tech", "Unused", "Culture"]
    news = [
        (
            n,
            datetime.fromisoformat(f"2023-01-{day_time}"),
            None,
            None,
            None,
            source_id,
            categ_id,
        )
        for n, (day_time, source_id, categ_id) in enumerate(ITEMS, 1)
    ]
    for table, rows in (
        (NEWS, news),
        (SOURCES, [(1, "a", "alpha"), (2, "b", "beta"), (3, "c", "gamma")]),
        (CATEGORIES, zip(range(1, 8), [1, 1, None, None, 99, None, 2], names)),
        (CATEGORY_GROUPS, [(1, "Sport"), (2, None)]),
    ):
        warehouse.append(table, make_df(spark, table, rows))
    return warehouse


def test_publish_exposes_expected_rows_in_summary_view(spark, filled):
    as_of_moscow = datetime(2023, 1, 10, 15, tzinfo=timezone(timedelta(hours=3)))
    assert publish.publish_mart(filled, as_of_moscow) == "recreate"
    published = spark.sql("SELECT * FROM categories_summary_view")
    assert published.columns == get_mart_columns("alpha", "beta", "gamma")
    assert_rows(published, EXPECTED)


def test_new_source_or_corrupt_mart_forces_recreate(spark, filled):
    publish.recreate_mart(filled, AS_OF)
    assert upkeep.mart_maintenance(filled, AS_OF) == "refresh"
    filled.append(SOURCES, make_df(spark, SOURCES, [(9, "d", "Alpha")]))
    assert publish.publish_mart(filled, AS_OF) == "recreate"
    assert "src_alpha_9_count_24" in publish.read_mart(filled).columns

    (partition,) = filled.partitions(publish.get_mart_table(filled))
    for file in Path(partition.location.removeprefix("file:")).glob("*.parquet"):
        file.write_text("damage made up for the test")
    assert publish.publish_mart(filled, AS_OF) == "recreate"
    assert publish.read_mart(filled).count() == len(EXPECTED)


def test_failed_refresh_preserves_previous_mart(spark, filled):
    publish.recreate_mart(filled, AS_OF)
    with pytest.raises(InterruptedError), filled.transaction():
        publish.refresh_mart(filled, AS_OF + timedelta(days=9))
        raise InterruptedError
    assert_rows(publish.read_mart(filled), EXPECTED)
    assert_rows(spark.table("categories_summary_view"), EXPECTED)


@pytest.mark.parametrize(
    ("published", "registered", "statuses", "action"),
    [
        (["dummy"], ["alpha"], {"dummy": "stale", "alpha": "missing"}, "recreate"),
        (["a_count", ""], ["", "a_count"], {"a_count": "ok", "": "ok"}, "refresh"),
        (["alpha"], ["alpha", "beta"], {"alpha": "ok", "beta": "missing"}, "recreate"),
        (["alpha", "beta"], ["alpha"], {"alpha": "ok", "beta": "stale"}, "recreate"),
    ],
)
def test_schema_drift_detected_in_both_directions(
    spark, published, registered, statuses, action
):
    columns = get_mart_columns(*published)
    tokens = make_df(spark, publish.SOURCE_TOKENS, enumerate(registered))
    assert (
        dict(mart.detect_mart_drift(columns, tokens).drop("source_id").collect())
        == statuses
    )
    assert mart.choose_mart_action(columns, tokens) == action


def test_colliding_source_tokens_are_suffixed_until_unique(spark):
    names = {1: "a", 2: "a_4", 3: "A_4_4", 4: "a", 5: "a", 6: "a-5", 7: None}
    tokens = mart.source_tokens(
        make_df(spark, SOURCES, [(n, None, s) for n, s in names.items()])
    )
    assert_rows(
        tokens, zip(names, ["a", "a_4", "a_4_4", "a_4_4_4", "a_5", "a_5_6", ""])
    )


@pytest.mark.parametrize("damage", [None, "damage made up for the test"])
def test_missing_or_corrupt_column_list_forces_recreate(spark, tmp_path, damage):
    sources = spark.range(10_001).selectExpr(
        "id AS source_id", "string(id div 2) AS source_name"
    )
    sources.write.parquet(f"{tmp_path}/sources.parquet")
    make_df(spark, NEWS, []).write.parquet(f"{tmp_path}/news.parquet")
    if damage:
        (tmp_path / "mart_columns.parquet").write_text(damage)
    report = plans.mart_drift_check(spark, str(tmp_path))
    assert_rows(
        report.groupBy("status", "action").count(), [("missing", "recreate", 10_001)]
    )


def test_publish_renames_conflicting_table_and_trial_run_preserves_published_mart(
    spark, odd, filled
):
    spark.catalog.dropTempView(mart.MART_NAME)
    spark.sql(f"DROP VIEW IF EXISTS {mart.MART_NAME}")
    spark.range(3).write.saveAsTable(mart.MART_NAME)
    names = plans.category_summary(spark, odd).select("categ_name").distinct().collect()
    assert_rows(spark.table(mart.MART_NAME).select("categ_name"), names)

    publish.publish_mart(filled, AS_OF)
    assert_rows(spark.table(mart.MART_NAME), EXPECTED)
    (backup_table,) = spark.catalog.listTables(pattern=f"{mart.MART_NAME}_replaced_*")
    assert spark.table(backup_table.name).count() == 3

    plans.category_summary(spark, odd)
    assert_rows(spark.newSession().table(mart.MART_NAME), EXPECTED)


def test_archiving_preserves_metrics_and_regrouping_does_not_scan_archive(
    spark, filled
):
    watermarks = get_watermarks(filled).collect()
    retention.archive_news(filled, datetime(2030, 1, 1), AS_OF)
    assert filled.read(NEWS).count() == 2
    assert_rows(publish.read_mart(filled), EXPECTED)
    assert_rows(get_watermarks(filled), watermarks)

    archive_partitions = filled.partitions(ARCHIVED_NEWS)
    for file in Path(filled.root.removeprefix("file:"), ARCHIVED_NEWS.name).rglob(
        "*.parquet"
    ):
        file.write_text("damage made up for the test")
    later = AS_OF + timedelta(days=30)
    retention.archive_news(filled, datetime(2030, 1, 1), later)
    upkeep.regroup_categories(
        filled, make_df(spark, CATEGORY_EDITS, [(1, AS_OF, 4, 1)]), later
    )
    assert filled.partitions(ARCHIVED_NEWS) == archive_partitions
    assert (
        publish.read_mart(filled).filter("categ_name = 'Sport'").first().total_count
        == 8
    )


@pytest.mark.parametrize("archiving", [False, True])
def test_deduplicates_against_active_and_archived_items(spark, warehouse, archiving):
    def ingest_poll(poll_id, feed, *ages_in_days):
        items = (
            make_rss_item(AS_OF - timedelta(age), link=f"u{age}")
            for age in ages_in_days
        )
        load.ingest_batch(
            warehouse, make_df(spark, PAYLOADS, [(poll_id, feed, AS_OF, rss(*items))])
        )
        upkeep.mart_maintenance(warehouse, AS_OF)

    ingest_poll(1, "a", 0, 50)
    if archiving:
        retention.archive_news(warehouse, AS_OF, AS_OF)
    partitions = warehouse.partitions(ARCHIVED_NEWS)
    ingest_poll(2, "b", 50)
    totals = publish.read_mart(warehouse).select(
        "total_count", "src_a_count", "src_b_count"
    )
    assert_rows(totals, [(2, 2, 0)])
    assert (
        warehouse.partitions(ARCHIVED_NEWS) == partitions
        and len(partitions) == archiving
    )


def test_deduplication_keeps_first_record_across_news_and_archive(spark, warehouse):
    for table, ids in ((ARCHIVED_NEWS, [2, 3, 6]), (NEWS, [1, 4, 5])):
        rows = [(n, AS_OF, None, url, None, 1) for n, url in zip(ids, ["a", "b", None])]
        warehouse.append(table, make_df(spark, table, rows))
    assert upkeep.remove_duplicates(warehouse) and not upkeep.remove_duplicates(
        warehouse
    )
    assert_rows(warehouse.read(NEWS).select("item_id"), [(1,), (5,)])
    assert_rows(warehouse.read(ARCHIVED_NEWS).select("item_id"), [(3,), (6,)])


def test_retiring_sources_moves_archived_items_and_keeps_ids_reserved(spark, filled):
    def retire(source_list):
        retention.retire_sources(
            filled, make_df(spark, SOURCE_LISTS, [(1, source_list)]), AS_OF
        )
        return [
            filled.read(t).count()
            for t in (retention.RETIRED_SOURCES, retention.RETIRED_NEWS)
        ]

    retention.archive_news(filled, datetime(2023, 1, 5), AS_OF)
    assert [retire(" "), retire("a"), retire("a")] == [[0, 0], [2, 6], [2, 6]]
    published = publish.read_mart(filled)
    assert published.columns == get_mart_columns("alpha")
    assert sum(row.total_count for row in published.collect()) == 8
    assert used_ids(filled) == (14, 3, 42)


def test_late_arriving_edit_does_not_overwrite_newer_edit(spark, filled):
    for edit in (
        (2, AS_OF, 4, 1),
        (3, AS_OF - timedelta(days=1), 4, 2),
        (1, AS_OF, 4, None),
    ):
        upkeep.merge_edits(filled, make_df(spark, CATEGORY_EDITS, [edit]))
    assert filled.read(CATEGORIES).filter("categ_id = 4").first().categ_group_id == 1


def test_regrouping_twice_rejects_unknown_category_edit_once(spark, filled):
    invalid_edit = (2, AS_OF, 77, 1)
    edits = make_df(
        spark, CATEGORY_EDITS, [(1, AS_OF, 4, 1), invalid_edit, invalid_edit]
    )
    for _ in range(2):
        upkeep.regroup_categories(filled, edits, AS_OF)
    assert_rows(filled.read(upkeep.REJECTED_EDITS), [invalid_edit])
    totals = dict(
        publish.read_mart(filled).select("categ_name", "total_count").collect()
    )
    assert totals == {"Sport": 8, "Tech": 2, "Culture": 2, None: 2}


def test_group_upsert_inserts_and_renames_groups(spark, filled):
    upkeep.group_upsert(
        filled, make_df(spark, CATEGORY_GROUPS, [(2, "Arts"), (99, "Science")])
    )
    assert_rows(
        filled.read(CATEGORY_GROUPS), [(1, "Sport"), (2, "Arts"), (99, "Science")]
    )


def test_merge_batch_is_idempotent(filled):
    news = filled.read(NEWS)
    for batch_filter in ("item_id <= 6", "item_id <= 6", "item_id > 4"):
        running_counts.merge_batch(filled, news.filter(batch_filter))
    lookups = filled.read(CATEGORIES), filled.read(CATEGORY_GROUPS)
    totals = [(*row[:2], row[5], *row[9:]) for row in EXPECTED]
    assert_rows(running_counts.build_mart_from_counts(filled, *lookups, AS_OF), totals)
    for delay in (0.5, 1, 300):
        as_of = AS_OF + timedelta(seconds=delay)
        recomputed = mart.category_summary(news, *lookups, (), as_of)
        assert_rows(
            running_counts.build_mart_from_counts(filled, *lookups, as_of),
            recomputed.collect(),
        )


@pytest.mark.parametrize(
    ("plan", "figure", "suffix"),
    [
        (plans.mart_read, "src_count", "_count"),
        (steps.category_by_source, "src_count", "_count"),
        (steps.category_by_source_24h, "src_count_24", "_count_24"),
    ],
)
def test_wide_results_have_one_column_per_source(spark, odd, plan, figure, suffix):
    wide_df = plan(spark, odd)
    columns = [
        col
        for col in wide_df.columns
        if col.startswith("src_") and col.endswith(suffix)
    ]
    summary = connect_duckdb(odd).sql(mart_sql.CATEGORY_SUMMARY)
    expected = summary.aggregate(
        f"categ_name, list({figure} ORDER BY source_id)"
    ).fetchall()
    assert_rows(
        wide_df.select("categ_name", *columns), [(name, *row) for name, row in expected]
    )
