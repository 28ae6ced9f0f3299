"""Warehouse tests: atomic transactions, incremental maintenance, and scratch storage."""

import re
import shutil
from datetime import timedelta
from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest

from newsloom.jobs import setup, upkeep
from newsloom.jobs.counts import counts_table, get_news_counts, get_watermarks
from newsloom.jobs.publish import query_warehouse
from newsloom.plans.common import create_scratch_warehouse
from newsloom.schemas import CATEGORIES, CORE_TABLES, NEWS, SOURCES
from newsloom.sources.scratch import job_scratch, materialize
from newsloom.sources.warehouse import Warehouse, collect_distinct_days
from tests.compare import assert_rows
from tests.odd_tables import NOON, make_df


def news(spark, *items):
    """Build a news DataFrame for source 1 from (item_id, days before NOON, URL) tuples."""
    rows = [
        (item_id, NOON - timedelta(age), None, url, None, 1)
        for item_id, age, url in items
    ]
    return make_df(spark, NEWS, rows)


def read_stored_ids(warehouse):
    reopened = Warehouse(warehouse.spark, warehouse.root)
    return sorted(row.item_id for row in reopened.read(NEWS).collect())


def list_partition_files(warehouse, day):
    return sorted(warehouse.read(NEWS, [day]).inputFiles())


def test_empty_tables_are_readable_and_init_is_idempotent(spark, warehouse):
    setup.init_warehouse(warehouse)
    for table in CORE_TABLES:
        assert warehouse.read(table).dtypes == list(table.columns.items())
        assert warehouse.read(table).isEmpty()
    warehouse.append(NEWS, news(spark, (1, 0, "a")))
    version = warehouse.version
    setup.init_warehouse(warehouse)
    assert (warehouse.version, read_stored_ids(warehouse)) == (version, [1])


@pytest.mark.parametrize("column", NEWS.required)
def test_null_in_required_column_fails_entire_write(spark, warehouse, column):
    valid_row = {"item_id": 1, "item_date": NOON, "source_id": 1}
    with pytest.raises(Exception, match=f"news.{column} must not be null"):
        warehouse.append(
            NEWS, make_df(spark, NEWS, [valid_row, {**valid_row, column: None}])
        )
    assert read_stored_ids(warehouse) == []


def test_uncommitted_changes_are_invisible_to_other_readers(spark, warehouse):
    warehouse.append(NEWS, news(spark, (1, 0, "a"), (2, 0, "a")))
    with pytest.raises(InterruptedError), warehouse.transaction():
        upkeep.remove_duplicates(warehouse)
        assert (warehouse.read(NEWS).count(), read_stored_ids(warehouse)) == (1, [1, 2])
        raise InterruptedError
    assert read_stored_ids(warehouse) == [1, 2]
    assert len(warehouse.unused_folders(NEWS)) == 1
    upkeep.remove_duplicates(warehouse)
    assert read_stored_ids(warehouse) == [1]


def test_concurrent_write_conflict_fails_later_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction():
        warehouse.append(NEWS, news(spark, (1, 0, "a")))
        Warehouse(spark, warehouse.root).append(NEWS, news(spark, (2, 0, "b")))
    assert read_stored_ids(warehouse) == [2]


def test_deduplication_rewrites_only_affected_days_and_updates_counts(spark, warehouse):
    def get_daily_counts():
        rows = get_news_counts(warehouse).collect()
        return sorted((str(row.item_day), row.item_count) for row in rows)

    warehouse.append(
        NEWS, news(spark, (5, 0, "a"), (6, 1, "a"), (7, 1, None), (8, 1, None))
    )
    upkeep.remove_duplicates(warehouse)
    warehouse.append(NEWS, news(spark, (2, 0, "a")))
    assert get_daily_counts() == [("2024-04-08", 3), ("2024-04-09", 2)]
    unaffected_files = list_partition_files(warehouse, "2024-04-08")
    upkeep.remove_duplicates(warehouse)
    assert read_stored_ids(warehouse) == [2, 6, 7, 8]
    assert list_partition_files(warehouse, "2024-04-08") == unaffected_files
    unused = warehouse.unused_folders(NEWS)
    assert len(unused) == 2 and not set(unused) & {
        p.location for p in warehouse.partitions(NEWS)
    }
    assert get_daily_counts() == [("2024-04-08", 3), ("2024-04-09", 1)]
    warehouse.replace(NEWS, news(spark), ["2024-04-08"])
    assert get_daily_counts() == [("2024-04-09", 1)]


def test_small_export_is_partitioned_by_day(spark, odd):
    warehouse = create_scratch_warehouse(spark, odd, NEWS)
    assert warehouse.periods(NEWS) == collect_distinct_days(warehouse.read(NEWS))


def test_empty_append_creates_no_partitions(spark, warehouse):
    for table in (NEWS, SOURCES):
        warehouse.append(table, make_df(spark, table, []))
        assert warehouse.partitions(table) == []


def test_catalog_tables_reflect_commits_from_any_writer(spark, warehouse, tmp_path):
    def count_news():
        return spark.newSession().sql("SELECT count(*) FROM news").first()[0]

    warehouse.append(NEWS, news(spark, (1, 0, "a"), (2, 0, "a"), (3, 1, "b")))
    version = warehouse.version
    result_df = query_warehouse(warehouse, "SELECT * FROM news")
    assert result_df.dtypes == [*NEWS.columns.items(), ("item_day", "date")]
    assert (count_news(), warehouse.version) == (3, version)
    upkeep.remove_duplicates(Warehouse(spark, warehouse.root))
    assert count_news() == 2
    Warehouse(spark, str(tmp_path / "another")).append(NEWS, news(spark, (9, 0, "c")))
    warehouse.append(SOURCES, make_df(spark, SOURCES, [(1, "url", "name")]))
    assert count_news() == 2 and spark.table("sources").count() == 1


def test_sql_day_filter_prunes_to_current_partitions(spark, warehouse):
    warehouse.append(
        NEWS, news(spark, (1, 0, "a"), (2, 0, "a"), (3, 1, "b"), (4, 40, "c"))
    )
    query_warehouse(warehouse, "SELECT 1")
    upkeep.remove_duplicates(warehouse)
    warehouse.append(NEWS, news(spark, (5, 0, "late"), (6, -1, "new day")))
    df = spark.sql("SELECT item_id FROM news WHERE item_day = '2024-04-09'")
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert re.search(
        r"item_day#\d+ = 2024-04-09", scan.metadata().apply("PartitionFilters")
    )
    assert [Path(file).parent.name for file in df.inputFiles()] == [
        "item_day=2024-04-09"
    ] * 2
    assert_rows(df, [(1,), (5,)])


def test_uncommitted_batches_are_excluded_even_after_partition_recovery(
    spark, warehouse, tmp_path
):
    warehouse.append(NEWS, news(spark, (1, 0, "a"), (2, 1, "b")))
    for item_id in (3, 4):
        with pytest.raises(InterruptedError), warehouse.transaction():
            warehouse.append(NEWS, news(spark, (item_id, 0, "lost")))
            raise InterruptedError
    warehouse.replace(NEWS, news(spark, (5, 1, "c")), ["2024-04-08"])
    assert read_stored_ids(warehouse) == [1, 5]
    copy_root = shutil.copytree(
        warehouse.root.removeprefix("file:"), tmp_path / "it's elsewhere"
    )
    warehouse_copy = Warehouse(spark, str(copy_root))
    assert_rows(
        query_warehouse(warehouse_copy, "SELECT item_id FROM news"), [(1,), (5,)]
    )
    assert len(warehouse_copy.unused_folders(NEWS)) == 3


def test_expiring_unused_folders_does_not_affect_reads(spark, warehouse):
    warehouse.append(NEWS, news(spark, (1, 0, "a"), (2, 0, "a"), (3, 1, "b")))
    upkeep.remove_duplicates(warehouse)
    for folder in warehouse.unused_folders(NEWS):
        for file in Path(folder.removeprefix("file:")).glob("*.parquet"):
            file.write_text("damage made up for the test")
    assert read_stored_ids(warehouse) == [1, 3]


def test_watermarks_advance_incrementally_and_rewind_on_delete(
    spark, warehouse, monkeypatch
):
    def read_except_counts(table, *args, **kwargs):
        assert table != counts_table(NEWS)
        return Warehouse.read(warehouse, table, *args, **kwargs)

    warehouse.append(
        SOURCES, make_df(spark, SOURCES, [(1, "feed", "feed"), (2, "quiet", "quiet")])
    )
    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "read", read_except_counts)
        for item_id, age, watermark_age in ((1, 3, 3), (2, 0, 0), (3, 1, 0)):
            warehouse.append(NEWS, news(spark, (item_id, age, None)))
            assert_rows(
                get_watermarks(warehouse), [("feed", NOON - timedelta(watermark_age))]
            )
    warehouse.replace(NEWS, news(spark), ["2024-04-09"])
    assert_rows(get_watermarks(warehouse), [("feed", NOON - timedelta(1))])
    warehouse.append(
        SOURCES, make_df(spark, SOURCES, [(7, "feed", "registered again")])
    )
    assert_rows(get_watermarks(warehouse), [])


def test_consolidation_records_merges_and_is_idempotent(spark, odd):
    warehouse = create_scratch_warehouse(spark, odd, *CORE_TABLES)
    upkeep.consolidate_dimensions(warehouse)
    assert_rows(
        warehouse.read(upkeep.ID_MERGES), [("sources", 1, 4), ("categories", 5, 6)]
    )
    assert_rows(
        warehouse.read(CATEGORIES).filter("categ_name = 'Tech'"), [(6, 99, "Tech")]
    )
    assert warehouse.read(SOURCES).filter("source_id = 1").isEmpty()
    version = warehouse.version
    upkeep.consolidate_dimensions(warehouse)
    setup.import_export(warehouse, odd)
    assert warehouse.version == version


def test_scratch_uses_checkpoint_dir_and_job_cleans_up_only_its_own_files(spark):
    def materialize_to_path(df):
        return Path(unquote(urlsplit(materialize(df).inputFiles()[0]).path))

    session_path = materialize_to_path(spark.range(1))
    with job_scratch(spark):
        job_path = materialize_to_path(spark.range(1))
    assert session_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert session_path.exists() and not job_path.exists()
