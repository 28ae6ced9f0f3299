"""Plans that set up a warehouse and load feeds into it."""

from __future__ import annotations

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from newsloom.functions.dates import RECENT_PERIOD
from newsloom.functions.expressions import aliased_exprs
from newsloom.jobs import backfill, cycle, load, register, setup, unblock, upkeep
from newsloom.jobs.counts import (
    SOURCE_WATERMARKS,
    get_max_ids,
    get_news_counts,
    update_summaries,
    used_ids,
)
from newsloom.jobs.publish import read_mart
from newsloom.operators import cutoff, feeds
from newsloom.operators.dedup import news_dedup
from newsloom.operators.dimensions import (
    get_current_ids,
    lookup_surrogate_key,
    parse_source_urls,
)
from newsloom.operators.joins import lookup
from newsloom.operators.mart import MART_NAME
from newsloom.operators.ordering import split_by_range
from newsloom.plans.common import (
    DEFAULT_AS_OF,
    read_mart_by_feed,
    read_repartitioned_payloads,
    create_scratch_warehouse,
    read_unpivoted_mart,
    with_old_id,
)
from newsloom.schemas import (
    CATEGORIES,
    CORE_TABLES,
    ENTRY_KEY,
    FEED_ENTRIES,
    ITEM_COLUMNS,
    ITEM_KEY,
    NEWS,
    SOURCE_LISTS,
    SOURCES,
)
from newsloom.sources.export import read_tables, table_scan
from newsloom.sources.scratch import materialize
from newsloom.sources.warehouse import Warehouse


def _with_natural_keys(warehouse: Warehouse, news: DataFrame) -> DataFrame:
    news_with_sources = lookup(news, warehouse.read(SOURCES), "source_id")
    return lookup(news_with_sources, warehouse.read(CATEGORIES), "categ_id")


def feeds_to_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline once over all responses; return the mart by category and source."""
    warehouse = create_scratch_warehouse(spark, folder, *CORE_TABLES)
    source_lists = table_scan(spark, folder, SOURCE_LISTS)
    cycle.run_pipeline(
        warehouse, source_lists, read_repartitioned_payloads(spark, folder)
    )
    return read_mart_by_feed(warehouse, folder)


def warehouse_init(spark: SparkSession, folder: str) -> DataFrame:
    """Initialise, populate and reinitialise a warehouse; return a summary of its tables."""
    warehouse = create_scratch_warehouse(spark, folder)
    setup.init_warehouse(warehouse)
    setup.import_export(warehouse, folder)
    setup.init_warehouse(warehouse)

    def describe_table(name: str, df: DataFrame, id_column: str) -> DataFrame:
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"'{','.join(df.columns)}' AS column_names",
            "count(*) AS row_count",
            f"bigint(max({id_column})) AS max_id",
        )

    stats = [
        describe_table(t.name, warehouse.read(t), t.required[0]) for t in CORE_TABLES
    ]
    return reduce(
        DataFrame.unionByName,
        stats,
        describe_table(MART_NAME, read_mart(warehouse), "NULL"),
    )


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load archived responses into an empty warehouse; return the stored items."""
    warehouse = create_scratch_warehouse(spark, folder)
    setup.init_warehouse(warehouse)
    load.initial_load(warehouse, read_repartitioned_payloads(spark, folder))
    return _with_natural_keys(warehouse, warehouse.read(NEWS)).select(
        "item_id", "source_url", "source_name", *ITEM_COLUMNS, "categ_name"
    )


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all polls into a copy of the exported warehouse; return the appended items."""
    warehouse = create_scratch_warehouse(spark, folder, NEWS, SOURCES, CATEGORIES)
    last_import_write = warehouse.last_write
    load.ingest_batch(warehouse, read_repartitioned_payloads(spark, folder))
    items = _with_natural_keys(
        warehouse, warehouse.read(NEWS, written_after=last_import_write)
    )
    return with_old_id(with_old_id(items, folder, SOURCES), folder, CATEGORIES).select(
        "item_id",
        "source_url",
        "old_source_id",
        *ITEM_COLUMNS,
        "categ_name",
        "old_categ_id",
    )


def lenient_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all polls into an empty warehouse with repair, fallbacks and category forward fill."""
    warehouse = create_scratch_warehouse(spark, folder)
    setup.init_warehouse(warehouse)
    rules = load.LoadRules(carry_forward=True, repair=True, lenient=True)
    load.ingest_batch(warehouse, read_repartitioned_payloads(spark, folder), rules)
    items = _with_natural_keys(warehouse, warehouse.read(NEWS))
    return items.select("item_id", "source_url", *ITEM_COLUMNS, "categ_name")


def load_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate an interrupted load, then restart and replay all polls; return per-feed metrics."""
    warehouse = create_scratch_warehouse(spark, folder, NEWS, SOURCES)
    entries = table_scan(spark, folder, FEED_ENTRIES)
    last_id = used_ids(warehouse).item_id
    first_batch, second_batch = split_by_range(entries, "poll_id", 2)
    load.ingest_entries(warehouse, first_batch)
    with suppress(InterruptedError), warehouse.transaction():
        load.ingest_entries(warehouse, second_batch)
        raise InterruptedError("items are written, but not recorded as done")

    restarted = Warehouse(spark, warehouse.root)
    load.ingest_entries(restarted, entries)
    load.ingest_entries(restarted, entries)

    agg_exprs = aliased_exprs(
        appended=f"count_if(item_id > {last_id})",
        appended_without_url=f"count_if(item_id > {last_id} AND item_url IS NULL)",
        stored="count(*)",
        mark="max(item_date)",
    )
    return (
        get_current_ids(restarted.read(SOURCES), "source_url", "source_id")
        .join(entries.select("source_url").distinct(), "source_url")
        .join(
            restarted.read(NEWS).groupBy("source_id").agg(*agg_exprs),
            "source_id",
            "left",
        )
        .drop("source_id")
        .fillna(0)
    )


def source_unblock(spark: SparkSession, folder: str) -> DataFrame:
    """Load all polls, then repair watermarks over a day in the future; summarise by source."""
    warehouse = create_scratch_warehouse(spark, folder, *CORE_TABLES)
    payloads = read_repartitioned_payloads(spark, folder)
    load.ingest_batch(warehouse, payloads, skip_copies=True)
    upkeep.remove_duplicates(warehouse)
    last_id = update_summaries(warehouse).item_id
    old_watermarks = warehouse.read(SOURCE_WATERMARKS)
    as_of = load.get_last_fetch_time(warehouse) or DEFAULT_AS_OF
    unblock.repair_source_watermarks(warehouse, payloads, as_of + RECENT_PERIOD, as_of)

    def aggregate_by_source(df: DataFrame, **agg_exprs: str) -> DataFrame:
        return df.groupBy("source_id").agg(*aliased_exprs(**agg_exprs))

    report = with_old_id(warehouse.read(SOURCES), folder, SOURCES)
    for metric_df in (
        aggregate_by_source(warehouse.read(unblock.MISDATED_NEWS), moved="count(*)"),
        aggregate_by_source(
            warehouse.read(NEWS).filter(f"item_id > {last_id}"), recovered="count(*)"
        ),
        aggregate_by_source(
            read_unpivoted_mart(warehouse), mart_count="sum(src_count)"
        ),
        old_watermarks.selectExpr("source_id", "mark AS mark_before"),
        aggregate_by_source(
            get_news_counts(warehouse), mark_after="max(last_item_date)"
        ),
    ):
        report = report.join(metric_df, "source_id", "left")
    return report.drop("source_id", "source_name").fillna(
        0, ["moved", "recovered", "mart_count"]
    )


def source_register(spark: SparkSession, folder: str) -> DataFrame:
    """Register feeds from the manual source lists; return all sources with a ``listed`` flag."""
    warehouse = create_scratch_warehouse(spark, folder, SOURCES)
    source_lists = table_scan(spark, folder, SOURCE_LISTS)
    register.register_sources(warehouse, source_lists)
    return (
        with_old_id(warehouse.read(SOURCES), folder, SOURCES)
        .join(
            parse_source_urls(source_lists).selectExpr("*", "true AS listed"),
            "source_url",
            "left",
        )
        .select("source_url", "old_source_id", "source_id", "source_name", "listed")
        .fillna({"listed": False})
    )


def _dry_run_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    entries = feeds.deduplicate_feed_entries(table_scan(spark, folder, FEED_ENTRIES))
    watermarks = materialize(
        cutoff.feed_marks(*read_tables(spark, folder, NEWS, SOURCES))
    )
    return cutoff.incremental_cutoff(entries, watermarks)


def incremental_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the loader against stored news; return each entry's watermark and cutoff decision."""
    return _dry_run_cutoff(spark, folder).select(
        *ENTRY_KEY, "item_date", "mark", "decision"
    )


def category_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new categories from accepted entries; return all categories with entry counts."""
    warehouse = create_scratch_warehouse(spark, folder, CATEGORIES)
    name_counts = materialize(
        cutoff.accepted(_dry_run_cutoff(spark, folder)).groupBy("categ_name").count()
    )
    register.category_upsert(
        warehouse, name_counts, get_max_ids(table_scan(spark, folder, NEWS))
    )
    categories = warehouse.read(CATEGORIES)
    counts = lookup_surrogate_key(
        name_counts, categories, "categ_name", "categ_id"
    ).select("categ_id", "count")
    return (
        with_old_id(categories, folder, CATEGORIES)
        .join(counts, "categ_id", "left")
        .selectExpr(
            "categ_name",
            "old_categ_id",
            "categ_id",
            "categ_group_id",
            "nvl(count, 0) entry_count",
        )
    )


def category_carry_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dated entry's category after forward-filling missing values."""
    entries = feeds.deduplicate_feed_entries(table_scan(spark, folder, FEED_ENTRIES))
    filled_entries = feeds.category_carry_forward(entries)
    return filled_entries.select(*ENTRY_KEY, "own_name", "categ_name", "from_pos")


def news_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append all parsed entries of registered feeds to the exported news; return the new rows."""
    warehouse = create_scratch_warehouse(spark, folder, NEWS, SOURCES, CATEGORIES)
    last_import_write = warehouse.last_write
    backfill.append_news(warehouse, table_scan(spark, folder, FEED_ENTRIES))
    return warehouse.read(NEWS, written_after=last_import_write)


def late_entry_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge missing articles into news; label each incoming article as inserted or present."""
    warehouse = create_scratch_warehouse(spark, folder, NEWS, SOURCES, CATEGORIES)
    entries = table_scan(spark, folder, FEED_ENTRIES)
    last_id = backfill.merge_late_entries(warehouse, entries)
    registered_entries = lookup(
        entries, warehouse.read(SOURCES), "source_url", "left_semi"
    )
    return (
        news_dedup(warehouse.read(NEWS).filter("item_url IS NOT NULL"))
        .join(registered_entries.select(*ITEM_KEY).distinct(), ITEM_KEY)
        .selectExpr(
            *ITEM_KEY,
            f"if(item_id > {last_id}, 'inserted', 'present') AS action",
            "source_id",
            "categ_id",
            "item_title",
        )
    )
