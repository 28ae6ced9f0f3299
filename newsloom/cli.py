"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from newsloom import schemas
from newsloom.jobs import (
    backfill,
    compaction,
    counts,
    cycle,
    load,
    publish,
    register,
    retention,
    setup,
    unblock,
    upkeep,
)
from newsloom.plans.catalog import discover_plans
from newsloom.reports import quality
from newsloom.session import build_session
from newsloom.sources import decoding, fetch
from newsloom.sources.database import Database
from newsloom.sources.export import read_tables, table_scan
from newsloom.sources.inbox import deliver, read_inbox
from newsloom.sources.warehouse import Warehouse
from newsloom.streaming import items, polls
from newsloom.streaming.runner import POLL_INTERVAL

MAX_DISPLAY_ROWS = 50

# Map each live table to its streaming job, input table and static lookup tables.
CATEGORY_TABLES = (schemas.CATEGORIES, schemas.CATEGORY_GROUPS)
LIVE_TABLES = {
    items.DISTINCT_ITEMS.name: (items.keep_distinct_items, schemas.NEWS, ()),
    items.DAILY_COUNTS.name: (items.keep_daily_counts, schemas.NEWS, CATEGORY_TABLES),
    items.TRAILING_COUNTS.name: (
        items.keep_trailing_counts,
        schemas.NEWS,
        CATEGORY_TABLES,
    ),
    items.SOURCE_BURSTS.name: (items.keep_bursts, schemas.NEWS, ()),
    items.STORY_PICKUPS.name: (items.keep_pickups, schemas.NEWS, ()),
    polls.ACCEPTED_ENTRIES.name: (polls.admit_entries, schemas.FEED_ENTRIES, ()),
    polls.ARTICLES.name: (polls.track_articles, schemas.FEED_ENTRIES, ()),
    polls.FEED_OUTAGES.name: (polls.watch_outages, schemas.PAYLOADS, ()),
}

ARGUMENTS = {
    "warehouse": {"help": "root folder of the warehouse"},
    "export": {"help": "folder with one <table>.parquet per table"},
    "inbox": {"help": "folder in which deliveries arrive"},
    "feeds": {"help": "text file of feed URLs, separated by white space"},
    "url": {"help": "JDBC address of the database"},
    "statement": {
        "help": "SQL over news, sources, categories, category_groups and the mart"
    },
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "items dated before this are archived",
    },
    "limit": {
        "type": datetime.fromisoformat,
        "help": "items dated after this are set aside",
    },
    "name": {
        "choices": sorted(discover_plans()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "table": {
        "choices": LIVE_TABLES,
        "metavar": "table",
        "help": "one of: %(choices)s",
    },
    "--names-from": {
        "help": "export or warehouse with the categories and their groups"
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "refresh time; UTC unless it has a zone",
    },
    "--carry-forward": {
        "action": "store_true",
        "help": "pass categories on to entries without",
    },
    "--repair": {
        "action": "store_true",
        "help": "load what can be read of ill-formed entries",
    },
    "--sanitize": {"action": "store_true", "help": "store descriptions as safe HTML"},
    "--lenient": {
        "action": "store_true",
        "help": "accept looser dates, links and descriptions",
    },
    "--edits": {"help": "second inbox, in which category edits arrive"},
    "--groups": {"help": "further inbox, in which new and renamed groups arrive"},
    "--archive": {
        "action": "store_true",
        "help": "apply no cutoff, and keep first copies only",
    },
    "--drain": {
        "action": "store_true",
        "help": "stop when the inbox has been worked off",
    },
    "--allow-files": {"action": "store_true", "help": "also follow file: addresses"},
    "--time-limit": {
        "type": float,
        "default": fetch.TIME_LIMIT_SECONDS,
        "help": "in seconds",
    },
    "--options": {
        "type": Path,
        "help": "JSON file of further JDBC options, such as the login",
    },
    "--output": {
        "help": "new folder to write the rows to, instead of showing the first ones"
    },
}
LOAD_RULE_FLAGS = ("--carry-forward", "--repair", "--sanitize", "--lenient")

Command = Callable[[SparkSession, Namespace], None]
COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def command(name: str, *arguments: str) -> Callable[[Command], Command]:
    """Register a function as a command; its docstring becomes the help text."""

    def decorator(handler: Command) -> Command:
        COMMANDS[name] = (handler, arguments)
        return handler

    return decorator


def _get_as_of(args: Namespace) -> datetime:
    return args.as_of or datetime.now(timezone.utc)


def _get_poll_interval(args: Namespace) -> timedelta | None:
    return None if args.drain else POLL_INTERVAL


def _build_load_rules(args: Namespace) -> load.LoadRules:
    return load.LoadRules(args.carry_forward, args.repair, args.sanitize, args.lenient)


def _read_feed_list(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.text(args.feeds).toDF("list_text")


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(MAX_DISPLAY_ROWS)


@command("init", "warehouse")
def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the missing tables and an empty mart."""
    setup.init_warehouse(Warehouse(spark, args.warehouse))


@command("import-export", "warehouse", "export")
def _import_export(spark: SparkSession, args: Namespace) -> None:
    """Fill a new warehouse from exported tables."""
    warehouse = Warehouse(spark, args.warehouse)
    setup.init_warehouse(warehouse)
    setup.import_export(warehouse, args.export)


@command("import-database", "warehouse", "url", "--options")
def _import_database(spark: SparkSession, args: Namespace) -> None:
    """Replace the core tables by those of a relational database."""
    options = json.loads(args.options.read_text()) if args.options else {}
    setup.import_database(Warehouse(spark, args.warehouse), Database(args.url, options))


@command("register", "warehouse", "feeds")
def _register(spark: SparkSession, args: Namespace) -> None:
    """Add the listed feeds to the sources."""
    register.register_sources(
        Warehouse(spark, args.warehouse), _read_feed_list(spark, args)
    )


@command("fetch", "feeds", "inbox", "--time-limit", "--allow-files")
def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Download the listed feeds into the inbox, as its next poll."""
    schemes = (*fetch.WEB_SCHEMES, "file") if args.allow_files else fetch.WEB_SCHEMES
    print(
        "poll",
        cycle.poll_feeds(
            _read_feed_list(spark, args), args.inbox, args.time_limit, schemes
        ),
    )


@command("decode", "export", "inbox")
def _decode(spark: SparkSession, args: Namespace) -> None:
    """Decode an export's raw_responses, from another downloader, into the inbox."""
    decoded_df = decoding.feed_decode(
        table_scan(spark, args.export, schemas.RAW_RESPONSES)
    )
    deliver(decoded_df, args.inbox)


@command(
    "stream", "warehouse", "inbox", "--edits", "--groups", "--drain", *LOAD_RULE_FLAGS
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Every five minutes, load the polls in the inbox, merge any changes and republish the mart."""
    polls.ingest_stream(
        Warehouse(spark, args.warehouse),
        read_inbox(spark, args.inbox, schemas.PAYLOADS),
        _get_poll_interval(args),
        _build_load_rules(args),
        edits=(
            read_inbox(spark, args.edits, schemas.CATEGORY_EDITS)
            if args.edits
            else None
        ),
        groups=(
            read_inbox(spark, args.groups, schemas.GROUP_CHANGES)
            if args.groups
            else None
        ),
    ).awaitTermination()


@command("send-groups", "export", "inbox")
def _send_groups(spark: SparkSession, args: Namespace) -> None:
    """Hand an export's category_groups, new or renamed, to a running 'stream --groups'."""
    polls.send_group_changes(
        table_scan(spark, args.export, schemas.CATEGORY_GROUPS), args.inbox
    )


@command("send-edits", "export", "inbox")
def _send_edits(spark: SparkSession, args: Namespace) -> None:
    """Hand an export's category_edits to a running 'stream --edits'."""
    deliver(table_scan(spark, args.export, schemas.CATEGORY_EDITS), args.inbox)


@command("live", "table", "warehouse", "inbox", "--names-from", "--drain")
def _live(spark: SparkSession, args: Namespace) -> None:
    """Keep one live table current from an inbox, in a warehouse of its own."""
    job, input_table, lookup_tables = LIVE_TABLES[args.table]
    lookup_dfs = read_tables(spark, args.names_from or args.warehouse, *lookup_tables)
    stream_df = read_inbox(spark, args.inbox, input_table)
    job(
        Warehouse(spark, args.warehouse),
        stream_df,
        *lookup_dfs,
        _get_poll_interval(args),
    ).awaitTermination()


@command("run", "warehouse", "export", "--as-of", *LOAD_RULE_FLAGS)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Register an export's source_lists, load its payloads and publish the mart."""
    input_dfs = read_tables(spark, args.export, schemas.SOURCE_LISTS, schemas.PAYLOADS)
    cycle.run_pipeline(
        Warehouse(spark, args.warehouse),
        *input_dfs,
        args.as_of,
        _build_load_rules(args),
    )


@command("load", "warehouse", "export", "--archive", *LOAD_RULE_FLAGS)
def _load(spark: SparkSession, args: Namespace) -> None:
    """Load an export's payloads, and leave duplicates and the mart to 'maintain'."""
    job = load.initial_load if args.archive else load.ingest_batch
    payloads_df = table_scan(spark, args.export, schemas.PAYLOADS)
    job(Warehouse(spark, args.warehouse), payloads_df, _build_load_rules(args))


@command("merge-late", "warehouse", "export")
def _merge_late(spark: SparkSession, args: Namespace) -> None:
    """Insert the articles of an export's feed_entries that the warehouse lacks."""
    entries_df = table_scan(spark, args.export, schemas.FEED_ENTRIES)
    backfill.merge_late_entries(Warehouse(spark, args.warehouse), entries_df)


@command("maintain", "warehouse", "--as-of")
def _maintain(spark: SparkSession, args: Namespace) -> None:
    """Delete duplicates, then refresh or recreate the mart."""
    print(upkeep.mart_maintenance(Warehouse(spark, args.warehouse), _get_as_of(args)))


@command("groups", "warehouse", "export")
def _groups(spark: SparkSession, args: Namespace) -> None:
    """Add or rename the reporting groups in an export's category_groups."""
    groups_df = table_scan(spark, args.export, schemas.CATEGORY_GROUPS)
    upkeep.group_upsert(Warehouse(spark, args.warehouse), groups_df)


@command("regroup", "warehouse", "export", "--as-of")
def _regroup(spark: SparkSession, args: Namespace) -> None:
    """Apply an export's category_edits and republish the mart."""
    edits_df = table_scan(spark, args.export, schemas.CATEGORY_EDITS)
    upkeep.regroup_categories(
        Warehouse(spark, args.warehouse), edits_df, _get_as_of(args)
    )


@command("consolidate", "warehouse")
def _consolidate(spark: SparkSession, args: Namespace) -> None:
    """Merge sources and categories that were registered twice."""
    upkeep.consolidate_dimensions(Warehouse(spark, args.warehouse))


@command("archive", "warehouse", "cutoff", "--as-of")
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move old items to the archive, where they still count in the mart."""
    retention.archive_news(
        Warehouse(spark, args.warehouse), args.cutoff, _get_as_of(args)
    )


@command("retire", "warehouse", "feeds", "--as-of")
def _retire(spark: SparkSession, args: Namespace) -> None:
    """Set aside the sources that are no longer listed, with their items."""
    retention.retire_sources(
        Warehouse(spark, args.warehouse), _read_feed_list(spark, args), _get_as_of(args)
    )


@command("unblock", "warehouse", "export", "limit", "--as-of", *LOAD_RULE_FLAGS)
def _repair_watermarks(spark: SparkSession, args: Namespace) -> None:
    """Set aside items dated far ahead, and load what they cut off from an export's payloads."""
    warehouse = Warehouse(spark, args.warehouse)
    payloads_df = table_scan(spark, args.export, schemas.PAYLOADS)
    unblock.repair_source_watermarks(
        warehouse, payloads_df, args.limit, _get_as_of(args), _build_load_rules(args)
    )


@command("compact", "warehouse")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite small files, and list the folders that are no longer in use."""
    warehouse = Warehouse(spark, args.warehouse)
    log_tables = (schemas.REJECTS, load.LOADED_SNAPSHOTS)
    append_tables = (*schemas.CORE_TABLES, schemas.ARCHIVED_NEWS, *log_tables)
    with counts.same_items(warehouse):
        for table in append_tables:
            compaction.compact(warehouse, table)
    summary_tables = (
        *map(counts.counts_table, schemas.ITEM_TABLES),
        counts.SOURCE_WATERMARKS,
    )
    for table in (*append_tables, *summary_tables, publish.get_mart_table(warehouse)):
        for folder in warehouse.unused_folders(table):
            print(folder)


@command("audit", "warehouse", "--as-of", "--output")
def _audit(spark: SparkSession, args: Namespace) -> None:
    """Check the warehouse's integrity, and store the failing rows' ids in audit_findings."""
    warehouse = Warehouse(spark, args.warehouse)
    news_df, sources_df, categories_df, groups_df = map(
        warehouse.read, schemas.CORE_TABLES
    )
    findings_df = quality.audit_findings(
        news_df, sources_df, categories_df, groups_df, _get_as_of(args)
    )
    warehouse.replace(quality.AUDIT_FINDINGS, findings_df)
    stored_df = warehouse.read(quality.AUDIT_FINDINGS)
    _write_or_show(
        quality.summarize_audit(
            stored_df, news=news_df, sources=sources_df, categories=categories_df
        ),
        args,
    )


@command("mart", "warehouse", "--output")
def _mart(spark: SparkSession, args: Namespace) -> None:
    """Read the published mart, with a warning if its tables have changed since."""
    warehouse = Warehouse(spark, args.warehouse)
    if publish.is_mart_stale(warehouse):
        logging.getLogger(__name__).warning(
            "the tables were written after the mart was published"
        )
    _write_or_show(publish.read_mart(warehouse), args)


@command("sql", "warehouse", "statement", "--output")
def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a statement over the warehouse's tables by name."""
    _write_or_show(
        publish.query_warehouse(Warehouse(spark, args.warehouse), args.statement), args
    )


@command("plan", "name", "export", "--as-of", "--output")
def _plan(spark: SparkSession, args: Namespace) -> None:
    """Run a report, a model or a trial of a job over an export or a warehouse."""
    plan = discover_plans()[args.name]
    accepts_as_of = "as_of" in signature(plan).parameters
    if args.as_of and not accepts_as_of:
        raise SystemExit(f"{args.name} takes no refresh time")
    _write_or_show(
        (
            plan(spark, args.export, _get_as_of(args))
            if accepts_as_of
            else plan(spark, args.export)
        ),
        args,
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="newsloom", description="Load and analyse news feeds on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    args = parser.parse_args(argv)
    logging.basicConfig()
    logging.getLogger("newsloom").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
