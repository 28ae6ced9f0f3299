"""Parse raw feed responses into typed entries and rejected records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, when

from newsloom.functions import markup
from newsloom.functions.dates import normalize_partial_date, parse_published_at
from newsloom.functions.entries import split_entries
from newsloom.functions.expressions import aliased_exprs
from newsloom.functions.names import category_or_null
from newsloom.functions.text import is_blank, trim_whitespace
from newsloom.operators.joins import lookup
from newsloom.schemas import ENTRY_KEY, ITEM_COLUMNS, REJECTS, SNAPSHOT_KEY
from newsloom.sources.scratch import materialize_with_metrics, with_known_size

ENTRY_COLUMNS = [*ENTRY_KEY, *ITEM_COLUMNS, "categ_name"]
# The poll_id range that contains duplicate responses, and the size of their keys in bytes.
DUPLICATE_AGGREGATES = {
    "first_repeat": "min(if(rows > 1, poll_id, NULL))",
    "last_repeat": "max(if(rows > 1, poll_id, NULL))",
    "repeat_bytes": "sum(if(rows > 1, 8 + octet_length(source_url), 0))",
}


def summarize_snapshots(df: DataFrame) -> DataFrame:
    """Return the earliest ``fetched_at`` and the row count (``rows``) for each snapshot key."""
    return df.groupBy(*SNAPSHOT_KEY).agg(
        *aliased_exprs(fetched_at="min(fetched_at)", rows="count(*)")
    )


def drop_duplicate_responses(
    payloads: DataFrame, snapshots: DataFrame, metrics: Mapping
) -> DataFrame:
    """Deduplicate responses using a precomputed snapshot summary.

    ``snapshots`` is the materialized output of ``summarize_snapshots``, and ``metrics`` holds its
    ``DUPLICATE_AGGREGATES``. Only duplicate bodies are shuffled, and the scan for them skips files
    outside the affected poll range.
    """
    if not metrics["repeat_bytes"]:
        return payloads
    duplicate_keys = with_known_size(
        snapshots.filter("rows > 1").select(*SNAPSHOT_KEY), metrics["repeat_bytes"]
    )
    candidates = payloads.filter(
        col("poll_id").between(metrics["first_repeat"], metrics["last_repeat"])
    )
    deduplicated = lookup(
        candidates, duplicate_keys, SNAPSHOT_KEY, "left_semi"
    ).dropDuplicates(SNAPSHOT_KEY)
    return lookup(payloads, duplicate_keys, SNAPSHOT_KEY, "left_anti").unionByName(
        deduplicated
    )


def deduplicate_snapshots(payloads: DataFrame) -> DataFrame:
    """Keep one response per snapshot key. Duplicates are detected from the key columns alone."""
    duplicates = summarize_snapshots(payloads).filter("rows > 1")
    return drop_duplicate_responses(
        payloads, *materialize_with_metrics(duplicates, **DUPLICATE_AGGREGATES)
    )


def _split_responses(responses: DataFrame) -> DataFrame:
    """Explode each response into a snapshot row (null ``pos``) and entry rows, with their raw text."""
    reject_reason = (
        when(F.expr("error IS NOT NULL"), "fetch_error")
        .when(is_blank("body"), "empty_body")
        .when(F.expr("root = ''"), "not_a_feed")
        .when(~markup.is_complete("body", "root"), "truncated")
    )
    entries = when(F.expr("error IS NULL AND root <> ''"), split_entries("body"))
    reject_text_expr = "if(fault IS NULL, NULL, coalesce(error, body))"
    return (
        responses.withColumn("root", markup.feed_root("body"))
        .withColumns({"fault": reject_reason, "entries": entries})
        .selectExpr(
            *SNAPSHOT_KEY,
            "fetched_at",
            "fault",
            "sha2(body, 256) AS digest",
            f"concat(array({reject_text_expr}), coalesce(entries, array())) AS texts",
        )
        .selectExpr("* EXCEPT (texts)", "posexplode_outer(texts) AS (pos, text)")
        .withColumn("pos", F.expr("nullif(pos, 0) - 1"))
    )


def _parse_entry_xml(df: DataFrame, text: Column, lenient: bool = False) -> DataFrame:
    """Parse each entry into an ``rss`` or ``atom`` struct and flag it if it is ``malformed``."""
    is_atom = F.expr("if(pos IS NULL, NULL, startswith(text, '<entry'))")
    return df.withColumns(
        {
            "rss": when(
                ~is_atom, markup.parse_entry(text, atom=False, lenient=lenient)
            ),
            "atom": when(is_atom, markup.parse_entry(text, atom=True, lenient=lenient)),
        }
    ).withColumn(
        "malformed",
        F.expr("nvl(rss._corrupt_record, atom._corrupt_record) IS NOT NULL"),
    )


def parse_entries(payloads: DataFrame) -> DataFrame:
    """Parse every complete entry in the deduplicated responses, as input for ``item_project``."""
    return _parse_entry_xml(
        _split_responses(deduplicate_snapshots(payloads)).filter("pos IS NOT NULL"),
        col("text"),
    )


def item_project(parsed: DataFrame, lenient: bool = False) -> DataFrame:
    """Extract the date, title, link, description and first category from RSS and Atom entries."""

    def coalesce_first(*array_exprs: str) -> Column:
        return trim_whitespace(
            F.expr(f"coalesce({', '.join(f'get({expr}, 0)' for expr in array_exprs)})")
        )

    def rss_and_atom_fields(*names: str) -> list[str]:
        return [
            f"{feed_format}.`{name}`"
            for name in names
            for feed_format in ("rss", "atom")
        ]

    alternate_links = (
        "filter(atom.link, link -> nvl(link._rel, 'alternate') = 'alternate')._href"
    )
    category = coalesce_first(
        "rss.category", "atom.category._term", *rss_and_atom_fields("dc:subject")
    )
    link_exprs = ["rss.link", alternate_links]
    description_exprs = ["rss.description", "atom.summary"]
    if lenient:
        permalink_guids = (
            "filter(rss.guid, guid -> nvl(guid._isPermaLink, 'true') = 'true')"
        )
        link_exprs.append(f"transform({permalink_guids}, guid -> nvl(guid._VALUE, ''))")
        description_exprs.append("atom.content")
    extracted = parsed.withColumns(
        {
            "date_text": coalesce_first(
                *rss_and_atom_fields("pubDate", "published", "dc:date")
            ),
            "item_title": coalesce_first(*rss_and_atom_fields("title")),
            "item_url": coalesce_first(*link_exprs),
            "item_description": coalesce_first(*description_exprs),
            "categ_name": category_or_null(category),
        }
    ).withColumn(
        "item_date",
        parse_published_at(
            normalize_partial_date("date_text") if lenient else "date_text"
        ),
    )
    # The generator blocks predicate pushdown, so downstream filters do not make Spark re-parse entries.
    struct_fields = ", ".join(["malformed", "date_text", *ITEM_COLUMNS, "categ_name"])
    return extracted.selectExpr(
        *ENTRY_KEY,
        "fetched_at",
        "fault",
        "digest",
        "text",
        f"inline(array(struct({struct_fields})))",
    )


def _repair_entries(parsed: DataFrame, lenient: bool = False) -> DataFrame:
    text = col("text")
    repaired_text = when(
        col("malformed"), markup.repair_entry(text, lenient)
    ).otherwise(text)
    return _parse_entry_xml(
        parsed.withColumn("mended", repaired_text), col("mended"), lenient
    )


def read_feeds(
    payloads: DataFrame, repair: bool = False, lenient: bool = False
) -> DataFrame:
    """Parse and validate responses in one pass, without failing on invalid input.

    Returns one row per distinct snapshot (null ``pos``) and one row per complete entry. Invalid
    rows carry a reject ``reason`` and their ``raw`` text. With ``repair``, malformed entries are
    recovered on a best-effort basis instead of being rejected. ``lenient`` normalizes partial dates
    and falls back to ``guid`` and ``content``. Every row includes the ``digest`` of its response.
    """
    return read_responses(deduplicate_snapshots(payloads), repair, lenient)


def read_responses(
    responses: DataFrame, repair: bool = False, lenient: bool = False
) -> DataFrame:
    """Parse and validate responses that are already deduplicated. See ``read_feeds``."""
    parsed = _parse_entry_xml(_split_responses(responses), col("text"), lenient)
    reason = """CASE WHEN pos IS NULL THEN fault
                     WHEN malformed THEN 'malformed_entry'
                     WHEN nvl(date_text, '') = '' THEN 'no_date'
                     WHEN item_date IS NULL THEN 'bad_date' END"""
    return item_project(
        _repair_entries(parsed, lenient) if repair else parsed, lenient
    ).selectExpr(
        *ENTRY_COLUMNS,
        "fetched_at",
        "digest",
        "date_text",
        f"{reason} AS reason",
        f"if({reason} IS NULL, NULL, text) AS raw",
    )


def filter_valid_entries(feeds: DataFrame) -> DataFrame:
    """Return the valid, loadable entries from the output of ``read_feeds``."""
    return feeds.filter("pos IS NOT NULL AND reason IS NULL").selectExpr(*ENTRY_COLUMNS)


def rejects(feeds: DataFrame) -> DataFrame:
    """Return the rejected snapshots and entries from the output of ``read_feeds``."""
    return feeds.filter("reason IS NOT NULL").selectExpr(*REJECTS.columns)


def feed_parse(payloads: DataFrame) -> DataFrame:
    """Return all well-formed entries with a valid date, including those from corrupt documents."""
    return filter_valid_entries(read_feeds(payloads))


def feed_dates(payloads: DataFrame) -> DataFrame:
    """Return the raw date string and parsed UTC timestamp of every well-formed entry."""
    return (
        read_feeds(payloads)
        .filter("pos IS NOT NULL AND NOT reason <=> 'malformed_entry'")
        .select(*ENTRY_KEY, "date_text", "item_date")
    )


def feed_entry_repair(payloads: DataFrame) -> DataFrame:
    """Repair malformed entries, marking those that then parse and have a date as ``loadable``."""
    malformed_entries = item_project(parse_entries(payloads)).filter("malformed")
    return item_project(_repair_entries(malformed_entries)).selectExpr(
        *ENTRY_COLUMNS,
        "NOT malformed AND item_date IS NOT NULL AS loadable",
        "text AS raw",
    )


def deduplicate_feed_entries(feed_entries: DataFrame) -> DataFrame:
    """Deduplicate entries parsed by an external collector, keeping each entry's first category."""
    first_category = category_or_null(F.expr("get(categ_names, 0)"))
    entries = feed_entries.withColumn("categ_name", first_category).drop("categ_names")
    return entries.dropDuplicates(ENTRY_KEY)


def with_reject_reason(
    entries: DataFrame, reject_rules: Mapping[str, str]
) -> DataFrame:
    """Add the first matching rule as ``reason`` and the entry's JSON as ``raw`` (null if none match)."""
    reason = f"CASE {' '.join(f'WHEN {condition} THEN {name!r}' for name, condition in reject_rules.items())} END"
    raw_json = f"to_json(struct({', '.join(ITEM_COLUMNS)}, categ_name))"
    return entries.selectExpr(
        "*", f"{reason} AS reason", f"nvl2({reason}, {raw_json}, NULL) AS raw"
    )


def read_entries(feed_entries: DataFrame) -> DataFrame:
    """Deduplicate and validate an external collector's entries into the ``read_feeds`` format."""
    return with_reject_reason(
        deduplicate_feed_entries(feed_entries), {"no_date": "item_date IS NULL"}
    )


def category_carry_forward(entries: DataFrame) -> DataFrame:
    """Forward-fill missing categories across the dated entries of each response.

    ``own_name`` keeps the original category, and ``from_pos`` is the position that supplied the value.
    """
    snapshot_window = Window.partitionBy(*SNAPSHOT_KEY).orderBy("pos")
    category_pos = F.expr("if(categ_name IS NULL, NULL, pos)")
    return entries.filter("item_date IS NOT NULL").withColumns(
        {
            "own_name": col("categ_name"),
            "categ_name": last("categ_name", ignorenulls=True).over(snapshot_window),
            "from_pos": F.max(category_pos).over(snapshot_window),
        }
    )
