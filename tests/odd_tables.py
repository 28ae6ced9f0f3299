"""Small edge-case tables for tests. All text, URLs and malformed documents are synthetic.

Values are drawn from short lists, so that ties, duplicates and boundary cases are common.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from newsloom import schemas
from newsloom.schemas import Table

NOON = datetime(2024, 4, 9, 12)
INPUT_TABLES = (
    *schemas.CORE_TABLES,
    schemas.PAYLOADS,
    schemas.FEED_ENTRIES,
    schemas.SOURCE_LISTS,
    schemas.CATEGORY_EDITS,
    schemas.MART_COLUMNS,
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

FEEDS = [
    f"https://www.{name}.example/rss"
    for name in ("alpha", "beta", "Gamma", "дельта", "new")
]
SOURCES = [
    (1, FEEDS[0], "alpha"),
    (2, FEEDS[1], "alpha_4"),
    (3, FEEDS[2], "Gamma-🔥_count"),
    (4, FEEDS[0], "Alpha"),
    (5, None, None),
    (7, FEEDS[3], "дельта"),
    (8, None, "http://idle"),
]
CATEGORIES = [
    (1, 1, "Football"),
    (2, 1, "Hockey"),
    (3, None, "Sport"),
    (4, None, "Мир"),
    (5, 99, "Tech"),
    (6, None, "Tech"),
    (7, 2, "Café"),
    (8, 3, " CAFE\u0301\t"),
    (9, None, None),
    (10, 3, None),
    (11, None, ""),
    (12, None, " "),
    (13, None, "Unused"),
]
GROUPS = [(1, "Sport"), (2, None), (3, ""), (4, "Sport"), (5, "World")]
TITLES = [
    None,
    "",
    " \t",
    "Big news",
    " BIG\n news",
    "Big news ",
    "Ёж 007",
    "a & b <c>",
    "🔥",
]
NAMES = [None, "", "Tech", "Мир", "Fresh", "fresh", "Hockey", "～", "🔥"]
MART_COLUMNS = (
    "categ_name total_count src_alpha_count src_gone_count src_gamma___count_count src__count "
    "total_count_24 src_alpha_count_24 src_gone_count_24 src_count odd.name max_date sun_count"
).split()


def make_arrow_table(table: Table, rows: Iterable[tuple | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or mappings. Omitted columns are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table: Table, rows: Iterable[tuple | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_export(export_dir: Path, rows_by_table: Mapping[str, list]) -> str:
    """Write every input table as Parquet. Tables missing from the mapping are written empty."""
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table, rows_by_table.get(table.name, []))
        pq.write_table(arrow_table, export_dir / f"{table.name}.parquet")
    return str(export_dir)


def make_rss_item(
    date, title=None, link=None, description=None, categories=None
) -> str:
    children = [("title", title), ("link", link), ("description", description)]
    children += [("pubDate", date and date.strftime("%a, %d %b %Y %H:%M:%S GMT"))]
    children += [("category", name) for name in categories or []]
    parts = (
        f"<{tag}>{escape(text)}</{tag}>" for tag, text in children if text is not None
    )
    return f"<item>{''.join(parts)}</item>"


def rss(*items: str) -> str:
    return f"<rss><channel><title>Feed</title>{''.join(items)}</channel></rss>"


def _make_atom_entry(date, title, link, description, categories) -> str:
    parts = ['<link rel="self" href="x"/>']
    if date:
        parts.append(
            f"<published>{(date + timedelta(hours=3)).isoformat()}+03:00</published>"
        )
    if title is not None:
        parts.append(f"<title><![CDATA[{title}]]></title>")
    if link is not None:
        parts.append(f"<link href={quoteattr(link)}/>")
    if description is not None:
        parts.append(f"<summary>{escape(description)}</summary>")
    parts += [
        f"<category term={quoteattr(c)}/>" for c in categories or [] if c is not None
    ]
    return f"<entry>{''.join(parts)}</entry>"


def _generate_news(rng: Random) -> list[tuple]:
    boundary_dates = [
        NOON - timedelta(days=days, microseconds=offset)
        for days in (0, 0.5, 1, 29)
        for offset in (-1, 0, 1)
    ]
    daylight_saving_gap = datetime(2024, 3, 10, 2, 30)
    old_dates = [
        daylight_saving_gap,
        datetime(1970, 1, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    urls = [None, "", " u0", "U0", *(f"u{n}?a&b" for n in range(25))]
    rows = []
    for item_id in rng.sample(range(1, 900), 400):
        recent_date = NOON - timedelta(
            minutes=30 * rng.randrange(rng.choice([30, 480]))
        )
        date = rng.choice(
            [recent_date] * 8 + [rng.choice(boundary_dates), rng.choice(old_dates)]
        )
        url = rng.choice([rng.choice(urls), f"only{item_id}"])
        if rows and rng.random() < 0.2:
            _, date, _, url, *_ = rng.choice(rows)
        title = rng.choice([rng.choice(TITLES), f"Story {rng.randrange(150)}"])
        linked_url = escape(rng.choice(rows)[3] or "") if rows else ""
        description = rng.choice(
            [None, "", "plain", *[f'see <a href="{linked_url}">this</a>'] * 4]
        )
        source_id = rng.choice([1, 2, 2, 3, 4, 4, 4, 5, 11])
        categ_id = rng.choice([None, 1, 1, 1, 42, *range(1, 13)])
        rows.append((item_id, date, title, url, description, source_id, categ_id, None))
    duplicate_date = NOON + timedelta(minutes=10)
    return rows + [
        (900, datetime(2025, 4, 1), "Future", "future", None, 1, 4, 7),
        # Source 2's watermark comes from a duplicate row, so deduplication lowers it.
        (901, duplicate_date, "Shared", "shared", None, 1, 4, None),
        (902, duplicate_date, "Shared", "shared", None, 2, 4, None),
    ]


def _generate_polls(rng: Random, news: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    existing_keys = [
        (row[1], row[3]) for row in news if row[1] >= NOON and not row[1].microsecond
    ][-2:]
    payloads, entries = [], []
    for poll_index, poll_id in enumerate(sorted(rng.sample(range(1, 1000), 16))):
        for feed in FEEDS[: 4 if poll_index < 9 else 5]:
            fetched_at = NOON + timedelta(
                minutes=10 * poll_index, seconds=rng.choice([0, 0, 1])
            )
            snapshot_entries = []
            for _ in range(rng.randrange(7)):
                story_id = poll_index + rng.randrange(-1, 3)
                new_key = NOON + timedelta(minutes=5 * story_id), rng.choice(
                    [
                        None,
                        "",
                        f"s{story_id}",
                        f"s{story_id}",
                        f"s{story_id}",
                        f"t{story_id // 2}",
                    ]
                )
                date, url = rng.choice(
                    [new_key] * 10 + [(None, "undated"), rng.choice(existing_keys)]
                )
                categories = rng.choice(
                    [None, *[rng.choices(NAMES, k=rng.randrange(4))] * 5]
                )
                snapshot_entries.append(
                    (date, rng.choice(TITLES), url, rng.choice(TITLES), categories)
                )
            if rng.random() < 0.7:
                snapshot_entries.sort(key=lambda entry: entry[0] or NOON, reverse=True)
            snapshot_key = (poll_id, feed)
            entries += [
                (*snapshot_key, pos, fetched_at, *entry)
                for pos, entry in enumerate(snapshot_entries)
            ]
            body = rss(*(make_rss_item(*entry) for entry in snapshot_entries))
            if feed == FEEDS[2]:
                body = f"\ufeff<feed>{''.join(_make_atom_entry(*entry) for entry in snapshot_entries)}</feed>"
            previous_bodies = [row[3] for row in payloads if row[1] == feed][-1:]
            corrupt_or_stale = [
                body[: len(body) * 3 // 4],
                body.replace("<link>", "<link>& ", 1),
                *previous_bodies,
            ]
            non_feed_bodies = [
                None,
                "",
                " \n",
                "<html><item/></html>",
                '{"busy": true}',
            ]
            body = rng.choice([body] * 8 + corrupt_or_stale + non_feed_bodies)
            error = rng.choice([None] * 9 + ["", "timeout"])
            payloads.append((*snapshot_key, fetched_at, body, error))
    return payloads, entries


def generate_input_tables(seed: int = 7) -> dict[str, list]:
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)

    def shuffle_with_duplicates(rows: list) -> list:
        all_rows = rows + rng.sample(rows, len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    news = _generate_news(rng)
    payloads, entries = _generate_polls(rng, news)
    edits = [
        {
            "edit_id": edit_id,
            "edited_at": rng.choice(news[:30])[1],
            "categ_id": rng.choice([1, 1, 3, 4, 9, 42]),
            "categ_group_id": rng.choice([None, 1, 2, 5, 77]),
        }
        for edit_id in range(25)
    ]
    return {
        "news": news,
        "sources": SOURCES,
        "categories": CATEGORIES,
        "category_groups": GROUPS,
        "payloads": shuffle_with_duplicates(payloads),
        "feed_entries": shuffle_with_duplicates(entries),
        "source_lists": [
            (1, f" {FEEDS[0]}\r\n{FEEDS[1]}\t{FEEDS[0]}/ http://www.plain.example\n"),
            (2, None),
            (3, " \n"),
            (4, f"{FEEDS[1]} https://nodot"),
        ],
        "category_edits": shuffle_with_duplicates(edits),
        "mart_columns": list(enumerate(MART_COLUMNS, 1))[::-1],
    }
