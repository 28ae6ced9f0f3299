"""Row-by-row Python reference implementation of the parsing, loading and aggregation jobs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from email.utils import parsedate_to_datetime
from itertools import groupby, takewhile
from types import SimpleNamespace
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow.parquet as pq

WHITESPACE = " \t\r\n"


def read_rows(data_dir: str, table: str) -> list[SimpleNamespace]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [SimpleNamespace(**row) for row in rows]


def snapshots(data_dir: str) -> list[SimpleNamespace]:
    distinct = {
        (row.poll_id, row.source_url): row for row in read_rows(data_dir, "payloads")
    }
    return [distinct[key] for key in sorted(distinct)]


def read_listed_urls(data_dir: str) -> set[str]:
    return {
        url
        for row in read_rows(data_dir, "source_lists")
        for url in (row.list_text or "").split()
    }


def _parse_utc(text: str | None) -> datetime | None:
    for parse in (parsedate_to_datetime, datetime.fromisoformat):
        try:
            timestamp = parse(text or "")
        except ValueError:
            continue
        timestamp = (
            timestamp.astimezone(timezone.utc) if timestamp.tzinfo else timestamp
        )
        return timestamp.replace(tzinfo=None, microsecond=0)
    return None


def _fields(entry: Element) -> dict:
    def first_non_null(*values: str | None) -> str | None:
        return next(
            (value.strip(WHITESPACE) for value in values if value is not None), None
        )

    def get_texts(*tags: str) -> list[str]:
        return [child.text or "" for tag in tags for child in entry if child.tag == tag]

    is_atom = entry.tag == "entry"
    links = [
        e.get("href")
        for e in entry.findall("link")
        if e.get("rel") in (None, "alternate")
    ]
    terms = (
        [e.get("term") for e in entry.findall("category")]
        if is_atom
        else get_texts("category")
    )
    date_text = first_non_null(*get_texts("pubDate", "published", "dc:date"))
    return {
        "date_text": date_text,
        "item_date": _parse_utc(date_text),
        "item_title": first_non_null(*get_texts("title")),
        "item_url": first_non_null(*(links if is_atom else get_texts("link"))),
        "item_description": first_non_null(
            *get_texts("summary" if is_atom else "description")
        ),
        "categ_name": first_non_null(*terms, *get_texts("dc:subject")) or None,
        "reason": (
            None if _parse_utc(date_text) else "bad_date" if date_text else "no_date"
        ),
    }


def parse_snapshot(
    snapshot: SimpleNamespace,
) -> tuple[str | None, list[SimpleNamespace]]:
    """Return the snapshot's error reason, if any, and all of its complete entries."""
    body = snapshot.body or ""
    root = re.search(r"<([\w:]+)", body)
    if snapshot.error is not None:
        return "fetch_error", []
    if not body.strip(WHITESPACE):
        return "empty_body", []
    if not root or root[1] not in ("rss", "feed", "rdf:RDF"):
        return "not_a_feed", []
    entries = []
    for pos, match in enumerate(re.finditer(r"(?s)<(item|entry)[ >].*?</\1>", body)):
        builder = TreeBuilder()
        parser = expat.ParserCreate()
        parser.StartElementHandler, parser.EndElementHandler = (
            builder.start,
            builder.end,
        )
        parser.CharacterDataHandler = builder.data
        try:
            parser.Parse(match[0], True)
            fields = _fields(builder.close())
        except expat.ExpatError:
            fields = {"reason": "malformed_entry"}
        entry_key = {
            "poll_id": snapshot.poll_id,
            "source_url": snapshot.source_url,
            "pos": pos,
        }
        entries.append(SimpleNamespace(**entry_key, **fields))
    return None if f"</{root[1]}>" in body else "truncated", entries


def usable(snapshot: SimpleNamespace) -> list[SimpleNamespace]:
    return [entry for entry in parse_snapshot(snapshot)[1] if not entry.reason]


class ReferenceLoader:
    """In-memory reference warehouse that loads one entry at a time."""

    def __init__(self, data_dir: str) -> None:
        self.snapshots = snapshots(data_dir)
        self.groups = dict(
            vars(row).values() for row in read_rows(data_dir, "category_groups")
        )
        self.news = sorted(read_rows(data_dir, "news"), key=lambda row: row.item_id)
        self.sources = {
            row.source_id: row.source_url for row in read_rows(data_dir, "sources")
        }
        self.categories = {
            row.categ_id: row for row in read_rows(data_dir, "categories")
        }
        self.appended: list[SimpleNamespace] = []

    def source_id(self, url: str) -> int | str:
        """Return the source ID for a URL, registering a new source with its URL as the ID."""
        source_key = max(
            (key for key, known_url in self.sources.items() if known_url == url),
            default=url,
        )
        self.sources[source_key] = url
        return source_key

    def categ_id(self, name: str | None) -> int | None:
        """Return the category ID, or None for a new category, which is tracked by name only."""
        ids = [
            key
            for key, row in self.categories.items()
            if name and row.categ_name == name
        ]
        return max(ids, default=None)

    def load(
        self, delete_duplicates: bool = False, until: datetime = datetime.max
    ) -> None:
        for _, poll in groupby(self.snapshots, key=lambda snapshot: snapshot.poll_id):
            for snapshot in poll:
                source_id = self.source_id(snapshot.source_url)
                dates = [
                    row.item_date for row in self.news if row.source_id == source_id
                ]
                watermark = max(dates, default=datetime.min)
                candidates = (
                    entry for entry in usable(snapshot) if entry.item_date <= until
                )
                for entry in takewhile(
                    lambda entry: entry.item_date >= watermark, candidates
                ):
                    entry.source_id, entry.categ_id = source_id, self.categ_id(
                        entry.categ_name
                    )
                    self.news.append(entry)
                    self.appended.append(entry)
            if delete_duplicates:
                self.news = deduplicate_keep_first(self.news)

    def mart(self) -> list[tuple]:
        """Return one mart row per category name and source, as of the latest fetch."""
        cutoff = max(row.fetched_at for row in self.snapshots) - timedelta(days=1)
        rows_by_name = defaultdict(list)
        for row in self.news:
            name = getattr(row, "categ_name", None)
            if category := self.categories.get(row.categ_id):
                group = self.groups.get(category.categ_group_id)
                name = category.categ_name if group is None else group
            rows_by_name[name].append(row)
        mart_rows = []
        for name, rows in rows_by_name.items():
            recent = [row for row in rows if row.item_date > cutoff]
            daily_counts = Counter(row.item_date.date() for row in rows)
            weekday_counts = Counter(row.item_date.weekday() for row in rows)
            peak_day = max(daily_counts, key=lambda day: (daily_counts[day], day))
            totals = (len(rows), len(recent), len(rows) // len(daily_counts))
            totals += (
                (None,) * 8
                if name is None
                else (peak_day, *(weekday_counts[n] for n in range(7)))
            )
            for key, url in self.sources.items():
                source_counts = [
                    sum(row.source_id == key for row in subset)
                    for subset in (rows, recent)
                ]
                mart_rows.append(
                    (name, url, None if key == url else key, *source_counts, *totals)
                )
        return mart_rows


def deduplicate_keep_first(rows: list[SimpleNamespace]) -> list[SimpleNamespace]:
    first_by_key: dict = {}
    for index, row in enumerate(rows):
        first_by_key.setdefault(
            index if row.item_url is None else (row.item_url, row.item_date), row
        )
    return list(first_by_key.values())


def normalize_headline(title: str | None) -> str | None:
    return re.sub(f"[{WHITESPACE}]+", " ", (title or "").lower()).strip(" ") or None


def find_connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def values(rows: list[SimpleNamespace], columns: list[str]) -> list[tuple]:
    return [tuple(getattr(row, column) for column in columns) for row in rows]
