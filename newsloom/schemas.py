"""Schema definitions for the input tables and the core warehouse tables.

All timestamps are stored as ``timestamp_ntz`` in UTC.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Literal, NamedTuple


def quote_identifier(column: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + column.replace("`", "``") + "`"


class Partitioning(NamedTuple):
    """Partition spec by day, month or bucket number. ``period`` names the added partition column."""

    column: str
    period: Literal["item_day", "month", "bucket"]

    @property
    def kind(self) -> str:
        return "int" if self.period == "bucket" else "date"

    @property
    def expression(self) -> str:
        """SQL expression for a row's partition value: the period start date or bucket number."""
        value = f"CAST({self.column} AS {self.kind})"
        return f"trunc({value}, 'MONTH')" if self.period == "month" else value

    def holding(self, days: Iterable[str]) -> list[str]:
        """Return the sorted start dates of the partitions that contain the given days."""
        return sorted(
            {f"{day[:-2]}01" if self.period == "month" else day for day in days}
        )


@dataclass(frozen=True)
class Table:
    """Table definition: name, columns with their SQL types, and partitioning."""

    name: str
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    partitioning: Partitioning | None = None

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quote_identifier(column)} {data_type}"
            for column, data_type in self.columns.items()
        )


def partition_by_month(column: str) -> Partitioning:
    """Return a monthly partition spec, for summary tables too small to partition by day."""
    return Partitioning(column, "month")


BY_ITEM_DAY = Partitioning("item_date", "item_day")

# A snapshot is one feed in one poll, and an entry is one position in a snapshot.
SNAPSHOT_KEY = ["poll_id", "source_url"]
ENTRY_KEY = [*SNAPSHOT_KEY, "pos"]
# Deduplication key: rows that have a URL and match on both columns are duplicates.
ITEM_KEY = ["item_url", "item_date"]

ITEM_COLUMNS = {
    "item_date": "timestamp_ntz",
    "item_title": "string",
    "item_url": "string",
    "item_description": "string",
}

NEWS = Table(
    "news",
    {
        "item_id": "bigint",
        **ITEM_COLUMNS,
        "source_id": "bigint",
        "categ_id": "bigint",
        "author_id": "bigint",
    },
    required=("item_id", "item_date", "source_id"),
    partitioning=BY_ITEM_DAY,
)
SOURCES = Table(
    "sources",
    {"source_id": "bigint", "source_url": "string", "source_name": "string"},
    required=("source_id",),
)
CATEGORIES = Table(
    "categories",
    {"categ_id": "bigint", "categ_group_id": "bigint", "categ_name": "string"},
    required=("categ_id",),
)
CATEGORY_GROUPS = Table(
    "category_groups",
    {"categ_group_id": "bigint", "categ_group_name": "string"},
    required=("categ_group_id",),
)
CORE_TABLES = (NEWS, SOURCES, CATEGORIES, CATEGORY_GROUPS)
ARCHIVED_NEWS = Table("archived_news", NEWS.columns, NEWS.required, BY_ITEM_DAY)
# Tables whose rows are included in the mart.
ITEM_TABLES = (NEWS, ARCHIVED_NEWS)

REJECTS = Table(
    "rejects",
    {
        "poll_id": "bigint",
        "source_url": "string",
        "pos": "int",
        "reason": "string",
        "raw": "string",
        "fetched_at": "timestamp_ntz",
    },
    partitioning=partition_by_month("fetched_at"),
)

PAYLOADS = Table(
    "payloads",
    {
        "poll_id": "bigint",
        "source_url": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
        "error": "string",
    },
)
# Responses stored by an external downloader: undecoded bytes plus the charset from the header.
RAW_RESPONSES = Table(
    "raw_responses",
    {
        "poll_id": "bigint",
        "source_url": "string",
        "fetched_at": "timestamp_ntz",
        "content": "binary",
        "charset": "string",
        "error": "string",
    },
)
FEED_ENTRIES = Table(
    "feed_entries",
    {
        "poll_id": "bigint",
        "source_url": "string",
        "pos": "int",
        "fetched_at": "timestamp_ntz",
        **ITEM_COLUMNS,
        "categ_names": "array<string>",
    },
)
SOURCE_LISTS = Table("source_lists", {"list_id": "bigint", "list_text": "string"})
CATEGORY_EDITS = Table(
    "category_edits",
    {
        "edit_id": "bigint",
        "edited_at": "timestamp_ntz",
        "categ_id": "bigint",
        "categ_group_id": "bigint",
    },
)
GROUP_CHANGES = Table(
    "group_changes", {**CATEGORY_GROUPS.columns, "changed_at": "timestamp_ntz"}
)
MART_COLUMNS = Table("mart_columns", {"column_no": "bigint", "column_name": "string"})
