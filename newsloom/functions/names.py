"""Naming rules for sources, categories and the mart's per-source columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    rlike,
    substring_index,
    when,
)

from newsloom.functions.text import ascii_lower


def source_name(url: Column | str) -> Column:
    """Return a feed's short name: its URL minus ``https://`` and ``www.``, up to the first dot."""
    stripped_url = replace(replace(url, lit("https://")), lit("www."))
    return substring_index(stripped_url, ".", 1)


def category_or_null(name: Column | str) -> Column:
    """Return the category name, or null if it is empty."""
    return nullif(name, lit(""))


def effective_category(group_name: Column | str, category_name: Column | str) -> Column:
    """Return an item's reporting category. A group and a category with the same name are merged."""
    return coalesce(group_name, category_name)


def to_column_token(name: Column | str) -> Column:
    """Normalize a source name to ``a-z``, ``0-9`` and ``_`` for use in a column name."""
    return ascii_lower(regexp_replace(coalesce(name, lit("")), "[^A-Za-z0-9]", "_"))


def mart_column_name(token: Column | str, recent: bool = False) -> Column:
    """Return the mart column name for a source's total or recent item count."""
    return format_string("src_%s_count_24" if recent else "src_%s_count", token)


def extract_source_token(column_name: Column | str) -> Column:
    """Extract the token from a per-source mart column name; return null for other columns."""
    pattern = r"(?s)\Asrc_(.*)_count(_24)?\z"
    return when(
        rlike(column_name, lit(pattern)), regexp_extract(column_name, pattern, 1)
    )
