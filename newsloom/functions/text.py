"""Text trimming, normalization and tokenization."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    rlike,
    translate,
    trim,
)

WHITESPACE = " \t\r\n"
WORD = r"[\p{L}\p{Nd}]+"


def _null_if_empty(text: Column) -> Column:
    """Like ``nullif(text, '')``, but evaluates ``text`` only once."""
    return regexp_substr(text, lit("(?s).+"))


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITESPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or only spaces, tabs and line breaks."""
    return ~coalesce(rlike(text, lit(f"[^{WHITESPACE}]")), lit(False))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ``A-Z`` only. Unlike ``lower``, this does not load Unicode tables."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normalize_text(text: Column | str) -> Column:
    """Lowercase, trim and collapse whitespace for comparing headlines and names; null if empty."""
    collapsed = regexp_replace(lower(text), r"[ \t\r\n]{2,}|[\t\r\n]", " ")
    return _null_if_empty(trim(collapsed))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase alphanumeric words, in order; return null for null input."""
    return regexp_extract_all(lower(text), lit(WORD), 0)


def distinct_words(text: Column | str) -> Column:
    """Return the tokens from ``words`` with duplicates removed."""
    return array_distinct(words(text))


def extract_first_link(html: Column | str) -> Column:
    """Extract the URL of the first ``<a href="...">``; return null if it is missing or empty."""
    href = regexp_replace(regexp_extract(html, r'<a href="([^"]*)"', 1), "&amp;", "&")
    return _null_if_empty(href)
