"""Text feature extraction for the models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, regexp_replace

from newsloom.functions.text import WORD, distinct_words

_MARKUP_PATTERN = r"</?[A-Za-z][^<>]*+>|&#?\w+;"


def _item_text() -> Column:
    return concat_ws(" ", "item_title", "item_description")


def has_text() -> Column:
    """Return whether an item's title or description contains a letter or digit."""
    return _item_text().rlike(WORD)


def extract_item_words() -> Column:
    """Extract distinct words from the full title and description, ignoring HTML tags and entities."""
    return distinct_words(regexp_replace(_item_text(), _MARKUP_PATTERN, " "))
