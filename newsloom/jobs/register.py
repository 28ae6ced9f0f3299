"""Insert new feeds and categories into the dimension tables. Existing rows are never updated."""

from __future__ import annotations

from pyspark.sql import DataFrame

from newsloom.jobs.counts import MaxIds, used_ids
from newsloom.operators.dimensions import (
    build_new_categories,
    build_new_sources,
    parse_source_urls,
    find_new_keys,
)
from newsloom.schemas import CATEGORIES, SOURCES
from newsloom.sources.scratch import get_known_size, materialize_table
from newsloom.sources.warehouse import Warehouse


def upsert_sources(
    warehouse: Warehouse, feeds: DataFrame, used: MaxIds | None = None
) -> None:
    """Insert a source for each ``source_url`` that is not yet registered."""
    with warehouse.transaction():
        sources = warehouse.read(SOURCES)
        new_urls = materialize_table(find_new_keys(feeds, sources, "source_url"))
        if get_known_size(new_urls):
            max_id = (used or used_ids(warehouse)).source_id
            warehouse.append(SOURCES, build_new_sources(new_urls, sources, max_id))


def register_sources(warehouse: Warehouse, source_lists: DataFrame) -> None:
    """Register the feeds from manually maintained source lists."""
    upsert_sources(warehouse, parse_source_urls(source_lists))


def category_upsert(
    warehouse: Warehouse, entries: DataFrame, used: MaxIds | None = None
) -> None:
    """Insert each distinct new ``categ_name`` verbatim, with no category group."""
    with warehouse.transaction():
        categories = warehouse.read(CATEGORIES)
        new_names = materialize_table(find_new_keys(entries, categories, "categ_name"))
        if get_known_size(new_names):
            max_id = (used or used_ids(warehouse)).categ_id
            warehouse.append(
                CATEGORIES, build_new_categories(new_names, categories, max_id)
            )
