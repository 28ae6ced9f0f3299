"""Retention jobs: archive old news items and remove unlisted feeds' items from the mart.

Each job runs in a single transaction, so an interruption cannot lose or duplicate rows.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from newsloom.functions.expressions import timestamp_literal
from newsloom.jobs.counts import refresh_counts, reserve_ids, used_ids
from newsloom.jobs.publish import publish_mart
from newsloom.jobs.upkeep import mark_deduplicated, remove_duplicates
from newsloom.operators.cutoff import source_high_water_mark
from newsloom.operators.dimensions import parse_source_urls
from newsloom.operators.joins import lookup
from newsloom.schemas import ARCHIVED_NEWS, NEWS, SOURCES, Table
from newsloom.session import run_in_parallel
from newsloom.sources.scratch import get_known_size, materialize_table
from newsloom.sources.warehouse import Warehouse, collect_distinct_days

RETIRED_SOURCES = Table("retired_sources", SOURCES.columns, SOURCES.required)
RETIRED_NEWS = Table("retired_news", NEWS.columns, NEWS.required, NEWS.partitioning)


def archive_news(warehouse: Warehouse, cutoff: datetime, as_of: datetime) -> None:
    """Deduplicate, move items dated before ``cutoff`` to ``archived_news``, and republish.

    Items at each source's latest date are retained, so watermarks do not change. Archived items are
    aggregated once by dimension id and still count in the mart after regrouping, without a rescan.
    """
    with warehouse.transaction():
        remove_duplicates(warehouse)
        max_dates = refresh_counts(warehouse, NEWS).withColumnRenamed(
            "last_item_date", "item_date"
        )
        watermarks = materialize_table(source_high_water_mark(max_dates))
        is_expired = f"item_date < least(mark, {timestamp_literal(cutoff)})"
        candidates = warehouse.scan(NEWS).filter(
            f"item_day <= date({timestamp_literal(cutoff)})"
        )
        if days := collect_distinct_days(
            lookup(candidates, watermarks, "source_id").filter(is_expired)
        ):
            rows = lookup(warehouse.read(NEWS, days), watermarks, "source_id")
            run_in_parallel(
                warehouse.spark,
                partial(warehouse.append, ARCHIVED_NEWS, rows.filter(is_expired)),
                partial(
                    warehouse.replace, NEWS, rows.filter(f"NOT {is_expired}"), days
                ),
            )
            mark_deduplicated(warehouse)
        publish_mart(warehouse, as_of)


def retire_sources(
    warehouse: Warehouse, source_lists: DataFrame, as_of: datetime
) -> None:
    """Retire sources whose URL is no longer listed, along with their items, and republish.

    Rows move to ``retired_sources`` and ``retired_news``, and their ids are never reused. Sources
    with a null URL are retained, and nothing is retired if the lists contain no URLs.
    """
    with warehouse.transaction():
        sources = warehouse.read(SOURCES)
        listed = materialize_table(parse_source_urls(source_lists))
        unlisted = lookup(
            sources.dropna(subset="source_url"), listed, "source_url", "left_anti"
        )
        if get_known_size(listed) and get_known_size(
            retired := materialize_table(unlisted)
        ):

            def move_retired_rows(
                table: Table, target: Table, days: list[str] | None = None
            ) -> None:
                join_retired = partial(
                    lookup, warehouse.read(table, days), retired, "source_id"
                )
                run_in_parallel(
                    warehouse.spark,
                    partial(warehouse.append, target, join_retired("left_semi")),
                    partial(warehouse.replace, table, join_retired("left_anti"), days),
                )

            (max_retired_id,) = retired.selectExpr("max(source_id)").first()
            reserve_ids(
                warehouse, used_ids(warehouse)._replace(source_id=max_retired_id)
            )
            for table in (NEWS, ARCHIVED_NEWS):
                retired_counts = lookup(
                    refresh_counts(warehouse, table), retired, "source_id", "left_semi"
                )
                if days := collect_distinct_days(retired_counts, "item_day"):
                    move_retired_rows(table, RETIRED_NEWS, days)
            move_retired_rows(SOURCES, RETIRED_SOURCES)
        publish_mart(warehouse, as_of)
