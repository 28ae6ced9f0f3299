"""Table maintenance: deduplication, manual category groups and dimension consolidation."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from newsloom.functions.expressions import aliased_exprs
from newsloom.jobs.publish import publish_mart
from newsloom.operators.dedup import summarize_duplicates
from newsloom.operators.dimensions import (
    get_latest_edits,
    build_id_mapping,
    regrouped,
    remap_ids,
)
from newsloom.operators.joins import lookup
from newsloom.schemas import (
    ARCHIVED_NEWS,
    CATEGORIES,
    CATEGORY_EDITS,
    CATEGORY_GROUPS,
    GROUP_CHANGES,
    ITEM_KEY,
    ITEM_TABLES,
    NEWS,
    SOURCES,
    Table,
)
from newsloom.session import run_in_parallel
from newsloom.sources.scratch import (
    get_known_size,
    materialize,
    materialize_table_with_metrics,
)
from newsloom.sources.warehouse import (
    Warehouse,
    build_day_list_expr,
    collect_distinct_days,
)

REJECTED_EDITS = Table("rejected_edits", CATEGORY_EDITS.columns)
APPLIED_EDITS = Table("applied_edits", CATEGORY_EDITS.columns)
APPLIED_GROUP_CHANGES = Table("applied_group_changes", GROUP_CHANGES.columns)
ID_MERGES = Table(
    "id_merges", {"table_name": "string", "old_id": "bigint", "new_id": "bigint"}
)


def mark_deduplicated(warehouse: Warehouse) -> None:
    """Advance the bookmark so that ``remove_duplicates`` skips the news written so far."""
    warehouse.set_bookmark("deduplicated", warehouse.last_write)


def remove_duplicates(warehouse: Warehouse) -> bool:
    """Deduplicate live and archived items, and return whether any duplicates were found.

    The first stored copy is kept. Duplicates share a date, so only days written since the last run
    are scanned, and a table's day is rewritten only if it has rows to delete. The scan does not
    read titles or descriptions.
    """
    with warehouse.transaction():
        bookmark = warehouse.bookmark("deduplicated", 0)
        changed_days = {
            day for table in ITEM_TABLES for day in warehouse.periods(table, bookmark)
        }
        if not changed_days:
            return False
        table_names = [table.name for table in ITEM_TABLES]
        live_df, archived_df = (
            warehouse.read(table, changed_days).withColumn("home", lit(table.name))
            for table in ITEM_TABLES
        )
        max_id_exprs = {
            f"last_in_{t}": f"max(if(home = '{t}', item_id, NULL))" for t in table_names
        }
        duplicates_df, affected_days = materialize_table_with_metrics(
            summarize_duplicates(live_df.union(archived_df), **max_id_exprs),
            **{
                t: build_day_list_expr(
                    f"if(last_in_{t} > kept_item_id, item_date, NULL)"
                )
                for t in table_names
            },
        )
        for table in ITEM_TABLES:
            if days := affected_days[table.name].split():
                items_df = lookup(warehouse.read(table, days), duplicates_df, ITEM_KEY)
                warehouse.replace(
                    table, items_df.filter("nvl(item_id = kept_item_id, true)"), days
                )
        mark_deduplicated(warehouse)
    return bool(get_known_size(duplicates_df))


def mart_maintenance(warehouse: Warehouse, as_of: datetime) -> str:
    """Run post-load maintenance: remove duplicates, then recreate or refresh the mart."""
    with warehouse.transaction():
        remove_duplicates(warehouse)
        return publish_mart(warehouse, as_of)


def group_upsert(warehouse: Warehouse, groups: DataFrame) -> None:
    """Upsert manually defined reporting groups by ``categ_group_id``."""
    with warehouse.transaction():
        unchanged_df = warehouse.read(CATEGORY_GROUPS).join(
            groups, "categ_group_id", "left_anti"
        )
        warehouse.replace(CATEGORY_GROUPS, unchanged_df.unionByName(groups))


def merge_group_changes(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert groups from ``GROUP_CHANGES`` rows, which may be duplicated or out of order.

    Each group's latest change is kept in ``applied_group_changes``, and only a later one has any
    effect. Changes with a null group id are dropped so that they cannot fail a running job.
    """
    with warehouse.transaction():
        applied_df = warehouse.read(APPLIED_GROUP_CHANGES)
        latest_df = materialize(
            changes.dropna(subset="categ_group_id")
            .unionByName(applied_df)
            .groupBy("categ_group_id")
            .agg(*aliased_exprs(change="max(struct(changed_at, categ_group_name))"))
            .select("categ_group_id", "change.categ_group_name", "change.changed_at")
        )
        run_in_parallel(
            warehouse.spark,
            partial(
                group_upsert,
                warehouse,
                latest_df.subtract(applied_df).drop("changed_at"),
            ),
            partial(warehouse.replace, APPLIED_GROUP_CHANGES, latest_df),
        )


def merge_edits(
    warehouse: Warehouse, edits: DataFrame, editable: DataFrame | None = None
) -> None:
    """Merge manual group assignments into categories. Edits may arrive out of order.

    Each category's latest edit is kept in ``applied_edits``, so an older one never overrides it.
    Edits to categories that are unknown, or missing from ``editable`` when it is provided, are
    written to ``rejected_edits``.
    """
    with warehouse.transaction():
        categories_df = warehouse.read(CATEGORIES)
        join_edits = partial(
            lookup, edits, categories_df if editable is None else editable, "categ_id"
        )
        rejected_df = join_edits("left_anti").dropDuplicates(["edit_id"])
        newly_rejected_df = rejected_df.join(
            warehouse.read(REJECTED_EDITS), "edit_id", "left_anti"
        )
        accepted_df = join_edits("left_semi").unionByName(warehouse.read(APPLIED_EDITS))
        run_in_parallel(
            warehouse.spark,
            partial(warehouse.append, REJECTED_EDITS, newly_rejected_df),
            partial(warehouse.replace, APPLIED_EDITS, get_latest_edits(accepted_df)),
            partial(
                warehouse.replace, CATEGORIES, regrouped(categories_df, accepted_df)
            ),
        )


def regroup_categories(warehouse: Warehouse, edits: DataFrame, as_of: datetime) -> None:
    """Merge manual group assignments into categories and republish all history with them."""
    with warehouse.transaction():
        merge_edits(warehouse, edits)
        publish_mart(warehouse, as_of)


def consolidate_dimensions(warehouse: Warehouse) -> None:
    """Deduplicate sources by URL and categories by name, and update the news foreign keys.

    The highest id is kept because loads use it. A merged category takes the non-null group with
    the highest category id. ``id_merges`` records the mapping from old ids to new ids.
    """
    with warehouse.transaction():
        sources_df = warehouse.read(SOURCES)
        categories_df = warehouse.read(CATEGORIES)
        source_map_df = build_id_mapping(sources_df, "source_url", "source_id")
        categ_map_df = build_id_mapping(categories_df, "categ_name", "categ_id")
        merges_df = materialize(
            source_map_df.selectExpr(
                f"'{SOURCES.name}' AS table_name", "*"
            ).unionByName(
                categ_map_df.selectExpr(f"'{CATEGORIES.name}' AS table_name", "*")
            )
        )
        warehouse.create(ID_MERGES)
        if merges_df.isEmpty():
            return
        source_map_df = merges_df.filter(f"table_name = '{SOURCES.name}'")
        categ_map_df = merges_df.filter(f"table_name = '{CATEGORIES.name}'")

        def remap_keys(df: DataFrame) -> DataFrame:
            return remap_ids(
                remap_ids(df, "source_id", source_map_df), "categ_id", categ_map_df
            )

        def update_foreign_keys(table: Table) -> None:
            news_df = warehouse.read(table).selectExpr(
                "*", "struct(source_id, categ_id) AS given"
            )
            if days := collect_distinct_days(
                remap_keys(news_df).filter("given <> struct(source_id, categ_id)")
            ):
                warehouse.replace(table, remap_keys(warehouse.read(table, days)), days)

        old_ids_df = source_map_df.selectExpr("old_id AS source_id")
        group_id_expr = (
            "max_by(categ_group_id, if(categ_group_id IS NULL, NULL, given_id))"
        )
        merged_categories_df = (
            remap_ids(
                categories_df.selectExpr("*", "categ_id AS given_id"),
                "categ_id",
                categ_map_df,
            )
            .groupBy("categ_id", "categ_name")
            .agg(*aliased_exprs(categ_group_id=group_id_expr))
        )
        run_in_parallel(
            warehouse.spark,
            partial(update_foreign_keys, NEWS),
            partial(update_foreign_keys, ARCHIVED_NEWS),
            partial(
                warehouse.replace,
                SOURCES,
                sources_df.join(old_ids_df, "source_id", "left_anti"),
            ),
            partial(warehouse.replace, CATEGORIES, merged_categories_df),
            partial(warehouse.append, ID_MERGES, merges_df),
        )
