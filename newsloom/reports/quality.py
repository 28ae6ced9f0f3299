"""Data quality checks for integrity constraints that the warehouse does not enforce."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from newsloom.functions.expressions import aliased_exprs, timestamp_literal
from newsloom.operators.dedup import summarize_duplicates
from newsloom.operators.joins import lookup
from newsloom.schemas import ITEM_KEY, Table
from newsloom.sources.scratch import materialize

AUDIT_FINDINGS = Table("audit_findings", {"check_name": "string", "row_id": "bigint"})

# Table name -> check name -> SQL predicate that matches failing rows.
CHECKS = {
    "news": {
        "unknown_source": "known_source IS NULL",
        "unknown_category": "categ_id IS NOT NULL AND known_category IS NULL",
        "no_category": "categ_id IS NULL",
        "no_url": "nvl(item_url, '') = ''",
        "duplicate": "item_id > kept_item_id",
        "future": "item_date > as_of",
    },
    "categories": {
        "unknown_group": "categ_group_id IS NOT NULL AND known_group IS NULL",
        "repeated_name": "categ_id > first_id",
        "unused": "used IS NULL",
    },
    "sources": {"repeated_url": "source_id > first_id", "unused": "used IS NULL"},
}


def _with_match_flag(
    df: DataFrame, reference_df: DataFrame, join_key: str, flag_column: str
) -> DataFrame:
    return lookup(
        df,
        reference_df.selectExpr(join_key, f"true AS {flag_column}").distinct(),
        join_key,
    )


def _with_first_id(df: DataFrame, key: str, id_column: str) -> DataFrame:
    return lookup(
        df, df.groupBy(key).agg(*aliased_exprs(first_id=f"min({id_column})")), key
    )


def _find_check_failures(df: DataFrame, table: str, id_column: str) -> DataFrame:
    failure_exprs = [
        f"if({predicate}, '{table}_{name}', NULL)"
        for name, predicate in CHECKS[table].items()
    ]
    check_name = f"explode(array({', '.join(failure_exprs)})) AS check_name"
    return df.selectExpr(check_name, f"{id_column} AS row_id").dropna()


def audit_findings(
    news: DataFrame,
    sources: DataFrame,
    categories: DataFrame,
    groups: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Run all checks and return a ``check_name`` and ``row_id`` for each failure."""
    referenced_ids = materialize(news.select("source_id", "categ_id").distinct())
    items = news.selectExpr(
        "item_id",
        *ITEM_KEY,
        "source_id",
        "categ_id",
        f"{timestamp_literal(as_of)} AS as_of",
    )
    items = lookup(items, materialize(summarize_duplicates(news)), ITEM_KEY)
    items = _with_match_flag(items, sources, "source_id", "known_source")
    items = _with_match_flag(items, categories, "categ_id", "known_category")
    flagged_categories = _with_first_id(categories, "categ_name", "categ_id")
    flagged_categories = _with_match_flag(
        flagged_categories, groups, "categ_group_id", "known_group"
    )
    flagged_categories = _with_match_flag(
        flagged_categories, referenced_ids, "categ_id", "used"
    )
    flagged_sources = _with_first_id(sources, "source_url", "source_id")
    flagged_sources = _with_match_flag(
        flagged_sources, referenced_ids, "source_id", "used"
    )
    return (
        _find_check_failures(items, "news", "item_id")
        .unionByName(_find_check_failures(flagged_categories, "categories", "categ_id"))
        .unionByName(_find_check_failures(flagged_sources, "sources", "source_id"))
    )


def summarize_audit(findings: DataFrame, **tables: DataFrame) -> DataFrame:
    """Return one row per check, including passing checks. Pass the audited tables by name."""

    def build_table_checks(table: str) -> DataFrame:
        check_names = explode(lit([f"{table}_{name}" for name in CHECKS[table]]))
        row_count_df = tables[table].agg(*aliased_exprs(checked_rows="count(*)"))
        return row_count_df.select(check_names.alias("check_name"), "checked_rows")

    checks = reduce(DataFrame.unionByName, map(build_table_checks, tables))
    failure_counts = findings.groupBy("check_name").agg(
        *aliased_exprs(bad_rows="count(*)", first_bad_id="min(row_id)")
    )
    return checks.join(failure_counts, "check_name", "left").fillna(0, "bad_rows")


def build_duplicate_report(news: DataFrame) -> DataFrame:
    """Summarize what deduplication would remove, by the sources of the retained and dropped rows."""
    compare_columns = ["source_id", "item_title", "categ_id"]
    retained_items = materialize(summarize_duplicates(news, *compare_columns))
    return (
        lookup(
            news.select("item_id", *ITEM_KEY, *compare_columns),
            retained_items,
            ITEM_KEY,
            "inner",
        )
        .filter("item_id > kept_item_id")
        .groupBy(
            "kept_item_id", "kept_source_id", *aliased_exprs(lost_source_id="source_id")
        )
        .agg(
            *aliased_exprs(
                removed="count(*)",
                titles="count_if(NOT item_title <=> kept_item_title)",
                categories="count_if(NOT categ_id <=> kept_categ_id)",
            )
        )
        .groupBy("kept_source_id", "lost_source_id")
        .agg(
            *aliased_exprs(
                removed_rows="sum(removed)",
                articles="count(*)",
                most_copies="max(removed)",
                title_differs="sum(titles)",
                category_differs="sum(categories)",
            )
        )
    )
