"""Check the physical plans of the core queries for properties that affect performance at scale."""

import re

import pytest

from newsloom.operators import enrich, feeds, mart
from newsloom.plans import categories
from newsloom.schemas import CATEGORIES, CATEGORY_GROUPS, NEWS, PAYLOADS
from newsloom.sources.export import read_tables, table_scan
from newsloom.sources.scratch import materialize
from tests.odd_tables import NOON


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_mart_scans_news_once_with_column_pruning(spark, odd, plan_of):
    tables = read_tables(spark, odd, NEWS, CATEGORIES, CATEGORY_GROUPS)
    plan = plan_of(
        mart.category_summary(*tables, [mart.SourceColumns(1, "a", "a_24")], NOON)
    )
    news_scans = [
        scan for scan in re.findall("ReadSchema: (.*)", plan) if "item_date" in scan
    ]
    assert news_scans == [
        "struct<item_date:timestamp_ntz,source_id:bigint,categ_id:bigint>"
    ]
    assert "Window" not in plan


def test_deduplication_uses_partial_aggregation_and_prunes_text_columns(
    spark, odd, plan_of
):
    plan = plan_of(categories.category_trending(spark, odd))
    assert (
        "partial_min_by" in plan and "Window" not in plan and "item_title" not in plan
    )


def test_entries_are_parsed_once_without_python_udfs(spark, odd, plan_of):
    plan = plan_of(feeds.feed_parse(table_scan(spark, odd, PAYLOADS)))
    # One parser for RSS and one for Atom; each entry goes through only one of them.
    assert plan.count("from_xml(") == 2
    assert "Python" not in plan


def test_only_duplicate_snapshot_bodies_are_shuffled(spark, odd):
    def get_shuffle_plan(payloads):
        plan = (
            feeds.feed_parse(payloads)._jdf.queryExecution().executedPlan().toString()
        )
        return plan.partition("Exchange hashpartitioning")[2]

    payloads = table_scan(spark, odd, PAYLOADS)
    assert "LeftSemi" in get_shuffle_plan(
        payloads
    ) and "LeftAnti" not in get_shuffle_plan(payloads)
    assert not get_shuffle_plan(materialize(payloads.distinct()))


def test_24_hour_filter_is_pushed_down_to_scan(spark, odd, plan_of):
    plan = plan_of(enrich.filter_last_24h(table_scan(spark, odd, NEWS), NOON))
    assert "GreaterThan(item_date" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, odd, plan_of):
    assert "10, Partial" in plan_of(categories.latest_headlines(spark, odd))
