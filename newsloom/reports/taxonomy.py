"""Reports that support manual category grouping: near-duplicate names and co-occurring categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from newsloom.functions.expressions import aliased_exprs
from newsloom.functions.text import normalize_text
from newsloom.operators.graph import count_cooccurrences, with_component
from newsloom.operators.joins import lookup
from newsloom.schemas import ITEM_KEY
from newsloom.sources.scratch import materialize

# Two categories are linked if they share at least LINK_MIN_ARTICLES articles and at least
# 1 / LINK_THRESHOLD_DENOMINATOR of the less frequent category's articles.
LINK_MIN_ARTICLES = 3
LINK_THRESHOLD_DENOMINATOR = 3


def find_name_variants(categories: DataFrame, news: DataFrame) -> DataFrame:
    """Find categories whose names match after normalizing case, whitespace and Unicode composition.

    In each set of variants, the category with the most items is the main one. The suggested group
    comes from the category with the most items among those that have a group.
    """
    # Spark has no built-in Unicode normalization.
    normalize_nfc = pandas_udf(lambda names: names.str.normalize("NFC"), "string")
    normalized_categories = materialize(
        categories.where("categ_name IS NOT NULL")
        .withColumn("plain_name", normalize_text(normalize_nfc("categ_name")))
        .join(
            news.groupBy("categ_id").agg(*aliased_exprs(item_count="count(*)")),
            "categ_id",
            "left",
        )
        .fillna(0, "item_count")
    )
    sort_key = "struct(-item_count, categ_id)"
    variant_sets = (
        normalized_categories.groupBy("plain_name")
        .agg(
            *aliased_exprs(
                variants="count(*)",
                main_categ_id=f"min_by(categ_id, {sort_key})",
                suggested_group_id=f"min_by(categ_group_id, nvl2(categ_group_id, {sort_key}, NULL))",
                groups_conflict="nvl(min(categ_group_id) < max(categ_group_id), false)",
            )
        )
        .where("variants > 1")
        .drop("variants")
    )
    return lookup(normalized_categories, variant_sets, "plain_name", "inner").select(
        "categ_id", "categ_name", "plain_name", "item_count", *variant_sets.columns[1:]
    )


def _get_article_categories(feed_entries: DataFrame) -> DataFrame:
    """Collect each article's sorted, distinct category names from all polls and feeds as ``members``."""
    return materialize(
        feed_entries.where("item_url IS NOT NULL AND item_date IS NOT NULL")
        .selectExpr(*ITEM_KEY, "explode(categ_names) AS name")
        .where("name <> ''")
        .distinct()
        .groupBy(*ITEM_KEY)
        .agg(*aliased_exprs(members="sort_array(collect_list(name))"))
        .select("members")
    )


def _count_category_articles(articles: DataFrame) -> DataFrame:
    category_names = articles.selectExpr("explode(members) AS categ_name")
    return materialize(
        category_names.groupBy("categ_name").agg(
            *aliased_exprs(article_count="count(*)")
        )
    )


def _build_category_pairs(articles: DataFrame, category_counts: DataFrame) -> DataFrame:
    pairs = (
        count_cooccurrences(articles)
        .groupBy(*aliased_exprs(name_a="a", name_b="b"))
        .agg(*aliased_exprs(together="sum(groups)"))
    )
    for side in ("a", "b"):
        pairs = lookup(
            pairs, category_counts.toDF(f"name_{side}", f"count_{side}"), f"name_{side}"
        )
    jaccard = "together / (count_a + count_b - together) AS jaccard"
    return pairs.selectExpr(
        "name_a", "name_b", "together", "count_a", "count_b", jaccard
    )


def compute_cooccurrence(feed_entries: DataFrame) -> DataFrame:
    """Count the articles shared by each pair of categories, using all categories of every entry."""
    articles = _get_article_categories(feed_entries)
    return _build_category_pairs(articles, _count_category_articles(articles))


def find_category_families(feed_entries: DataFrame) -> DataFrame:
    """Suggest groups from the connected components of frequently co-occurring categories."""
    articles = _get_article_categories(feed_entries)
    category_counts = _count_category_articles(articles)
    edges = (
        _build_category_pairs(articles, category_counts)
        .where(f"together >= {LINK_MIN_ARTICLES}")
        .where(f"together * {LINK_THRESHOLD_DENOMINATOR} >= least(count_a, count_b)")
        .selectExpr("name_a AS a", "name_b AS b")
    )
    members = materialize(with_component(category_counts, "categ_name", edges))
    component_summary = members.groupBy("component").agg(
        *aliased_exprs(
            family_name="min_by(categ_name, struct(-article_count, categ_name))",
            family_size="count(*)",
        )
    )
    return lookup(members, component_summary, "component").drop("component")
