"""Source and category dimensions: resolving natural keys, adding rows and merging duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, lit, regexp_extract_all

from newsloom.functions.expressions import aliased_exprs
from newsloom.functions.names import source_name
from newsloom.operators.joins import lookup
from newsloom.operators.ordering import surrogate_keys


def parse_source_urls(source_lists: DataFrame) -> DataFrame:
    """Extract the distinct URLs from manually entered, whitespace-separated lists."""
    urls = regexp_extract_all("list_text", lit(r"(?U)\S+"), 0)
    return source_lists.select(explode(urls).alias("source_url")).distinct()


def get_current_ids(
    dimension: DataFrame, natural_key: str, id_column: str
) -> DataFrame:
    """Return the id of each natural key, taking the highest if the key is duplicated."""
    with_keys = dimension.filter(f"{natural_key} IS NOT NULL")
    return with_keys.groupBy(natural_key).agg(F.max(id_column).alias(id_column))


def lookup_surrogate_key(
    df: DataFrame, dimension: DataFrame, natural_key: str, id_column: str
) -> DataFrame:
    """Add each row's surrogate key; null if its natural key is null or unknown."""
    return lookup(df, get_current_ids(dimension, natural_key, id_column), natural_key)


def with_dimension_ids(
    entries: DataFrame, sources: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add the ``source_id`` and ``categ_id`` foreign keys and a null ``author_id`` to entries."""
    with_source_id = lookup_surrogate_key(entries, sources, "source_url", "source_id")
    return lookup_surrogate_key(
        with_source_id, categories, "categ_name", "categ_id"
    ).selectExpr("*", "CAST(NULL AS BIGINT) AS author_id")


def find_new_keys(df: DataFrame, dimension: DataFrame, natural_key: str) -> DataFrame:
    """Return the distinct non-null natural keys in ``df`` that are missing from the dimension."""
    return (
        df.select(natural_key)
        .filter(f"{natural_key} IS NOT NULL")
        .distinct()
        .join(dimension, natural_key, "left_anti")
    )


def _assign_ids(
    new_keys: DataFrame, dimension: DataFrame, id_column: str, after_id: int
) -> DataFrame:
    (max_id,) = dimension.agg(F.max(id_column)).first()
    return surrogate_keys(
        new_keys, id_column, new_keys.columns, after=max(max_id or 0, after_id)
    )


def build_new_sources(
    urls: DataFrame, sources: DataFrame, after_id: int = 0
) -> DataFrame:
    """Build ``sources`` rows for new URLs, with ids greater than ``after_id`` and all existing ids."""
    with_ids = _assign_ids(urls, sources, "source_id", after_id)
    return with_ids.withColumn("source_name", source_name("source_url"))


def build_new_categories(
    names: DataFrame, categories: DataFrame, after_id: int = 0
) -> DataFrame:
    """Build ungrouped ``categories`` rows for new names, assigning ids as in ``build_new_sources``."""
    with_ids = _assign_ids(names, categories, "categ_id", after_id)
    return with_ids.selectExpr(
        "categ_id", "CAST(NULL AS BIGINT) AS categ_group_id", "categ_name"
    )


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each category, breaking ties by the highest ``edit_id``."""
    latest_edit = aliased_exprs(edit="max(struct(edited_at, edit_id, categ_group_id))")
    return edits.groupBy("categ_id").agg(*latest_edit).select("categ_id", "edit.*")


def regrouped(categories: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each category's latest group edit. An edit with a null group clears the assignment."""
    latest_edits = get_latest_edits(edits).withColumnRenamed(
        "categ_group_id", "new_group_id"
    )
    return categories.join(latest_edits, "categ_id", "left").selectExpr(
        "categ_id",
        "if(edit_id IS NULL, categ_group_id, new_group_id) AS categ_group_id",
        "categ_name",
    )


def build_id_mapping(
    dimension: DataFrame, natural_key: str, id_column: str
) -> DataFrame:
    """Map each superseded ``old_id`` to ``new_id``, the highest id with the same natural key."""
    current_ids = get_current_ids(dimension, natural_key, id_column).withColumnRenamed(
        id_column, "new_id"
    )
    return (
        lookup(dimension, current_ids, natural_key, "inner")
        .filter(f"{id_column} <> new_id")
        .selectExpr(f"{id_column} AS old_id", "new_id")
    )


def remap_ids(df: DataFrame, id_column: str, id_mapping: DataFrame) -> DataFrame:
    """Replace each id found in ``id_mapping`` with its ``new_id``, leaving other ids unchanged."""
    joined = lookup(
        df, id_mapping.selectExpr(f"old_id AS {id_column}", "new_id"), id_column
    )
    return joined.withColumn(id_column, coalesce("new_id", id_column)).drop("new_id")
