"""The category mart: one row per reporting category, with two columns per source.

The mart is built from pre-aggregated *counts*: rows of ``categ_name``, ``source_id``, ``item_day``,
``item_count`` and ``count_24``. These are far smaller than the news table, and are pivoted to wide
format only in the final step.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, count, count_if, lit, when

from newsloom.functions.dates import is_recent, item_day
from newsloom.functions.expressions import aliased_exprs
from newsloom.functions.names import (
    to_column_token,
    mart_column_name,
    extract_source_token,
)
from newsloom.operators.enrich import with_category
from newsloom.operators.joins import lookup
from newsloom.operators.metrics import METRIC_EXPRESSIONS, WEEKDAY_COLUMNS
from newsloom.schemas import Table, quote_identifier
from newsloom.sources.scratch import (
    get_known_size,
    materialize_table,
    materialize_with_metrics,
)

MART_NAME = "categories_summary_view"


class SourceColumns(NamedTuple):
    """The mart column names for a source's all-time and last-24-hours item counts."""

    source_id: int
    total: str
    recent: str


SourceColumnsList = Sequence[SourceColumns]


def source_tokens(sources: DataFrame) -> DataFrame:
    """Assign each ``source_id`` a unique ``token`` for use in column names.

    On a collision, the source with the higher id gets ``_<source_id>`` appended until its token is unique.
    """
    tokens = sources.select("source_id", to_column_token("source_name").alias("token"))
    while True:
        token_counts = tokens.groupBy("token").agg(
            *aliased_exprs(holder="min(source_id)", claims="count(*)")
        )
        if not get_known_size(
            collisions := materialize_table(token_counts.filter("claims > 1"))
        ):
            return tokens
        tokens = lookup(tokens, collisions, "token").selectExpr(
            "source_id",
            "if(holder < source_id, concat(token, '_', source_id), token) AS token",
        )


def build_source_columns(tokens: DataFrame) -> list[SourceColumns]:
    """Return the mart's per-source column names, sorted by ascending source id."""
    column_names = tokens.select(
        "source_id", mart_column_name("token"), mart_column_name("token", True)
    )
    return sorted(map(SourceColumns._make, column_names.collect()))


def mart_columns(sources: SourceColumnsList = ()) -> list[str]:
    """Return the mart's column names for the given sources."""
    return [
        "categ_name",
        "total_count",
        *(source.total for source in sources),
        "total_count_24",
        *(source.recent for source in sources),
        "avg_count",
        "max_date",
        *WEEKDAY_COLUMNS,
    ]


def build_mart_table(columns: Iterable[str]) -> Table:
    """Build the mart's table definition from the given column names."""
    column_types = {"categ_name": "string", "max_date": "date"}
    return Table(
        MART_NAME, {name: column_types.get(name, "bigint") for name in columns}
    )


def detect_mart_drift(columns: Iterable[str], tokens: DataFrame) -> DataFrame:
    """Detect schema drift between the mart's columns and the current sources.

    Returns the ``source_id`` and ``status`` of every ``token`` found in either. The status is ``ok``
    if the source has both columns, ``missing`` if it lacks either, and ``stale`` if the mart has
    columns for a source that no longer exists.
    """
    column_names = pa.table({"column_name": pa.array(list(columns), pa.string())})
    mart_tokens = (
        tokens.sparkSession.createDataFrame(column_names)
        .groupBy(extract_source_token("column_name").alias("token"))
        .count()
        .filter("token IS NOT NULL")
    )
    status_expr = "CASE WHEN source_id IS NULL THEN 'stale' WHEN count = 2 THEN 'ok' ELSE 'missing' END"
    joined = tokens.join(mart_tokens, "token", "full")
    return joined.selectExpr("token", "source_id", f"{status_expr} AS status")


def get_drift_and_action(
    columns: Sequence[str] | None, tokens: DataFrame
) -> tuple[DataFrame, str]:
    """Materialize ``detect_mart_drift`` once and return it with its action (see ``choose_mart_action``)."""
    drift = detect_mart_drift(columns or (), tokens)
    materialized_drift, metrics = materialize_with_metrics(
        drift, faults="count_if(status <> 'ok')"
    )
    return materialized_drift, (
        "refresh" if columns and not metrics["faults"] else "recreate"
    )


def choose_mart_action(columns: Sequence[str] | None, tokens: DataFrame) -> str:
    """Return ``refresh`` if the mart exists and its columns match the sources, else ``recreate``."""
    return get_drift_and_action(columns, tokens)[1] if columns else "recreate"


def count_items(
    news: DataFrame, as_of: datetime, category_column: str = "categ_id"
) -> DataFrame:
    """Count items per category, source and day. This is the mart's only scan of the news table."""
    return news.groupBy(category_column, "source_id", item_day().alias("item_day")).agg(
        count("*").alias("item_count"), count_if(is_recent(as_of)).alias("count_24")
    )


def _stale_column_default(name: str) -> Column:
    """Return the default for a stale column: 0 for a per-source column, otherwise null."""
    is_source_column = extract_source_token(lit(name)).isNotNull()
    return when(is_source_column, lit(0).cast("bigint"))


def build_mart(
    counts: DataFrame, sources: SourceColumnsList, columns: Sequence[str] | None = None
) -> DataFrame:
    """Pivot counts into the mart, with two columns per source or with the given ``columns``.

    A source without columns contributes only to the totals, a column without a source is 0, and an
    unrecognised column is null. The null category has a null peak day and null weekday counts.
    """
    category = col("categ_name")
    day = col("item_day")
    source = col("source_id")
    subtotals = (
        counts.groupingSets(
            [[category, day], [category, source]], category, day, source
        )
        .agg(*aliased_exprs(item_count="sum(item_count)", count_24="sum(count_24)"))
        .selectExpr(
            "categ_name",
            "item_day",
            "if(source_id IS NULL, NULL, struct(source_id, struct(item_count, count_24))) AS part",
            "if(source_id IS NULL, item_count, NULL) AS item_count",
            "if(source_id IS NULL, count_24, NULL) AS count_24",
        )
    )
    source_ids = (
        f"from_json('{[source.source_id for source in sources]}', 'array<bigint>')"
    )
    source_order_map = f"map_from_arrays({source_ids}, array_repeat(0, {len(sources)}))"
    # map_zip_with matches keys by hash and keeps the first map's order; per-key lookups would each scan the map.
    counts_by_source = f"map_zip_with({source_order_map}, map_from_entries(collect_list(part)), (id, zero, p) -> p)"
    dense_arrays = ", ".join(
        f"transform(parts, p -> nvl(p.{c}, 0))" for c in ("item_count", "count_24")
    )
    metrics = (
        subtotals.groupBy("categ_name")
        .agg(
            *aliased_exprs(
                **METRIC_EXPRESSIONS, parts=f"map_values({counts_by_source})"
            )
        )
        .selectExpr(
            "categ_name",
            *METRIC_EXPRESSIONS,
            f"stack(1, {dense_arrays}) AS (total, recent)",
        )
    )
    exprs = {name: name for name in ("categ_name", *METRIC_EXPRESSIONS)}
    exprs |= {
        name: f"if(categ_name IS NULL, NULL, {name})"
        for name in ("max_date", *WEEKDAY_COLUMNS)
    }
    for index, (_, total, recent) in enumerate(sources):
        exprs |= {total: f"total[{index}]", recent: f"recent[{index}]"}
    output_columns = mart_columns(sources) if columns is None else columns
    return metrics.withColumns(
        {c: _stale_column_default(c) for c in output_columns if c not in exprs}
    ).selectExpr(
        *(
            f"{exprs.get(c, quote_identifier(c))} AS {quote_identifier(c)}"
            for c in output_columns
        )
    )


def category_summary(
    news: DataFrame,
    categories: DataFrame,
    groups: DataFrame,
    sources: SourceColumnsList,
    as_of: datetime,
) -> DataFrame:
    """Build the mart directly from the news table, as of the given refresh time."""
    return build_mart(
        with_category(count_items(news, as_of), categories, groups), sources
    )


def category_by_source(counts: DataFrame, sources: SourceColumnsList) -> DataFrame:
    """Return only the mart's all-time counts per source."""
    return build_mart(
        counts, sources, ["categ_name", *(source.total for source in sources)]
    )


def category_by_source_24h(counts: DataFrame, sources: SourceColumnsList) -> DataFrame:
    """Return only the mart's last-24-hours counts per source."""
    return build_mart(
        counts, sources, ["categ_name", *(source.recent for source in sources)]
    )


def unpivot_mart_by_source(mart: DataFrame, sources: SourceColumnsList) -> DataFrame:
    """Unpivot the mart to one row per category and ``source_id``, for consumers that need a fixed schema."""
    source_structs = ", ".join(
        f"({source_id}L, {total} AS a, {recent} AS b)"
        for source_id, total, recent in sources
    )
    array_type = (
        "array<struct<source_id:bigint, src_count:bigint, src_count_24:bigint>>"
    )
    return mart.selectExpr(
        "categ_name",
        f"inline(CAST(array({source_structs}) AS {array_type}))",
        *METRIC_EXPRESSIONS,
    )


def unpivot_mart_to_cells(mart: DataFrame) -> DataFrame:
    """Unpivot the mart to one string ``cell`` per category and column, for export and comparison."""
    names = [name for name in mart.columns if name != "categ_name"]
    as_text = mart.selectExpr(
        "categ_name",
        *(f"string({quote_identifier(c)}) AS {quote_identifier(c)}" for c in names),
    )
    position = array_position(lit(mart.columns), col("column_name"))
    return as_text.unpivot("categ_name", None, "column_name", "cell").select(
        "categ_name", "column_name", position.alias("column_no"), "cell"
    )
