"""Synthetic documents and assertion helpers for the corpus tests."""

from __future__ import annotations

from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import SPARK_TYPES, assert_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """score label spans ids n_tokens fingerprint size hash source_key copies row shard tile
    digest place position state key block target draw fold component node""".split()
_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
_RANDOM = Random(0)
VOCABULARY = [
    "".join(_RANDOM.choices(_SYLLABLES, k=_RANDOM.randint(1, 3))) for _ in range(2000)
]


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, k=num_words))


def documents(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    rows = [
        (n, text, "xx", f"s{n % 3}", len(text or "")) for n, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in (*CONFLICTING_COLUMNS, "a.b") if name not in df.columns
    ]
    return df.withColumns({name: lit("extra") for name in extra_columns})


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in every column, empty, blank and long texts, and duplicate rows/IDs."""
    long_text = generate_text(Random(1), 150_000)
    short_text = generate_text(Random(2), 40)
    return [
        (None, None, None, None, None),
        (None, short_text, "xx", "a", 1),
        (1, None, "xx", "a", None),
        (2, "", None, "a", 0),
        (3, " \t\r\n", "xx", None, 4),
        (4, long_text, "xx", "b", len(long_text)),
        (5, "a" * 300_000, "xx", "b", 300_000),
        (6, short_text, "xx", "é", 1),
        (6, short_text, "xx", "é", 1),
        (7, "one text", "xx", "", 8),
        (7, "two texts 😀\0", "xx", "", 12),
        (-(2**63), short_text.upper(), "xx", "a", 1),
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(make_edge_case_rows(), DOCUMENTS_SCHEMA).coalesce(2)
    )


def find_min_reachable_nodes(nodes, edges) -> dict:
    min_reachable = {node: node for node in nodes}
    while pending_edges := [
        (a, b) for a, b in edges if min_reachable[a] != min_reachable[b]
    ]:
        for a, b in pending_edges:
            min_reachable[a] = min_reachable[b] = min(
                min_reachable[a], min_reachable[b]
            )
    return min_reachable


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_leading_columns_match_sql(
    actual: DataFrame, sql: str, data_dir: str
) -> None:
    """Assert that the leading columns match the DuckDB query result in names, types and rows."""
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "conversations"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert actual.dtypes[: len(types)] == list(zip(result.columns, types))
        assert_rows(actual.select(*result.columns), result.fetchall())
