"""Tests for the generic operators on skewed keys, long graph chains and large-table code paths."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from newsloom.operators import graph, joins, ordering
from newsloom.sources import files
from newsloom.sources.scratch import materialize, materialize_table
from tests import brute_force
from tests.compare import assert_rows


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share a hot key and some have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 > 0 THEN string(id % 500) END AS key"
    return spark.range(6000).selectExpr(key_expr, "id")


def get_max_hot_key_share(joined_df):
    """Return the largest fraction of the hot key's rows in any single partition."""
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    partition_counts = Counter(row.task for row in rows if row.key == "hot")
    return max(partition_counts.values()) / partition_counts.total()


@pytest.fixture
def shuffled(monkeypatch, settings):
    """Force shuffle joins and lower the AQE size thresholds so small partitions count as skewed."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_shuffled_lookup_matches_plain_join(spark, skewed, shuffled, how):
    key_expr = "CASE id WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id) END AS key"
    table = spark.range(300).selectExpr(key_expr, "id AS value")
    assert_rows(
        joins.lookup(skewed, table, "key", how),
        skewed.join(table, "key", how).collect(),
    )


def test_lookup_broadcasts_only_small_tables(skewed, monkeypatch, settings, capsys):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = materialize(skewed.groupBy("key").count())
    joins.lookup(skewed, table, "key").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    joins.lookup(skewed, table, "key").explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize("how", ["left", "left_semi"])
def test_hot_key_is_split_when_join_key_is_only_column(spark, shuffled, how):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 300 > 0, 'hot', string(id)) AS key"
    )
    assert (
        get_max_hot_key_share(joins.lookup(df, materialize(df.distinct()), "key", how))
        < 1 / 3
    )


def test_lookup_does_not_eagerly_evaluate_left_side(spark, shuffled):
    df = spark.range(10).selectExpr("string(raise_error('computed')) AS key")
    table = materialize(spark.range(100).selectExpr("string(id) AS key"))
    assert joins.lookup(df, table, "key").columns == ["key"]


def test_salted_join_splits_hot_key_using_known_counts(skewed, monkeypatch, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    key_counts = materialize(skewed.groupBy("key").count())
    joined_df = joins.salted_join(skewed, key_counts, "key", "count", "id")
    assert_rows(joined_df, skewed.join(key_counts, "key").collect())
    assert get_max_hot_key_share(joined_df) < 1 / 3


@pytest.mark.parametrize(("rows", "length"), [(50_000, 2000), (5000, 100_000)])
def test_small_files_with_large_uncompressed_size_are_not_broadcast(
    spark, rows, length
):
    table = materialize(
        spark.range(0, rows, 1, 1).selectExpr("id", f"repeat('x', {length}) AS t")
    )
    assert files.get_input_size(table, 2**20) < 20 * rows
    assert not joins.fits_broadcast(table)
    assert not joins.fits_broadcast(materialize_table(table))
    assert joins.fits_broadcast(table.select("id"))


def test_size_estimate_is_refreshed_when_files_change(spark, tmp_path):
    path = str(tmp_path / "table")
    for length, should_fit in ((1, True), (100_000, False)):
        spark.range(500).selectExpr(f"repeat('x', {length}) AS t").write.parquet(
            path, "overwrite"
        )
        assert joins.fits_broadcast(spark.read.parquet(path)) == should_fit


def test_surrogate_keys_are_consecutive_across_partitions(spark, skewed, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    keyed_df = ordering.surrogate_keys(
        skewed.repartition(5), "number", ["id"], after=2**40
    )
    assert len(keyed_df.inputFiles()) > 1
    assert_rows(
        keyed_df.select("id", "number"), [(n, 2**40 + 1 + n) for n in range(6000)]
    )
    assert ordering.surrogate_keys(skewed.limit(0), "number", ["id"]).isEmpty()


def test_with_neighbours_matches_window_partitioned_by_key(skewed):
    df = skewed.dropna()
    actual = ordering.with_neighbours(df, "key", "id", expr("id div 700"), [])
    window = "OVER (PARTITION BY key ORDER BY id)"
    functions = ("row_number()", "lag(id)", "lead(id)")
    expected = df.selectExpr("id", *(f"{function} {window}" for function in functions))
    assert_rows(
        actual.selectExpr("id", "position", "previous.id", "next.id"),
        expected.collect(),
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    nodes = Random(1).sample(range(10_000), 1000)
    star_edges = [(nodes[500], leaf) for leaf in nodes[501:998]]
    edges = [*pairwise(nodes[:500]), *star_edges, tuple(nodes[998:])]
    components = graph.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    labels = dict(components.collect())
    for node, members in brute_force.find_connected_components(nodes, edges).items():
        assert {other for other in nodes if labels[other] == labels[node]} == members


def test_forest_roots_of_long_chain_with_high_fanout_parent(spark):
    edges = [(n, n - 1) for n in range(1, 70)] + [(n, 33) for n in range(100, 400)]
    actual = graph.find_forest_roots(
        spark.createDataFrame(edges, "node long, parent long")
    )
    expected = [(node, 0, parent + 1) for node, parent in edges]
    assert_rows(actual.select("node", "root", "depth"), expected)


def test_cooccurrence_counts_for_groups_spanning_multiple_tiles(spark, monkeypatch):
    monkeypatch.setattr(graph, "MEMBERS_PER_TILE", 3)
    groups = [list(range(8)), [1, 2], [1, 2], [2, 5, 7], [4], []]
    pairs = graph.count_cooccurrences(
        spark.createDataFrame([(g,) for g in groups], "members array<int>")
    )
    expected = Counter(pair for members in groups for pair in combinations(members, 2))
    assert_rows(
        pairs.groupBy("a", "b").sum("groups"),
        [(*pair, n) for pair, n in expected.items()],
    )


def test_page_rank_with_cycle_and_dangling_nodes(spark):
    edges = [(0, 1, 1), (1, 2, 1), (2, 0, 1), (2, 4, 3), (3, 0, 5)]
    weights = np.zeros((6, 6))
    for src, dst, weight in edges:
        weights[dst, src] = weight
    weights[:, 4:] = 1
    ranks = np.linalg.solve(
        np.eye(6) - 0.85 * weights / weights.sum(axis=0), np.full(6, 0.15 / 6)
    )
    edges_df = spark.createDataFrame(edges, "giver long, taker long, weight long")
    assert_rows(
        graph.page_rank(spark.range(6).toDF("node"), edges_df),
        enumerate(ranks.tolist()),
    )


def test_sparse_and_dense_poll_ids_form_same_blocks(spark):
    def get_block_sizes(gap):
        polls = spark.range(2000).selectExpr(f"id div 2 * {gap} AS poll_id")
        return sorted(
            ordering.with_poll_block(polls).groupBy("block").count().collect()
        )

    assert get_block_sizes(1) == get_block_sizes(300) and len(get_block_sizes(300)) == 4
