"""Tests for NN-descent embedding deduplication against a brute-force all-pairs baseline."""

import numpy as np
import pytest

from newsloom.llm import embedding_dedup, plans, plans_sql
from newsloom.llm.embedding_dedup import find_near_duplicates
from newsloom.llm.neighbours import NNDescentConfig, descend
from newsloom.llm.recall import draw_audit_sample
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_leading_columns_match_sql,
    find_min_reachable_nodes,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def table(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)


def compute_exact_adjacency(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (normalized @ normalized.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def generate_cluster(rng, size, noise, centre=None):
    centre = rng.normal(size=32) if centre is None else centre
    return centre + noise * rng.normal(size=(size, 32))


def test_pairs_dense_clusters_and_exact_duplicates_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 64)
    rng = np.random.default_rng(1)
    # Two tight clusters linked to each other, each large enough to fill its members' neighbour lists.
    adjacent_clusters = [
        generate_cluster(rng, 60, 0.001, centre)
        for centre in generate_cluster(rng, 2, 0.2)
    ]
    vectors = np.concatenate(
        [
            rng.normal(size=(800, 32)),
            *(generate_cluster(rng, 2, 0.25) for _ in range(60)),
            generate_cluster(rng, 300, 0.02),
            generate_cluster(rng, 150, 0.16),
            np.repeat(generate_cluster(rng, 100, 0.33), 3, axis=0),
            *adjacent_clusters,
        ]
    )
    rng.shuffle(vectors)
    adjacency = compute_exact_adjacency(vectors)
    component_ids = find_min_reachable_nodes(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    result = find_near_duplicates(table(spark, vectors))
    assert_rows(
        result.vectors,
        [(n, int(adjacency[n].sum()), c, n == c) for n, c in component_ids.items()],
    )
    assert result.recall.audited == 1 and result.recall.planted >= 0.98
    links = result.links.collect()
    assert (
        all(adjacency[a, b] for a, b, _ in links) and len(links) < adjacency.sum() / 4
    )


def test_tile_pruning_preserves_exact_link_counts_on_long_chain(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE_VECTORS", 32)
    # Interpolate between consecutive basis vectors to form a chain spanning 50 tiles.
    chain = np.maximum(1 - np.abs(np.linspace(0, 7, 1600)[:, None] - np.arange(8)), 0)
    np.random.default_rng(7).shuffle(chain)
    columns = ("vec_id AS node", "0L AS component", "2L AS copies", "embedding")
    tiled = embedding_dedup.tile_components(
        table(spark, chain).selectExpr(*columns), 0.9
    )
    expected = list(
        enumerate((2 * compute_exact_adjacency(chain).sum(axis=1)).tolist())
    )
    assert_rows(embedding_dedup.count_partners(tiled, 0.9), expected)
    assert embedding_dedup.find_candidate_tile_pairs(tiled, 0.9).count() < 0.5 * (
        50 * 51 / 2
    )


def test_descent_improves_initial_recall_and_grows_full_neighbour_lists(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 6))
    nodes_df = table(spark, vectors).selectExpr(
        "vec_id AS node", "vec_id AS component", "embedding"
    )

    def find_links(steps):
        # With leaves this small, NN-descent needs longer neighbour lists than at the usual leaf size.
        weak_config = NNDescentConfig(
            neighbours=10, trees=3, leaf_size=4, max_steps=steps
        )
        return descend(nodes_df, None, 0.9, weak_config, seed=0)[0].filter(
            "cosine >= 0.9"
        )

    exact_link_count = compute_exact_adjacency(vectors).sum()
    refined_df = find_links(6)
    assert (
        find_links(0).count() < 0.4 * exact_link_count
        and refined_df.count() > 0.9 * exact_link_count
    )
    assert refined_df.groupBy("node").count().filter("count > 10").count() > 0


def test_audit_detects_low_recall(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([generate_cluster(rng, 2, 0.25) for _ in range(500)])
    weak_config = NNDescentConfig(trees=1, leaf_size=4, max_steps=0)
    with pytest.raises(embedding_dedup.LowRecallError):
        find_near_duplicates(table(spark, vectors), descent=weak_config, max_searches=1)
    result = find_near_duplicates(
        table(spark, vectors), descent=weak_config, min_recall=0
    )
    exact_link_count = compute_exact_adjacency(vectors)[::20].sum()
    recall = (
        sum(row.n_links for row in result.vectors.filter("vec_id % 20 = 0").collect())
        / exact_link_count
    )
    assert (
        result.recall[:2] == pytest.approx((recall, exact_link_count)) and recall < 0.9
    )


def test_finds_rare_duplicates_when_audit_queries_have_few_links(spark):
    rng = np.random.default_rng(4)
    pairs = [generate_cluster(rng, 2, 0.25) for _ in range(15)]
    vectors = np.concatenate([rng.normal(size=(2000, 32)), *pairs])
    weak_config = NNDescentConfig(trees=2, leaf_size=64, max_steps=0)
    result = find_near_duplicates(table(spark, vectors), descent=weak_config)
    expected_degrees = compute_exact_adjacency(vectors).sum(axis=1).tolist()
    assert_rows(
        result.vectors.select("vec_id", "n_links"), list(enumerate(expected_degrees))
    )
    assert result.recall.links <= 2 and result.recall.planted >= 0.98


def test_recall_is_null_when_there_are_no_links(spark, tmp_path):
    table(spark, np.eye(8)).write.parquet(f"{tmp_path}/embeddings.parquet")
    result_df = plans.embedding_duplicates(spark, str(tmp_path)).select(
        "n_links", "audited_recall"
    )
    assert_rows(result_df, [(0, None)] * 8)
    assert dict(result_df.dtypes)["audited_recall"] == "double"


def test_audit_sample_is_bounded_and_probes_are_just_above_threshold(spark):
    vectors = np.random.default_rng(5).normal(size=(3000, 32))
    audit = draw_audit_sample(
        table(spark, vectors).toDF("node", "embedding"), 0.9, size=100
    )
    assert [row.node % 20 for row in audit.queries.collect()] == [0] * 100
    probes = np.array([row.embedding for row in audit.probes.collect()])
    max_cosines = (probes @ (vectors.T / np.linalg.norm(vectors, axis=1))).max(axis=1)
    assert len(probes) == 25 and ((0.9 < max_cosines) & (max_cosines < 0.905)).all()


def test_report_similarity_threshold_is_inclusive(spark, tmp_path):
    # Cosine similarity to the first vector is exactly 0.9 for the second and just below for the third.
    vectors = np.array(
        [[1, 0, 0, 0], [9, 3, 3, 1], [9, -3, -3, -1.000001], [2, 0, 0, 0.0]]
    )
    table(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = plans.embedding_duplicates(spark, str(tmp_path)).collect()
    expected = [(0, 2, 0, True), (1, 2, 0, False), (2, 0, 2, True), (3, 2, 0, False)]
    assert_rows([row[:4] for row in rows], expected)


def test_search_count_grows_with_table_size_regardless_of_audit(spark, monkeypatch):
    search_counts = []

    def descend_spy(nodes, graph, threshold, descent, seed):
        search_counts[-1] += 1
        return descend(nodes, graph, threshold, descent, seed)

    monkeypatch.setattr(embedding_dedup, "descend", descend_spy)
    rng = np.random.default_rng(6)
    config = NNDescentConfig(leaf_size=32, max_steps=0)
    for n_pairs in (250, 1500):
        vectors = np.concatenate(
            [generate_cluster(rng, 2, 0.001) for _ in range(n_pairs)]
        )
        search_counts.append(0)
        find_near_duplicates(table(spark, vectors), descent=config, audit_size=0)
    assert search_counts == [1, 2]


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    rows = [(10 + n, vector) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1e300, 1e299]), (3, [1e-300, 0.0])]
    rows += [(4, [1.0, 0.0, 0.0]), (5, [-1.0, 0.0]), (5, None), (None, [1.0, 0.0])]
    edge_case_df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    singletons = [(n, 0, n, True) for n in (4, 5, None, *range(10, 22))]
    expected = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), *singletons]
    assert_rows(find_near_duplicates(edge_case_df).vectors, expected)
    assert find_near_duplicates(edge_case_df.limit(0)).vectors.collect() == []


def test_sample_report_matches_reference_sql(spark, sample):
    result_df = plans.embedding_duplicates(spark, sample)
    assert_leading_columns_match_sql(result_df, plans_sql.EMBEDDING_DUPLICATES, sample)
