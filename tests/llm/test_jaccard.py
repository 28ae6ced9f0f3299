"""Tests for the Jaccard similarity join against a brute-force all-pairs baseline."""

import re
from itertools import combinations
from random import Random

import pytest

from newsloom.llm import jaccard, plans, plans_sql
from newsloom.llm.shingles import build_ranked_shingle_sets
from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    find_min_reachable_nodes,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
)


def build_shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def assert_join_matches_brute_force(spark, texts, width=5, percent=80, boundary=None):
    shingle_sets = [build_shingles(text, width) for text in texts]
    links = {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= percent * len(x | y)
    }
    component_ids = find_min_reachable_nodes(range(len(shingle_sets)), links)
    set_ids = [shingle_sets.index(x) if x else n for n, x in enumerate(shingle_sets)]
    degrees = [sum(n in link for link in links) for n in range(len(shingle_sets))]
    join = jaccard.jaccard_join(documents(spark, texts), width, percent, boundary)
    expected = [
        (n, len(x), component_ids[n], degrees[n], set_ids[n])
        for n, x in enumerate(shingle_sets)
    ]
    assert_rows(join.documents(), expected)
    expected_pairs = [
        (a, b, j) for (a, b), j in links.items() if (set_ids[a], set_ids[b]) == (a, b)
    ]
    assert expected_pairs
    assert_rows(join.pairs(), expected_pairs)
    return join


def variants(rng, n_words, count):
    """Yield near-duplicates of a random text by truncating it or replacing a few words."""
    base_words = generate_text(rng, n_words).split()
    for _ in range(count):
        edited = base_words[: len(base_words) - rng.choice([0, 0, 1, 2, n_words // 6])]
        for _ in range(rng.randrange(2 + n_words // 50)):
            edited[rng.randrange(len(edited))] = generate_text(rng, 1)
        yield " ".join(edited)


@pytest.fixture(scope="module")
def texts():
    rng = Random(4)
    prefix = generate_text(rng, 60)
    near_duplicates = [
        text
        for n_words in (6, 9, 14, 30, 200) * 2
        for text in variants(rng, n_words, 14)
    ]
    prefixed_texts = [
        f"{prefix} {generate_text(rng, rng.randrange(30))}" for _ in range(50)
    ]
    words = generate_text(rng, 150).split()
    sliding_windows = [
        " ".join(words[start : start + 49]) for start in range(0, 100, 5)
    ]
    return [
        *near_duplicates,
        *prefixed_texts,
        *sliding_windows,
        None,
        "",
        " ",
        "A b",
        "a\tB ",
        "É b",
        "é b",
        "a\xa0b",
    ]


@pytest.mark.parametrize("boundary", [None, 0, 6, 1000])
def test_join_matches_brute_force_for_any_light_heavy_boundary(spark, texts, boundary):
    assert_join_matches_brute_force(spark, texts, boundary=boundary)


def test_large_group_is_tiled_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TILE_SETS", 16)
    monkeypatch.setattr(jaccard, "MATRIX_CELLS", 500)
    group = list(variants(Random(5), 120, 150))
    join = assert_join_matches_brute_force(spark, group + group[:1] * 70)
    assert max(row["count"] for row in join.cells.count().collect()) < 64


def test_components_match_brute_force_when_single_link_bridges_clusters(
    spark, monkeypatch, texts
):
    monkeypatch.setattr(jaccard, "TILE_SETS", 16)
    words = [f"w{n}" for n in range(200)]

    def make_window_text(start, suffix):
        return " ".join([*words[start : start + 104], suffix])

    # Only the link between the windows at 10 and 20 bridges the first two clusters. The third is isolated.
    cluster_texts = [
        make_window_text(start, f"copy{n}") for start in (0, 30, 45) for n in range(60)
    ]
    all_texts = [
        *cluster_texts,
        make_window_text(10, "a"),
        make_window_text(20, "b"),
        *variants(Random(5), 120, 150),
        *texts,
    ]
    shingle_sets = [build_shingles(text, 5) for text in all_texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    links = [
        (a, b) for (a, x), (b, y) in pairs if x and 5 * len(x & y) >= 4 * len(x | y)
    ]
    component_ids = find_min_reachable_nodes(range(len(shingle_sets)), links)
    assert [component_ids[n] for n in (0, 60, 120)] == [0, 0, 120]
    result_df = jaccard.near_duplicate_groups(documents(spark, all_texts))
    assert_rows(result_df.select("doc_id", "component_id"), component_ids.items())


def test_shuffled_set_count_scales_linearly_with_group_size(spark, monkeypatch):
    def summaries_spy(cells, percent):
        shuffled_counts[-1] += sum(row["count"] for row in cells.count().collect())
        return original_summaries(cells, percent)

    template = generate_text(Random(7), 100)
    shuffled_counts = []
    original_summaries = jaccard._summaries
    monkeypatch.setattr(jaccard, "TILE_SETS", 32)
    monkeypatch.setattr(jaccard, "_summaries", summaries_spy)
    for size in (500, 1000):
        shuffled_counts.append(0)
        docs_df = documents(spark, [f"{template} {n}" for n in range(size)])
        assert_rows(
            jaccard.near_duplicate_groups(docs_df).select("component_id").distinct(),
            [(0,)],
        )
    assert shuffled_counts == [500 * jaccard.TILINGS, 1000 * jaccard.TILINGS]


def test_prefers_subset_enumeration_for_small_sets_of_common_words(spark):
    rng = Random(6)
    words = sorted(set(corpus.VOCABULARY))[:40]
    texts = [" ".join(rng.sample(words, rng.randint(1, 5))) for _ in range(300)]
    assert (
        assert_join_matches_brute_force(spark, texts, width=1, percent=50).boundary >= 4
    )


def test_texts_are_shuffled_once(spark, sample):
    shingle_sets_df = build_ranked_shingle_sets(
        plans.read_table(spark, sample, "documents"), 5, 80
    )
    shingle_sets_df.collect()
    assert "ReusedExchange" in corpus.get_physical_plan(shingle_sets_df)


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark)
    min_id = -(2**63)
    result_df = jaccard.jaccard_join(edge_case_df).documents().drop("set_id")
    singletons = [
        (1, 0),
        (2, 0),
        (3, 0),
        (4, 149_996),
        (5, 1),
        (7, 1),
        (None, 0),
        (None, 36),
    ]
    expected = [(n, size, n, 0) for n, size in singletons] + [
        (6, 36, min_id, 1),
        (min_id, 36, min_id, 1),
    ]
    assert_rows(result_df, expected)
    deduped_df = jaccard.drop_near_duplicates(edge_case_df)
    assert deduped_df.columns == edge_case_df.columns
    assert_rows(
        deduped_df,
        [r for r in edge_case_df.collect() if r.doc_id != 6 and r.text != "one text"],
    )
    assert jaccard.drop_near_duplicates(edge_case_df.limit(0)).collect() == []


def test_sample_report_matches_reference_sql(spark, sample):
    result_df = plans.shingle_duplicates(spark, sample)
    corpus.assert_leading_columns_match_sql(
        result_df, plans_sql.SHINGLE_DUPLICATES, sample
    )


def test_deduplication_scans_text_once_when_ids_are_unique(spark, tmp_path):
    documents(spark, ["one text", "ONE text", "another"]).write.parquet(
        f"{tmp_path}/docs"
    )
    deduped_df = jaccard.drop_near_duplicates(spark.read.parquet(f"{tmp_path}/docs"))
    scans = [
        line
        for line in get_physical_plan(deduped_df).splitlines()
        if "FileScan" in line and "text#" in line
    ]
    assert len(scans) == 1
    assert sorted(row.doc_id for row in deduped_df.collect()) == [0, 2]
