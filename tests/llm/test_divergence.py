"""Tests comparing source divergence with a term-by-term reference implementation."""

import re
from collections import Counter, defaultdict
from dataclasses import replace
from random import Random

import numpy as np

from newsloom.llm import divergence, plans, plans_sql
from tests.compare import assert_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    VOCABULARY,
    assert_leading_columns_match_sql,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    get_physical_plan,
)


def compute_reference_audit(rows, min_documents, times=1):
    """Return ranked source distances and distinctive terms, scaling term counts by ``times``."""
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        terms = re.findall(
            r"[a-z\x80-\U0010ffff]+", (text or "").encode().lower().decode()
        )
        term_counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_distribution(lang, counts):
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        total = sum(times * counts[term] + 2 for term in vocabulary)
        return {
            term: 1 + 10**9 * (times * counts[term] + 2) // total for term in vocabulary
        }

    def triangular_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    def rank_by_score(group, scores):
        sorted_items = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (*group, item, scores[item], rank)
            for rank, item in enumerate(sorted_items, 1)
        ]

    profiles = {
        group: compute_distribution(group[0], counts)
        for group, counts in term_counts.items()
    }
    distance_rows, term_rows = [], []
    for group, p in profiles.items():
        lang_groups = [other for other in term_counts if other[0] == group[0]]
        q = compute_distribution(
            group[0], sum((term_counts[other] for other in lang_groups), Counter())
        )
        distances = {
            o[1]: sum(triangular_divergence(p[t], profiles[o][t]) for t in p)
            for o in lang_groups
            if o != group
        }
        overrepresented = {
            t: triangular_divergence(p[t], q[t])
            for t in p
            if term_counts[group][t] and p[t] > q[t]
        }
        distance_rows += rank_by_score(group, distances)
        term_rows += rank_by_score(group, overrepresented)[:10]
    return distance_rows, term_rows


def assert_audit(profiles, expected):
    assert_rows(profiles.distances(), expected[0])
    assert_rows(profiles.telling_terms(), expected[1])


def test_sample_matches_sql_without_cross_join(spark, sample):
    report_df = plans.source_divergence(spark, sample)
    assert_leading_columns_match_sql(report_df, plans_sql.SOURCE_DIVERGENCE, sample)
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(report_df))


def test_joint_tables_count_terms_per_frequency_pair(monkeypatch):
    monkeypatch.setattr(divergence, "PRODUCT_COLUMNS", 12)
    term_freqs = np.random.default_rng(0).integers(1, 7, (200, 3))
    actual = Counter()
    for groups, freqs, joint_counts in divergence.iter_joint_tables(term_freqs):
        for a, b in zip(*np.nonzero(joint_counts)):
            actual[groups[a], freqs[a], groups[b], freqs[b]] += joint_counts[a, b]
    expected_pairs = (
        (*a, *b) for row in term_freqs for a in enumerate(row) for b in enumerate(row)
    )
    assert actual == Counter(expected_pairs)


def test_matches_reference_across_multiple_source_tiles_and_term_blocks(
    spark, monkeypatch
):
    monkeypatch.setattr(divergence, "TILE_GROUPS", 4)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 40)
    rng = Random(4)
    words = ["École", "école", "ÉCOLE", "😀", "￮", "a_b9c", *VOCABULARY[:150]]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    rows = [
        (
            n,
            " ".join(rng.choices(words, weights, k=60)),
            "xy"[n % 2],
            f"s{min(n % 23, 14)}",
            0,
        )
        for n in range(400)
    ]
    rows += [
        (400, "123", "x", "mute", 0),
        (401, "few", "z", "a", 0),
        (402, None, "z", "b", 0),
    ]
    profiles = divergence.build_term_profiles(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA)
    )
    assert_audit(profiles, compute_reference_audit(rows, 10))


def test_handles_edge_cases_and_large_counts_without_overflow(spark):
    profiles = divergence.build_term_profiles(
        make_edge_case_documents(spark), min_documents=2
    )
    assert_audit(profiles, compute_reference_audit(make_edge_case_rows(), 2))

    def scale_columns(df, *columns):
        return df.withColumns({name: df[name] * 10**12 for name in columns})

    scaled_profiles = replace(
        profiles,
        groups=scale_columns(profiles.groups, "occurrences", "lang_occurrences"),
        counts=scale_columns(profiles.counts, "count", "lang_count"),
    )
    assert_audit(
        scaled_profiles, compute_reference_audit(make_edge_case_rows(), 2, times=10**12)
    )


def test_empty_input_produces_no_groups(spark):
    assert_audit(divergence.build_term_profiles(documents(spark, [])), ([], []))
