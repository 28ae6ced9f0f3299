"""Tests that source mixes meet their targets, are deterministic and are nested across budgets."""

from collections import Counter, defaultdict
from random import Random

import pytest

from newsloom.llm import mixing, plans, plans_sql
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_leading_columns_match_sql,
    make_edge_case_documents,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def docs(spark):
    """Return a skewed corpus with one dominant source, two medium sources and one tiny source."""
    rng = Random(1)
    sources = rng.choices(["hot", "b", None, "Tiny"], [60, 20, 19, 1], k=20_000)
    rows = [(n, "w " * rng.randrange(30), source) for n, source in enumerate(sources)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def group_by_source(mix, docs):
    groups = defaultdict(list)
    for row in (
        mix.report().join(docs, "doc_id").join(mix.ledger, ["doc_id", "size"]).collect()
    ):
        groups[row.source].append(row)
    return groups


def test_threshold_sampling_matches_selection_in_hash_order(docs):
    groups = group_by_source(mixing.plan_mix(docs, (3, 1, 2), 1.5, 2), docs)
    sizes = {source: sum(row.size for row in rows) for source, rows in groups.items()}
    # The two sources with weight 3 hit the epoch cap, so the others split the remaining budget.
    targets = {source: 2 * sizes[source] for source in ("Tiny", None)}
    remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
    targets |= {"b": remaining_budget / 3, "hot": 2 * remaining_budget / 3}
    for source, rows in groups.items():
        assert rows[0].target == pytest.approx(targets[source])
        assert abs(sum(row.taken for row in rows) - targets[source]) <= 29 / 2
        copies = [row.copies for row in sorted(rows, key=lambda row: row.hash)]
        assert (
            copies == sorted(copies, reverse=True) and copies[-1] + 1 >= copies[0] <= 2
        )


def test_mixes_are_nested_by_budget_and_exclude_unlisted_sources(docs):
    mixes = mixing.plan_nested_mixes(
        docs, {"hot": 2, None: 1}, [0.01, 0.3, 1.2], max_epochs=3
    )
    samples = [Counter(mix.apply(docs).collect()) for mix in mixes]
    assert samples[0] < samples[1] < samples[2]
    word_counts = Counter()
    for row, copies in samples[2].items():
        word_counts[row.source] += copies * len(row.text.split())
    assert set(word_counts) == {"hot", None} and word_counts["hot"] == pytest.approx(
        2 * word_counts[None], abs=45
    )
    assert "Sort" not in get_physical_plan(mixes[0].apply(docs))


def test_sampling_depends_on_seed_but_not_partitioning(docs):
    def sample_rows(df, seed):
        return sorted(mixing.plan_mix(df, [1], 0.2, seed=seed).apply(df).collect())

    assert (
        sample_rows(docs, 0)
        == sample_rows(docs.repartition(5), 0)
        != sample_rows(docs, 1)
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark)
    mix = plans.build_standard_mix(edge_case_df)
    report = mix.report().collect()
    assert sorted(row.size for row in report) == [
        0,
        0,
        0,
        0,
        1,
        2,
        3,
        40,
        40,
        40,
        40,
        150_000,
    ]
    assert all(row.taken <= 2 * row.size for row in report)
    assert {(row.source_size, row.target) for row in report if row.doc_id == 3} == {
        (0, 0)
    }
    mixed_df = mix.apply(edge_case_df)
    assert mixed_df.columns == edge_case_df.columns
    assert_rows(
        mixed_df.select("doc_id"),
        [(r.doc_id,) for r in report for _ in range(r.copies)],
    )
    assert plans.build_standard_mix(edge_case_df.limit(0)).report().collect() == []


def test_sample_report_matches_reference_sql(spark, sample):
    assert_leading_columns_match_sql(
        plans.source_mix(spark, sample), plans_sql.SOURCE_MIX, sample
    )
