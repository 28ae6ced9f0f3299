"""Tests that each corpus pipeline stage correctly transforms the previous stage's output."""

from collections import Counter

import corpus_pipeline
from newsloom.llm import jaccard, plans
from newsloom.sources.scratch import materialize
from tests.compare import assert_rows
from tests.llm.corpus import make_edge_case_documents
from tests.llm.test_secret_scan import base_spans


def test_each_stage_transforms_previous_stage_output(spark, sample):
    stage_dfs = [plans.read_table(spark, sample, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduped, redacted, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    def count_ids(rows):
        return Counter(row.doc_id for row in rows)

    labels = plans.read_table(spark, sample, "labels").collect()
    filtered_counts = count_ids(filtered)
    assert set(filtered) < set(raw)
    assert sum(
        filtered_counts[row.doc_id] == row.quality for row in labels
    ) > 0.98 * len(labels)

    component_rows = jaccard.jaccard_join(stage_dfs[1]).documents().collect()
    assert set(deduped) < set(filtered)
    assert count_ids(deduped) == Counter({row.component_id for row in component_rows})

    secret_free_rows = {row for row in deduped if not base_spans(row.text)}
    assert secret_free_rows < set(redacted) and count_ids(redacted) == count_ids(
        deduped
    )
    assert all(
        not base_spans(row.text) and row.n_chars == len(row.text) for row in redacted
    )

    n_words_before, n_words_after = (
        sum(len(row.text.split()) for row in rows) for rows in (redacted, mixed)
    )
    assert set(mixed) <= set(redacted) and max(count_ids(mixed).values()) == 2
    assert abs(n_words_after / n_words_before - 1.5) < 0.02

    assert count_ids(encoded) == count_ids(mixed)
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in encoded)


def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path):
    edge_case_df = make_edge_case_documents(spark)
    labels = [(n, 1) for n in range(8)] + [(None, None)]
    for name, docs_df in (("odd", edge_case_df), ("empty", edge_case_df.limit(0))):
        input_dir = f"{tmp_path}/{name}"
        docs_df.write.parquet(f"{input_dir}/documents.parquet")
        labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
        labels_df.write.parquet(f"{input_dir}/labels.parquet")
        rows = corpus_pipeline.run(spark, input_dir).collect()
        assert bool(rows) == (name == "odd")
        assert all(row.round_trip and row.score == "extra" for row in rows)


def test_each_stage_returns_expected_output_for_edge_case_rows(spark, tmp_path):
    empty_labels_df = spark.createDataFrame([], "doc_id long, quality int")
    empty_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    edge_case_df = make_edge_case_documents(spark)
    rows = edge_case_df.collect()
    stage_dfs = (
        stage(spark, edge_case_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    filtered_df, deduped_df, redacted_df, mixed_df, encoded_df = stage_dfs
    assert_rows(filtered_df, rows)
    assert_rows(
        deduped_df, [row for row in rows if row.doc_id != 6 and row.text != "one text"]
    )
    texts = ["[HEX]" if row.doc_id == 5 else row.text for row in rows]
    expected = [(text, text if text is None else len(text), "extra") for text in texts]
    assert_rows(redacted_df.select("text", "n_chars", "spans"), expected)
    assert mixed_df.columns == edge_case_df.columns and Counter(
        mixed_df.collect()
    ) <= Counter(2 * rows)
    result_df = encoded_df.selectExpr("doc_id", "n_tokens > 0", "round_trip", "score")
    assert_rows(
        result_df, [(row.doc_id, bool(row.text), True, "extra") for row in rows]
    )
