"""Tests for the quality and toxicity classifiers. The spam and abusive texts are synthetic."""

import re
import zlib
from functools import reduce
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from newsloom.llm import plans, quality, toxicity
from newsloom.llm.label_model import fit_label_model
from newsloom.llm.training import majority_labels
from newsloom.operators import joins
from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"
FIT_FUNCTIONS = [quality.fit_quality, toxicity.fit_toxicity]


def score_texts(spark, model, texts):
    return np.array(
        [s for (s,) in documents(spark, texts).select(model.score("text")).collect()]
    )


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss(monkeypatch):
    monkeypatch.setattr(quality, "TOLERANCE", 1e-6)
    monkeypatch.setattr(quality, "MAX_EPOCHS", 5000)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 3))
    labels = np.sign(points @ [1, -2, 0] + 0.5 + rng.normal(size=60))
    rows = [(np.arange(3), point) for point in points]
    solution = np.append(*quality.dual_coordinate_descent(rows, labels, 3, cost=0.5))

    def loss(w):
        return (
            w @ w / 2 + 0.5 * np.maximum(0, 1 - labels * (points @ w[:3] + w[3])).sum()
        )

    assert all(
        loss(solution) <= loss(solution + step)
        for step in rng.normal(0, 0.01, (500, 4))
    )


def test_log_count_ratios_favor_class_containing_feature():
    ratios = quality.log_count_ratios(np.array([[9.0, 0, 10, 0], [0, 90, 100, 0]]))
    assert (
        ratios[0] < -1
        and ratios[1] > 1
        and abs(ratios[2]) < 0.1
        and abs(ratios[3]) < 1e-6
    )


def test_quality_model_learns_word_order_from_bounded_sample(spark):
    rng = Random(1)
    phrases = ["now click here free", "free here click now"]
    texts = [
        f"{generate_text(rng, 10)} {phrases[n % 2]} {generate_text(rng, 10)}"
        for n in range(1200)
    ]
    labels_df = spark.createDataFrame([(n, n % 2) for n in range(1000)], LABELS_SCHEMA)
    model = quality.fit_quality(documents(spark, texts), labels_df, max_rows=400)
    assert (
        (score_texts(spark, model, texts[1000:]) > 0.5) == np.arange(200) % 2
    ).mean() > 0.97


def test_sample_weights_are_equivalent_to_duplicating_rows(monkeypatch):
    monkeypatch.setattr(quality, "TOLERANCE", 1e-7)
    monkeypatch.setattr(quality, "MAX_EPOCHS", 5000)
    rng = np.random.default_rng(6)
    points = rng.normal(size=(30, 3))
    counts = rng.integers(1, 5, 30)
    labels = np.sign(points[:, 0] + rng.normal(size=30))

    def fit(row_indices, cost):
        rows = [(np.arange(3), point) for point in points[row_indices]]
        return np.append(
            *quality.dual_coordinate_descent(rows, labels[row_indices], 3, cost)
        )

    indices = np.arange(30)
    assert fit(indices, 0.5 * counts) == pytest.approx(
        fit(indices.repeat(counts), 0.5), abs=1e-3
    )


def test_duplicate_text_does_not_dominate_quality_sample(spark):
    rng = Random(7)
    phrases = ["now click here free", "free here click now"]
    texts = [
        f"{generate_text(rng, 10)} {phrases[n % 2]} {generate_text(rng, 10)}"
        for n in range(1200)
    ]
    sampling_key = pmod(xxhash64("text"), lit(2**52))
    first_sampled_id = (
        documents(spark, texts[:1000]).orderBy(sampling_key).first().doc_id
    )
    text_indices = [*range(1000), *[first_sampled_id] * 500]
    labels_df = spark.createDataFrame(
        [(doc_id, n % 2) for doc_id, n in enumerate(text_indices)], LABELS_SCHEMA
    )
    model = quality.fit_quality(
        documents(spark, [texts[n] for n in text_indices]), labels_df, max_rows=400
    )
    assert (
        (score_texts(spark, model, texts[1000:]) > 0.5) == np.arange(200) % 2
    ).mean() > 0.97


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_million_duplicates_do_not_empty_training_sample(spark, fit):
    rng = Random(9)
    phrases = ["now click here free", "qxark qxbrk qxcrk"]
    texts = [
        f"{generate_text(rng, 10)} {phrases[n % 2]} {generate_text(rng, 10)}"
        for n in range(500)
    ]
    ids_df = spark.range(1_000_300).toDF("doc_id")
    duplicates_df = ids_df.filter("doc_id >= 300").selectExpr(
        "doc_id", "'page not found'"
    )
    docs_df = (
        documents(spark, texts[:300]).select("doc_id", "text").union(duplicates_df)
    )
    model = fit(
        docs_df,
        ids_df.selectExpr("doc_id", "int(doc_id < 300 AND doc_id % 2 = 1) AS label"),
    )
    assert (
        (score_texts(spark, model, texts[300:]) > 0.5) == np.arange(200) % 2
    ).mean() > 0.97


def test_quality_scores_match_reference(spark):
    def mix64(value):
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * factor % 2**64
        return value

    def score_ngrams(hashes, orders, weights):
        ngrams = (
            hashes[start : start + n] for n in orders for start in range(len(hashes))
        )
        features = {
            reduce(lambda acc, x: (mix64(acc) + x) % 2**64, g) % len(weights)
            for g in ngrams
        }
        return (
            sum(weights[feature] for feature in features) / max(len(features), 1) ** 0.5
        )

    def hash_word_shape(word):
        pattern = re.sub(
            r"\d+", "0", re.sub("[A-ZÉ]+", "A", re.sub("[a-zé]+", "a", word))
        )
        return xxh3_64_intdigest(pattern.encode())

    def compute_reference_score(text):
        words = (text or "").split()
        run_positions = [
            (word, n) for _, run in groupby(words) for n, word in enumerate(run, 1)
        ]
        shape_hashes = [
            mix64(hash_word_shape(word) + n.bit_length() - 1)
            for word, n in run_positions
        ]
        word_hashes = [xxh3_64_intdigest(word.lower().encode()) for word in words]
        word_weights, shape_weights = np.split(model.weights, [quality.WORD_FEATURES])
        logit = (
            score_ngrams(word_hashes, (1, 2), word_weights)
            + score_ngrams(shape_hashes, (1, 2, 3), shape_weights)
            + model.bias
        )
        return 1 / (1 + np.exp(-logit))

    model = quality.QualityModel(
        np.random.default_rng(1).normal(size=quality.FEATURES), 0.3
    )
    texts = [
        None,
        "",
        "Été",
        "BUY BUY BUY BUY now, 50% off!",
        generate_text(Random(1), 3000).title(),
    ]
    assert score_texts(spark, model, texts) == pytest.approx(
        list(map(compute_reference_score, texts)), abs=1e-5
    )


def test_toxicity_uses_all_rows_and_discriminative_terms_and_matches_reference(spark):
    rng = Random(10)
    slurs = [f"{n:04}" for n in range(2400)]
    toxic_texts = [" ".join(rng.sample(slurs[n % 30 :: 30], 80)) for n in range(210)]
    texts = toxic_texts + [
        f"{generate_text(rng, 20)} as one says so often" for _ in range(1500)
    ]
    docs_df = documents(spark, texts)
    labels_df = docs_df.selectExpr(
        "doc_id", f"int(doc_id < {len(toxic_texts)}) AS label"
    )
    assert toxicity.build_training_sample(docs_df, labels_df, 20_000).count() == len(
        texts
    )
    model = toxicity.fit_toxicity(docs_df, labels_df)
    weights = dict(zip(model.terms, model.weights))
    assert set(slurs) <= set(weights) & {
        term for voter in model.voters for term in voter.terms
    }

    def compute_reference_score(text):
        words = set(re.findall(r"[^\W_]+", text.lower()))
        stems = {f"{word[:n]}*" for word in words for n in (4, 5, 7) if len(word) >= n}
        return 1 / (
            1 + np.exp(-model.bias - sum(weights.get(t, 0) for t in words | stems))
        )

    eval_texts = ["", "Idiot!", ", ".join(slurs[:40]), toxic_texts[0], texts[-1]]
    assert score_texts(spark, model, eval_texts) == pytest.approx(
        list(map(compute_reference_score, eval_texts))
    )


def test_label_model_recovers_accuracies_and_correlations_without_labels(spark):
    rng = np.random.default_rng(2)
    is_toxic = rng.random(20_000) < 0.25
    vote_probs = np.array(
        [[0.02, 0.05, 0.2, 0.01, 0.1, 0.5], [0.6, 0.7, 0.5, 0.4, 0.6, 0.1]]
    )
    votes = rng.random((len(is_toxic), 6)) < vote_probs[is_toxic.astype(int)]
    votes = np.column_stack([votes, votes[:, 2] & (rng.random(len(is_toxic)) < 0.95)])
    polarities = [1, 1, 1, 1, 1, 0, 1]
    rows = [(np.flatnonzero(row).tolist(), None) for row in votes]
    model = fit_label_model(
        spark.createDataFrame(rows, "votes array<int>, label int"), polarities
    )
    expected = [
        (is_toxic[votes[:, i]] == polarity).mean()
        for i, polarity in enumerate(polarities)
    ]
    assert model.accuracies == pytest.approx(expected, abs=0.04)
    assert model.prior == pytest.approx(0.25, abs=0.02)
    assert model.parents.tolist() == [-1] * 6 + [2] and model.correlations[2, 6] > 0.9
    majority_vote = votes @ (2 * np.array(polarities) - 1) > 1
    assert ((model.posterior(votes) > 0.5) == is_toxic).mean() > (
        majority_vote == is_toxic
    ).mean() + 0.04


def test_partial_labels_preserve_recall_on_minority_toxic_subtype(spark):
    rng = np.random.default_rng(5)
    subtypes = rng.choice(3, 30_000, p=[0.9, 0.06, 0.04])
    # Each toxic subtype triggers its own labeling functions, and longer texts trigger more of them.
    subtype_mask = subtypes[:, None] == np.repeat([1, 2], [6, 12])
    votes = rng.random(subtype_mask.shape) < np.where(
        subtype_mask, rng.uniform(0.25, 1, (len(subtypes), 1)), 0.001
    )
    labels = [int(k > 0) if n % 4 == 0 else None for n, k in enumerate(subtypes)]
    rows = [(np.flatnonzero(row).tolist(), label) for row, label in zip(votes, labels)]
    model = fit_label_model(
        spark.createDataFrame(rows, "votes array<int>, label int"), [1] * 18
    )
    flagged = model.posterior(votes) > 0.5
    assert flagged[subtypes == 2].mean() > 0.85 and flagged[subtypes == 0].mean() < 0.01


def test_weak_supervision_learns_term_not_covered_by_labeling_functions(spark):
    rng = Random(3)
    insults = ["idiot", "stupid", "loser", "pathetic", "scum", "shut up", "grobnik"]
    toxic_texts = [
        f"{generate_text(rng, 30)} {', '.join(rng.sample(insults, 3))}!"
        for _ in range(200)
    ]
    benign_texts = [generate_text(rng, 30) for _ in range(800)]
    model = toxicity.fit_toxicity(documents(spark, toxic_texts + benign_texts))
    benign_score, new_term_score, toxic_score = score_texts(
        spark, model, ["good day", "GROBNIK", "stupid grobnik scum"]
    )
    assert (
        benign_score < 0.05 and new_term_score > 10 * benign_score and toxic_score > 0.9
    )


def test_toxicity_learns_unknown_language_from_labels_without_overfitting_near_duplicates(
    spark,
):
    rng = Random(4)
    slurs = [f"qx{letter}rk" for letter in "abcdefgh"]

    def make_text(is_toxic):
        return " ".join([generate_text(rng, 40), *rng.sample(slurs, 3 * is_toxic)])

    duplicated_text = f"bystander {make_text(True)}"
    texts = [make_text(n % 5 == 0) for n in range(1500)] + [
        f"{duplicated_text} {n}" for n in range(700)
    ]
    label_rows = [(n, int(n % 5 == 0 or n >= 1500)) for n in range(1000, 2200)]
    model = toxicity.fit_toxicity(
        documents(spark, texts), spark.createDataFrame(label_rows, LABELS_SCHEMA)
    )
    held_out_scores = score_texts(spark, model, [make_text(n % 2) for n in range(200)])
    assert ((held_out_scores >= 0.7) == np.arange(200) % 2).all()
    assert score_texts(spark, model, ["bystander"])[0] < 0.1


@pytest.mark.parametrize(
    ("plan", "column", "fold", "accuracy"),
    [
        (plans.quality_scores, "quality", (0, 5), 0.98),
        (plans.toxicity_scores, "toxic", (1, 3), 0.95),
    ],
)
def test_held_out_accuracy_without_label_leakage(
    spark, sample, tmp_path, plan, column, fold, accuracy
):
    scores_df = plan(spark, sample)
    labels_df = plans.read_table(spark, sample, "labels")
    rows = scores_df.collect()
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % fold[1] == fold[0]) for r in rows
    )
    true_labels = dict(labels_df.select("doc_id", column).collect())
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        >= accuracy
    )

    flipped_labels = true_labels | {
        row.doc_id: 1 - true_labels[row.doc_id] for row in held_out_rows
    }
    flipped_df = spark.createDataFrame(
        list(flipped_labels.items()), f"doc_id long, {column} int"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = plans.read_table(spark, sample, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(plan(spark, str(tmp_path)), rows)


def test_toxicity_shuffles_only_sampled_texts_when_labels_exceed_broadcast_threshold(
    spark, settings, monkeypatch, capsys
):
    rng = Random(8)
    docs_df = documents(
        spark, [generate_text(rng, 20) + " idiot" * (n % 5 == 0) for n in range(2000)]
    )
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in range(1500)], LABELS_SCHEMA
    )
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain("formatted")
        original_write(writer, path)

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    model = toxicity.fit_toxicity(docs_df, labels_df, max_rows=100)
    exchange_pattern = (
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\((\w+)"
    )
    shuffles = re.findall(exchange_pattern, capsys.readouterr().out)
    assert any("votes#" in columns and key == "doc_id" for columns, key in shuffles)
    assert {key for columns, key in shuffles if "text#" in columns} <= {"text"}
    benign_score, toxic_score = score_texts(spark, model, ["good day", "idiot"])
    assert benign_score < 0.3 and toxic_score >= 0.7


def test_duplicate_labels_are_resolved_by_majority_vote(spark):
    rows = [
        (1, 1),
        (1, 1),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (5, 0),
    ]
    assert_rows(
        majority_labels(spark.createDataFrame(rows, LABELS_SCHEMA)), [(1, 1), (5, 0)]
    )


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
@pytest.mark.parametrize(
    "known", [[], [(6, 1)], [(1, 0), (2, 1), (4, 1), (5, 0), (7, None)]]
)
def test_scores_all_edge_case_rows(spark, fit, known):
    edge_case_df = make_edge_case_documents(spark)
    model = fit(
        edge_case_df,
        with_conflicting_columns(spark.createDataFrame(known, LABELS_SCHEMA)),
    )
    scored_rows = edge_case_df.withColumn("score", model.score("text")).collect()
    assert len(scored_rows) == edge_case_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1


@pytest.mark.parametrize("fit", FIT_FUNCTIONS)
def test_empty_training_set_gives_neutral_scores(spark, fit):
    model = fit(documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA))
    assert score_texts(spark, model, ["any text", None]).tolist() == [0.5, 0.5]
