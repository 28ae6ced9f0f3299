"""Text quality classifier using a Naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Features are hashed n-grams of words and of word shapes, which capture case, symbols and word
repetition in any language. Each binary feature is scaled by its log-count ratio between the two
classes, and a linear hinge-loss model is fitted on the result by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, lit, pmod, xxhash64

from newsloom.llm.batches import (
    to_list_array,
    batch_udf,
    distinct_per_segment,
    flatten_list_array,
    offsets_to_segment_ids,
    release_memory,
)
from newsloom.llm.training import (
    majority_labels,
    platt_scaling,
    segment_sums,
    sigmoid,
    aggregate_vector,
)
from newsloom.llm.words import (
    TokenizedTexts,
    hash_strings,
    ngram_hashes,
    mix_hashes,
    split_words,
    count_remaining_words,
)
from newsloom.operators.joins import lookup
from newsloom.sources.scratch import materialize_table

WORD_ORDERS, WORD_FEATURES = (1, 2), 2**19
SHAPE_ORDERS, SHAPE_FEATURES = (1, 2, 3), 2**16
FEATURES = WORD_FEATURES + SHAPE_FEATURES
FOLDS = 4
MAX_EPOCHS, TOLERANCE = 50, 0.05


def _hash_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Hash each word's shape (case, digits, symbols) with its log-bucketed consecutive repeats."""
    shapes = words.vocabulary
    for pattern, symbol in (
        (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
        (r"\p{Lu}+", "A"),
        (r"\p{N}+", "0"),
    ):
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    positions = np.arange(len(words.codes))
    is_run_start = np.ones(len(positions) + 1, bool)
    is_run_start[1:-1] = words.codes[1:] != words.codes[:-1]
    is_run_start[words.offsets] = True
    run_length = positions + 1 - np.maximum.accumulate(positions * is_run_start[:-1])
    return mix_hashes(
        hash_strings(shapes)[words.codes] + np.log2(run_length).astype(np.uint64)
    )


def extract_ngram_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices as a flat array with per-text offsets."""
    words = split_words(texts)
    remaining = count_remaining_words(words.offsets)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    shape_hashes = _hash_word_shapes(words)

    def bucket_ngrams(hashes: np.ndarray, n: int, size: int) -> np.ndarray:
        return (ngram_hashes(hashes, remaining, n) & np.uint64(size - 1)).astype(
            np.int32
        )

    columns = [bucket_ngrams(word_hashes, n, WORD_FEATURES) for n in WORD_ORDERS]
    columns += [
        WORD_FEATURES + bucket_ngrams(shape_hashes, n, SHAPE_FEATURES)
        for n in SHAPE_ORDERS
    ]
    return distinct_per_segment(
        np.column_stack(columns).ravel(), len(columns) * words.offsets
    )


def _normalise_indicators(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return feature values that L2-normalise each text's word and shape features separately."""
    group_ids = 2 * offsets_to_segment_ids(offsets) + (features >= WORD_FEATURES)
    group_sizes = np.bincount(group_ids).clip(1)
    return (group_sizes**-0.5).astype(np.float32)[group_ids]


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in class 1 to that in class 0."""
    totals = counts.sum(axis=1, keepdims=True) + 1
    # Smooth in proportion to class totals so that unseen features get a log ratio of zero.
    frequencies = (counts + 2 * totals / totals.sum()) / totals
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    size: int,
    cost: float | np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias to minimise half their squared L2 norm plus ``cost`` times hinge loss.

    Each step solves exactly for one row's dual variable (Hsieh et al., 2008). Rows are sparse pairs
    of distinct feature indices and their values. ``cost`` is a scalar or a per-row array.
    """
    costs = np.broadcast_to(cost, len(rows))
    weights = np.zeros(size)
    bias = 0.0
    duals = np.zeros(len(rows))
    squared_norms = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)):
            features, values = rows[i]
            gradient = signs[i] * (weights[features] @ values + bias) - 1
            delta = (
                min(max(duals[i] - gradient / squared_norms[i], 0), costs[i]) - duals[i]
            )
            if delta:
                max_violation = max(max_violation, abs(gradient))
                duals[i] += delta
                weights[features] += delta * signs[i] * values
                bias += delta * signs[i]
        if max_violation < TOLERANCE:
            break
    return weights, float(bias)


def _fit_fold(sample: pa.Table, counts: np.ndarray, cost: float) -> pa.Table:
    """Fit a model with one fold held out and return it with its margins on that fold."""
    sample = sample.sort_by([("draw", "ascending"), ("label", "ascending")])
    features, offsets = flatten_list_array(sample["features"])
    labels, copies, held_out = (
        sample[name].to_numpy() for name in ("label", "copies", "unseen")
    )
    slices = [slice(start, end) for start, end in pairwise(offsets.tolist())]
    counts = counts.copy()
    for row in np.flatnonzero(held_out):
        counts[labels[row], features[slices[row]]] -= copies[row]
    ratios = log_count_ratios(counts.clip(0))
    values = _normalise_indicators(features, offsets) * ratios[features]
    rows = [
        (features[slices[row]], values[slices[row]])
        for row in np.flatnonzero(~held_out)
    ]
    signs = 2.0 * labels[~held_out] - 1
    costs = cost * copies[~held_out]
    weights, bias = dual_coordinate_descent(rows, signs, FEATURES, costs)
    margins = [
        weights[features[slices[r]]] @ values[slices[r]] + bias
        for r in np.flatnonzero(held_out)
    ]
    return pa.table(
        {
            "weights": [(weights * ratios).astype(np.float32)],
            "bias": [bias],
            "margins": [np.array(margins, np.float64)],
            "labels": [labels[held_out]],
        }
    )


@dataclass(frozen=True)
class QualityModel:
    """Fixed-size model of label 1 log-odds per feature, including count ratios and calibration."""

    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> pa.Array:
        features, offsets = extract_ngram_features(texts)
        logits = segment_sums(
            self.weights[features] * _normalise_indicators(features, offsets), offsets
        )
        return pa.array(sigmoid(logits + self.bias))

    def score(self, text: Column | str) -> Column:
        """Return the full text's probability of label 1. Null and empty texts use only the bias."""
        return batch_udf(lambda: self.probabilities, "double")(text)


def _find_sample_cutoff(
    labelled: DataFrame, features_per_byte: float, max_rows: int, max_cells: int
) -> int:
    """Return the largest ``draw`` that keeps a non-empty sample of distinct texts within limits."""
    sizes_df = labelled.selectExpr(
        "draw", "label", "nvl(octet_length(text), 0) AS bytes"
    ).distinct()
    candidates = sizes_df.orderBy("draw", "label").limit(max_rows).toArrow()
    cumulative_features = np.minimum(
        features_per_byte * candidates["bytes"].to_numpy(), FEATURES
    ).cumsum()
    return candidates["draw"][
        max(np.searchsorted(cumulative_features, max_cells, "right") - 1, 0)
    ].as_py()


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_cells: int = 5_000_000,
    cost: float = 1.0,
) -> QualityModel:
    """Train a quality model on the ``text`` of documents whose ``doc_id`` has a ``label``.

    Log-count ratios use all labelled rows. The SVM is fitted on a sample selected by text hash,
    capped at ``max_rows`` rows and about ``max_cells`` non-zero entries. Duplicate texts become one
    row weighted by their count, so they neither fill the sample nor shrink it. Parallel tasks each
    fit a model with one fold held out; the averaged model is calibrated on out-of-fold margins.

    Duplicate documents each count, duplicate labels are resolved by majority vote, and other columns
    are ignored. With no labels every text scores 0.5; with one class, scores are biased towards it.
    """
    resolved_labels = materialize_table(majority_labels(labels))
    labelled = lookup(docs.select("doc_id", "text"), resolved_labels, "doc_id", "inner")
    hashed_df = labelled.withColumn("draw", pmod(xxhash64("text"), lit(2**52)))

    def accumulate_counts(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        features, offsets = extract_ngram_features(batch["text"])
        class_offsets = np.repeat(
            FEATURES * batch["label"].to_numpy(), np.diff(offsets)
        )
        sums[:-1] += np.bincount(features + class_offsets, minlength=2 * FEATURES)
        sums[-1] += (
            len(batch) + pc.sum(pc.binary_length(batch["text"]), min_count=0).as_py()
        )

    sums = aggregate_vector(labelled, 2 * FEATURES + 1, accumulate_counts)
    counts = sums[:-1].reshape(2, FEATURES).astype(np.float32)
    total_bytes = sums[-1]
    if not total_bytes:
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0)

    hash_cutoff = _find_sample_cutoff(
        hashed_df, sums[:-1].sum() / total_bytes, max_rows, max_cells
    )
    featurise = batch_udf(
        lambda: lambda texts: to_list_array(*extract_ngram_features(texts)),
        "array<int>",
    )
    fold_results = (
        hashed_df.filter(col("draw") <= hash_cutoff)
        .groupBy("draw", "label", "text")
        .agg(count("*").alias("copies"))
        .orderBy("draw", "label")
        .limit(max_rows)
        .select("draw", "label", "copies", featurise("text").alias("features"))
        .withColumn("fold", explode(lit(list(range(FOLDS)))))
        .withColumn("unseen", col("draw") % FOLDS == col("fold"))
        .groupBy("fold")
        .applyInArrow(
            lambda sample: _fit_fold(sample, counts, cost),
            "weights array<float>, bias double, margins array<double>, labels array<int>",
        )
        .toArrow()
        .sort_by("bias")
    )
    slope, intercept = platt_scaling(
        *(flatten_list_array(fold_results[c])[0] for c in ("margins", "labels"))
    )
    weights = (
        flatten_list_array(fold_results["weights"])[0].reshape(-1, FEATURES).sum(axis=0)
        / FOLDS
    )
    bias = sum(fold_results["bias"].to_pylist()) / FOLDS
    del fold_results, sums
    release_memory()
    return QualityModel(slope * weights, slope * bias + intercept)
