"""Shared classifier utilities: label handling, large vector aggregation and logistic regression."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32

from newsloom.llm.batches import (
    to_list_array,
    limit_batch_size,
    flatten_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    release_memory,
)

VECTOR_BLOCK_SIZE = 2048


def in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership by the CRC-32 of ``doc_id`` as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def majority_labels(labels: DataFrame) -> DataFrame:
    """Return the majority ``label`` per ``doc_id``, counting only 0 and 1 and dropping ties."""
    valid_labels = labels.select("doc_id", "label").filter(
        "doc_id IS NOT NULL AND label IN (0, 1)"
    )
    positive_rates = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("share"))
        .filter("share <> 0.5")
    )
    return positive_rates.selectExpr("doc_id", "int(share > 0.5) AS label")


def aggregate_vector(
    df: DataFrame, size: int, accumulate: Callable[[np.ndarray, pa.RecordBatch], None]
) -> np.ndarray:
    """Aggregate ``df`` into a vector, calling ``accumulate`` to add each batch in place.

    Each task builds a partial vector. These are summed by block, so only the result is collected.
    """
    limit_batch_size(df.sparkSession)
    num_blocks = -(-size // VECTOR_BLOCK_SIZE)
    schema = "block long, sums array<double>"

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_blocks * VECTOR_BLOCK_SIZE)
        for batch in batches:
            accumulate(sums[:size], batch)
        if sums.any():
            block_sums = to_list_array(
                sums, np.arange(num_blocks + 1) * VECTOR_BLOCK_SIZE
            )
            yield pa.record_batch({"block": np.arange(num_blocks), "sums": block_sums})

    def sum_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(VECTOR_BLOCK_SIZE)
        for batch in batches:
            sums += (
                flatten_list_array(batch["sums"])[0]
                .reshape(-1, VECTOR_BLOCK_SIZE)
                .sum(axis=0)
            )
        yield pa.record_batch({"block": batch["block"][:1], "sums": [sums]})

    block_totals = (
        df.mapInArrow(sum_partition, schema)
        .groupBy("block")
        .applyInArrow(sum_block, schema)
    )
    table = block_totals.toArrow()
    result = np.zeros((num_blocks, VECTOR_BLOCK_SIZE))
    result[table["block"].to_numpy()] = flatten_list_array(table["sums"])[0].reshape(
        -1, VECTOR_BLOCK_SIZE
    )
    del table
    release_memory()
    return result.ravel()[:size]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.bincount(offsets_to_segment_ids(offsets), values, len(offsets) - 1)


def platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map margins to log-odds (Platt, 1999)."""
    positives = labels.sum()
    negatives = (1 - labels).sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = sigmoid(design @ coefficients)
        hessian = (
            design.T * probabilities * (1 - probabilities)
        ) @ design + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - probabilities))
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def fit_logistic(
    features: np.ndarray,
    offsets: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    num_features: int,
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit logistic regression weights and bias on indicator features and soft targets in [0, 1].

    Each row's loss is scaled by its sample weight. Uses coordinate descent with clipped Newton
    steps, and ``penalty`` sets the strength of both L1 and L2 regularization.
    """
    row_indices = offsets_to_segment_ids(offsets)[np.argsort(features, kind="stable")]
    rows_by_feature = np.split(
        row_indices,
        sizes_to_offsets(np.bincount(features, minlength=num_features))[1:-1],
    )
    active_features = [
        (feature, rows) for feature, rows in enumerate(rows_by_feature) if len(rows)
    ]
    weights, bias, logits = np.zeros(num_features), 0.0, np.zeros(len(targets))

    def compute_derivatives(
        rows: np.ndarray | slice, coefficient: float
    ) -> tuple[float, float]:
        probabilities = sigmoid(logits[rows] + bias)
        row_weights = sample_weights[rows]
        gradient = row_weights @ (probabilities - targets[rows]) + penalty * coefficient
        return gradient, row_weights @ (probabilities * (1 - probabilities)) + penalty

    for _ in range(60):
        bias -= np.clip(np.divide(*compute_derivatives(slice(None), bias)), -1, 1)
        for feature, rows in active_features:
            gradient, hessian = compute_derivatives(
                rows, old_weight := weights[feature]
            )
            newton_weight = old_weight - gradient / hessian
            soft_thresholded = np.sign(newton_weight) * max(
                abs(newton_weight) - penalty / hessian, 0
            )
            weights[feature] = min(
                max(soft_thresholded, old_weight - 1), old_weight + 1
            )
            logits[rows] += weights[feature] - old_weight
    return weights, float(bias)
