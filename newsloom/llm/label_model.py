"""Generative label model that estimates the accuracies and correlations of labelling functions.

Each text has a latent class. Each labelling function (LF) votes or abstains with a probability
conditioned on that class and on at most one other LF, so correlated LFs are not double-counted.
Expectation maximisation estimates these probabilities and selects the dependencies as the maximum
spanning forest of the within-class correlations (after Chow and Liu, 1968). Ground-truth labels are
optional, but anchor the classes when available.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from newsloom.llm.batches import flatten_list_array, offsets_to_segment_ids
from newsloom.llm.training import sigmoid, aggregate_vector
from newsloom.sources.scratch import materialize_with_metrics

MIN_CORRELATION = 0.3
# Smoothing prior: the pseudo-count of votes per LF and their assumed accuracy.
PRIOR_VOTES, PRIOR_ACCURACY = 1.0, 0.85
# When labelled rows exist, cap the total weight of unlabelled rows at this fraction of the labelled
# count or at this many rows, whichever is larger. At full weight they would cause rarer types of
# abuse to be absorbed into the clean class (Nigam et al., 2000).
UNLABELLED_SHARE, UNLABELLED_ROWS = 0.1, 300
MAX_ITERATIONS, TOLERANCE = 40, 2e-3


@dataclass(frozen=True)
class LabelModel:
    """Model parameters. ``chances[y, p, j]`` is P(LF ``j`` votes | class ``y``, parent vote ``p``)."""

    prior: float
    parents: np.ndarray
    chances: np.ndarray
    # Per-LF accuracies and pairwise within-class correlations.
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        parent_voted = (votes[:, self.parents] & (self.parents >= 0)).astype(int)
        vote_probs = self.chances[:, parent_voted, np.arange(len(self.parents))]
        loglik_neg, loglik_pos = np.log(
            np.where(votes, vote_probs, 1 - vote_probs)
        ).sum(axis=2)
        return sigmoid(np.log(self.prior / (1 - self.prior)) + loglik_pos - loglik_neg)


def _max_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the maximum spanning forest (Prim's algorithm), or -1 for roots."""
    size = len(weights)
    parents = np.full(size, -1)
    best = np.full(size, MIN_CORRELATION)
    unvisited = np.ones(size, bool)
    for _ in range(size):
        node = np.argmax(np.where(unvisited, best, -1))
        unvisited[node] = False
        improved = unvisited & (weights[node] > best)
        parents[improved], best[improved] = node, weights[node, improved]
    return parents


def _m_step(moments: np.ndarray, lf_classes: np.ndarray) -> LabelModel:
    """Estimate the model from the expected per-class counts of texts, votes and vote pairs."""
    class_counts = moments[:, :1, 0]
    vote_counts = moments[:, 0, 1:]
    pair_counts = moments[:, 1:, 1:]
    by_chance = (
        vote_counts[:, :, None]
        * vote_counts[:, None, :]
        / (class_counts[:, :, None] + 1e-9)
    )
    covariances = (pair_counts - by_chance).sum(axis=0)
    std_devs = np.sqrt(np.diag(covariances).clip(0) + PRIOR_VOTES)
    correlations = covariances / np.outer(std_devs, std_devs)
    parents = _max_spanning_forest(np.abs(correlations))
    lf_ids = np.arange(len(lf_classes))

    joint_counts = np.where(parents >= 0, pair_counts[:, parents, lf_ids], 0)
    parent_counts = np.where(parents >= 0, vote_counts[:, parents], 0)
    is_correct = np.arange(2)[:, None] == lf_classes
    pseudo_counts = PRIOR_VOTES * np.where(
        is_correct, PRIOR_ACCURACY, 1 - PRIOR_ACCURACY
    )
    p_without_parent = (vote_counts - joint_counts + pseudo_counts) / (
        class_counts - parent_counts + PRIOR_VOTES
    )
    p_with_parent = (joint_counts + pseudo_counts) / (parent_counts + PRIOR_VOTES)
    accuracies = (vote_counts + pseudo_counts)[lf_classes, lf_ids] / (
        vote_counts + pseudo_counts
    ).sum(axis=0)
    prior = float((class_counts[1, 0] + 0.5) / (class_counts.sum() + 1))
    return LabelModel(
        prior,
        parents,
        np.stack([p_without_parent, p_with_parent], axis=1),
        accuracies,
        correlations,
    )


def _e_step(patterns: DataFrame, num_lfs: int, posterior: Callable) -> np.ndarray:
    shape = (2, num_lfs + 1, num_lfs + 1)

    def accumulate_moments(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        lf_ids, offsets = flatten_list_array(batch["votes"])
        design = np.zeros((len(batch), num_lfs + 1), bool)
        design[:, 0] = design[offsets_to_segment_ids(offsets), lf_ids + 1] = True
        labels = batch["label"].fill_null(-1).to_numpy()
        positive_prob = np.where(labels < 0, posterior(design[:, 1:]), labels)
        for moments, class_prob in zip(
            sums.reshape(shape), (1 - positive_prob, positive_prob)
        ):
            moments += (design.T * class_prob * batch["count"].to_numpy()) @ design

    return aggregate_vector(patterns, int(np.prod(shape)), accumulate_moments).reshape(
        shape
    )


def fit_label_model(votes_df: DataFrame, lf_classes: Sequence[int]) -> LabelModel:
    """Fit the model on rows of ``votes`` (indices of the LFs that voted) and a nullable ``label``.

    ``lf_classes`` holds the class each LF votes for. Identical rows are aggregated up front, and
    each iteration runs one Spark job over the distinct rows. Empty input returns the prior model.
    """
    lf_classes = np.array(lf_classes, int)
    patterns, counts = materialize_with_metrics(
        votes_df.groupBy("votes", "label").count(),
        labelled="sum(nvl2(label, count, 0))",
        others="sum(nvl2(label, 0, count))",
    )
    if counts["labelled"] and counts["others"]:
        weight = min(
            max(UNLABELLED_SHARE * counts["labelled"], UNLABELLED_ROWS)
            / counts["others"],
            1,
        )
        patterns = patterns.selectExpr(
            "votes", "label", f"count * nvl2(label, 1, {weight}D) count"
        )

    def soft_majority_vote(votes: np.ndarray) -> np.ndarray:
        return sigmoid(6.0 * (votes @ (2 * lf_classes - 1)) - 4)

    model = _m_step(_e_step(patterns, len(lf_classes), soft_majority_vote), lf_classes)
    for _ in range(MAX_ITERATIONS):
        previous = model
        model = _m_step(_e_step(patterns, len(lf_classes), model.posterior), lf_classes)
        deltas = np.append(
            model.accuracies - previous.accuracies, model.prior - previous.prior
        )
        if np.abs(deltas).max() < TOLERANCE:
            break
    return model
