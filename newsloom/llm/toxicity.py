"""A toxicity classifier trained with weak supervision (based on Ratner et al., 2016).

Lexicon and pattern labeling functions vote on every text, a label model combines their votes into
posterior labels, and a logistic regression is trained on those. This lets the classifier learn
terms that no labeling function covers.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, lit, pmod, when, xxhash64

from newsloom.functions.expressions import aliased_exprs
from newsloom.llm.batches import (
    to_list_array,
    batch_udf,
    flatten_list_array,
    sizes_to_offsets,
)
from newsloom.llm.label_model import LabelModel, fit_label_model
from newsloom.llm.shingles import build_shingle_sets
from newsloom.llm.training import fit_logistic, majority_labels, segment_sums, sigmoid
from newsloom.llm.voters import (
    LABELING_FUNCTIONS,
    Terms,
    LabelingFunction,
    apply_labeling_functions,
    mine_lexicons,
    telling_terms,
)
from newsloom.operators.joins import lookup
from newsloom.sources.scratch import (
    materialize,
    materialize_table,
    materialize_with_metrics,
)

# Near-duplicates are detected with a bottom-k sketch of their shingle hashes.
SHINGLE_WORDS, SKETCH_SHINGLES = 5, 7


@dataclass(frozen=True)
class ToxicityModel:
    """Per-term log-odds weights, with the labeling functions and label model used to train them."""

    terms: list[str]
    weights: np.ndarray
    bias: float
    voters: list[LabelingFunction]
    label_model: LabelModel

    def probabilities(self, texts: pa.Array) -> pa.Array:
        term_indices, offsets = Terms(texts).among(pa.array(self.terms, pa.string()))
        return pa.array(
            sigmoid(segment_sums(self.weights[term_indices], offsets) + self.bias)
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null or empty text uses only the bias."""
        return batch_udf(lambda: self.probabilities, "double")(text)


def _compute_sketches(texts: pa.Array) -> pa.Array:
    hashes, offsets = build_shingle_sets(texts, SHINGLE_WORDS)
    return pc.list_slice(
        to_list_array(hashes.view(np.int64), offsets), 0, SKETCH_SHINGLES
    )


def _with_label(df: DataFrame, known_labels: DataFrame | None) -> DataFrame:
    """Join labels on ``doc_id``. They may be too large to broadcast, so ``df`` should omit text."""
    if known_labels is None:
        return df.withColumn("label", lit(None).cast("int"))
    return lookup(df, known_labels, "doc_id")


def build_training_sample(
    docs: DataFrame, known_labels: DataFrame | None, max_rows: int
) -> DataFrame:
    """Sample up to roughly ``max_rows`` distinct texts with a ``label``, and as many without.

    Rare words in a heavily duplicated text would look predictive of its class. Each text's
    ``weight`` is therefore the inverse of its near-duplicate cluster size, estimated as the median
    number of sampled texts that share a shingle of its sketch.
    """
    key = xxhash64("text").alias("key")
    text_labels, counts = materialize_with_metrics(
        _with_label(docs.select("doc_id", key), known_labels)
        .groupBy("key")
        .agg(*aliased_exprs(label="int(nullif(avg(label), 0.5D) > 0.5)")),
        labelled="count(label)",
        others="count_if(label IS NULL)",
    )
    stratum_size = when(isnull("label"), counts["others"]).otherwise(counts["labelled"])
    sampled_keys = text_labels.filter(
        pmod("key", lit(2**52)) / 2**52 * stratum_size < max_rows
    )
    sampled_docs = lookup(
        docs.select(key, "text"), materialize_table(sampled_keys), "key", "inner"
    )
    sketch = batch_udf(lambda: _compute_sketches, "array<long>")("text")
    distinct_texts = sampled_docs.select("text", "key", "label").distinct()
    sample = materialize(distinct_texts.withColumn("sketch", sketch))
    weights = (
        sample.selectExpr("key", "explode_outer(sketch) AS shingle")
        .selectExpr("key", "count(*) OVER (PARTITION BY shingle) AS holders")
        .groupBy("key")
        .agg(*aliased_exprs(weight="1 / median(holders)"))
    )
    return lookup(sample, materialize_table(weights), "key").select(
        "text", "label", "weight"
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_rows: int = 20_000,
    penalty: float = 0.05,
) -> ToxicityModel:
    """Train a toxicity classifier on ``text``, using any known ``label`` per ``doc_id``.

    Known labels anchor the label model, and lexicons mined from them are added to ``voters``. The
    label model is fitted on the votes of all documents, deduplicated by votes, label and minimum
    shingle hash so that near-duplicates count once. The classifier is trained only on its
    posteriors, with the labeling functions' terms and all other predictive terms as vocabulary.
    The classifier and lexicons are fitted on the output of ``build_training_sample`` for
    ``max_rows``, which samples by text hash.

    Duplicate labels are resolved by majority vote, and other columns are ignored. With no
    documents, every text scores 0.5.
    """
    known_labels = (
        None if labels is None else materialize_table(majority_labels(labels))
    )
    sample = build_training_sample(docs, known_labels, max_rows)
    voters = [*voters, *mine_lexicons(sample.filter("label IS NOT NULL"), voters)]

    def compute_votes(texts: pa.Array) -> pa.Array:
        votes = apply_labeling_functions(voters, texts)
        voter_indices = to_list_array(
            np.nonzero(votes)[1].astype(np.int32), sizes_to_offsets(votes.sum(axis=1))
        )
        return pa.StructArray.from_arrays(
            [voter_indices, _compute_sketches(texts)], ["votes", "sketch"]
        )

    votes_and_sketch = batch_udf(
        lambda: compute_votes, "struct<votes: array<int>, sketch: array<long>>"
    )("text")
    doc_votes = docs.select("doc_id", votes_and_sketch.alias("ballot"))
    doc_votes = doc_votes.selectExpr(
        "doc_id", "ballot.votes", "get(ballot.sketch, 0) AS family"
    )
    distinct_votes = _with_label(doc_votes, known_labels).drop("doc_id").distinct()
    label_model = fit_label_model(distinct_votes, [voter.label for voter in voters])

    def compute_posteriors(texts: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(apply_labeling_functions(voters, texts)))

    posterior = batch_udf(lambda: compute_posteriors, "double")("text")
    training_df = materialize(
        sample.select("text", "weight", posterior.alias("target"))
    )
    predictive_terms = telling_terms(training_df, min_precision=0.5)
    terms = sorted(
        {*predictive_terms, *(term for voter in voters for term in voter.terms)}
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(*Terms(texts).among(pa.array(terms, pa.string())))

    features = batch_udf(lambda: extract_features, "array<int>")("text").alias(
        "features"
    )
    table = training_df.select(features, "target", "weight").toArrow()
    training_arrays = (
        *flatten_list_array(table["features"]),
        table["target"].to_numpy(),
        table["weight"].to_numpy(),
    )
    weights, bias = fit_logistic(*training_arrays, len(terms), penalty)
    return ToxicityModel(terms, weights, bias, voters, label_model)
