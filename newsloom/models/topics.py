"""Topic clustering of item text, independent of the publishers' categories."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_append, col, expr, get, lit, when

from newsloom.functions.expressions import aliased_exprs
from newsloom.models.features import has_text, extract_item_words
from newsloom.operators.joins import repartition_small_scan
from newsloom.schemas import Table
from newsloom.sources.scratch import materialize

MAX_TOPICS = 30
WORDS_PER_TOPIC = 10
# Number of hashed features, regardless of vocabulary size.
NUM_FEATURES = 2**16
# Words above this document frequency ratio are treated as stop words, in any language.
MAX_DOC_FREQ_RATIO = 0.08
MIN_DOC_FREQ = 2
# Lower bound on the maximum document frequency, since ratios are unreliable in a small corpus.
MAX_DOC_FREQ_FLOOR = 50
MAX_ITERATIONS = 12
SEED = 1
# Cosine distance is undefined for a zero vector, so words that are too rare or too common keep a
# small weight, and every text gets a placeholder token.
EPSILON_WEIGHT = 1e-3
PLACEHOLDER_TOKEN = ""

TOPICS = Table(
    "topics", {"topic": "int", "topic_words": "string", "item_count": "bigint"}
)


@dataclass(frozen=True)
class TopicModel:
    """A fitted pipeline that maps ``words`` to a ``topic``, and the top words of each topic."""

    pipeline: PipelineModel
    topic_words: list[str]


def _get_top_words(
    assignments: DataFrame, num_docs: int, max_doc_freq: float
) -> dict[int, str]:
    """Return each topic's top words by TF-IDF, computed from exact word counts."""
    word_counts = (
        assignments.selectExpr("topic", "explode(words) AS word")
        .groupBy("topic", "word")
        .count()
    )
    idf = f"if(holders BETWEEN {MIN_DOC_FREQ} AND {max_doc_freq}, ln({num_docs + 1} / (holders + 1)), 0)"
    rank_window = (
        f"PARTITION BY topic ORDER BY count * ({idf} + {EPSILON_WEIGHT}) DESC, word"
    )
    return dict(
        word_counts.filter(col("word") != PLACEHOLDER_TOKEN)
        .selectExpr("*", "sum(count) OVER (PARTITION BY word) AS holders")
        .selectExpr("*", f"row_number() OVER ({rank_window}) AS place")
        .filter(f"place <= {WORDS_PER_TOPIC}")
        .groupBy("topic")
        .agg(
            expr("array_join(sort_array(collect_list(struct(place, word))).word, ' ')")
        )
        .collect()
    )


def _fit_topic_model(docs: DataFrame, num_topics: int) -> TopicModel | None:
    """Fit spherical k-means on hashed TF-IDF vectors. Return None if there is no text."""
    distinct_docs = materialize(docs.filter("has_text").select("words").distinct())
    if distinct_docs.isEmpty():
        return None
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=NUM_FEATURES, binary=True
    )
    idf_model = IDF(inputCol="counts", outputCol="features").fit(
        hashing_tf.transform(distinct_docs)
    )
    idf = idf_model.idf.toArray()
    doc_freq = np.rint((idf_model.numDocs + 1) / np.exp(idf) - 1)
    max_doc_freq = max(MAX_DOC_FREQ_RATIO * idf_model.numDocs, MAX_DOC_FREQ_FLOOR)
    weights = (
        (doc_freq >= MIN_DOC_FREQ) & (doc_freq <= max_doc_freq)
    ) * idf + EPSILON_WEIGHT
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="counts", outputCol="features"
    )
    vectors = scaler.transform(hashing_tf.transform(distinct_docs))
    kmeans_model = KMeans(
        k=num_topics,
        distanceMeasure="cosine",
        maxIter=MAX_ITERATIONS,
        seed=SEED,
        predictionCol="topic",
    ).fit(vectors)
    top_words = _get_top_words(
        kmeans_model.transform(vectors), idf_model.numDocs, max_doc_freq
    )
    topic_words = [top_words.get(topic, "") for topic in range(num_topics)]
    return TopicModel(PipelineModel([hashing_tf, scaler, kmeans_model]), topic_words)


def discover_topics(items: DataFrame, num_topics: int = MAX_TOPICS) -> DataFrame:
    """Assign each item a ``topic`` and ``topic_words``; null if it has no letters or digits.

    Texts are deduplicated before training, so a heavily duplicated item does not become a topic.
    ``group_name`` is not used as a feature; it is returned as ``actual_group`` for comparison.
    """
    docs = repartition_small_scan(items).select(
        "item_id",
        col("group_name").alias("actual_group"),
        has_text().alias("has_text"),
        array_append(extract_item_words(), PLACEHOLDER_TOKEN).alias("words"),
    )
    model = _fit_topic_model(docs, num_topics)
    assignments = (
        model.pipeline.transform(docs) if model else docs.withColumn("topic", lit(0))
    )
    topic = when(col("has_text"), col("topic"))
    topic_words = get(lit(model.topic_words if model else [""]), topic)
    return assignments.select(
        "item_id",
        "actual_group",
        topic.alias("topic"),
        topic_words.alias("topic_words"),
    )


def count_items_by_topic(assignments: DataFrame) -> DataFrame:
    """Return each topic with its top words and item count."""
    by_topic = assignments.filter("topic IS NOT NULL").groupBy("topic", "topic_words")
    return by_topic.agg(*aliased_exprs(item_count="count(*)"))
