"""Query plans that apply each corpus operator to a folder of tables, given ``(spark, folder)``."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, size

from newsloom.llm import (
    bpe,
    divergence,
    embedding_dedup,
    jaccard,
    mixing,
    pii,
    quality,
    secret_scan,
    style_tree,
    toxicity,
)
from newsloom.llm.batches import batch_udf, flatten_list_array
from newsloom.llm.spans import format_spans
from newsloom.llm.training import in_fold

# (Held-out fold index, number of folds), and the score threshold for predicting label 1.
QUALITY_FOLD, QUALITY_THRESHOLD = (0, 5), 0.3
TOXICITY_FOLD, TOXICITY_THRESHOLD = (1, 3), 0.7
MIX_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_MAX_EPOCHS = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _get_training_labels(
    labels: DataFrame, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    return labels.filter(~in_fold(*fold)).select(
        "doc_id", col(label_col).alias("label")
    )


def _score_fold(
    docs: DataFrame, score: Column, fold: tuple[int, int], threshold: float
) -> DataFrame:
    scores_df = docs.select(
        "doc_id", in_fold(*fold).alias("held_out"), score.alias("score")
    )
    return scores_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def train_quality_model(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train a classifier on ``labels.quality``, excluding labels in the held-out fold."""
    return quality.fit_quality(
        docs, _get_training_labels(labels, "quality", QUALITY_FOLD)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's held-out flag, probability of high quality and predicted label."""
    docs = read_table(spark, folder, "documents")
    model = train_quality_model(docs, read_table(spark, folder, "labels"))
    return _score_fold(docs, model.score("text"), QUALITY_FOLD, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's held-out flag, probability of toxicity and predicted label."""
    docs = read_table(spark, folder, "documents")
    labels = _get_training_labels(
        read_table(spark, folder, "labels"), "toxic", TOXICITY_FOLD
    )
    model = toxicity.fit_toxicity(docs, labels)
    return _score_fold(docs, model.score("text"), TOXICITY_FOLD, TOXICITY_THRESHOLD)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edge count at cosine >= 0.9, cluster, keep flag and recall metrics."""
    result = embedding_dedup.find_near_duplicates(
        read_table(spark, folder, "embeddings")
    )
    audit_cols = {
        "audited_recall": lit(result.recall.audited).cast("double"),
        "audited_links": lit(result.recall.links).cast("long"),
        "planted_recall": lit(result.recall.planted).cast("double"),
    }
    return result.vectors.withColumns(audit_cols)


def shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's 5-word shingle count and cluster at Jaccard similarity >= 0.8."""
    return jaccard.near_duplicate_groups(read_table(spark, folder, "documents"))


def _build_span_report(spans_df: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a hash of emails, IPs, cards and phones."""
    spans_df = pii.find_pii(read_table(spark, folder, "documents"))
    return _build_span_report(
        spans_df, [recogniser.kind for recogniser in pii.BASE_RECOGNISERS]
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a hash of those in known formats."""
    spans_df = secret_scan.find_secrets(read_table(spark, folder, "documents"))
    return _build_span_report(spans_df, secret_scan.BASE_PATTERNS)


def _compute_round_trip_digests(trips: pa.StructArray) -> pa.Array:
    ids, offsets = flatten_list_array(trips.field("ids"))
    payloads = {
        "ids_sha256": np.split(ids.astype("<u4"), offsets[1:-1]),
        "decoded_sha256": trips.field("decoded").cast(pa.binary()).to_pylist(),
    }
    digests = [
        [hashlib.sha256(data).hexdigest() for data in rows]
        for rows in payloads.values()
    ]
    return pa.StructArray.from_arrays(
        [np.diff(offsets), *digests], ["n_tokens", *payloads]
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return_type = "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>"
    digests = batch_udf(lambda: _compute_round_trip_digests, return_type)(
        bpe.round_trip("text", bpe.load_tokenizer())
    )
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", digests.alias("digests")).select("doc_id", "digests.*")


def build_standard_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a mix with cyclic source weights 3, 1, 2, a 150% word budget and at most two epochs."""
    return mixing.plan_mix(docs, MIX_WEIGHTS, MIX_SHARE, MIX_MAX_EPOCHS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count, source total and target, and sampled word count."""
    return build_standard_mix(read_table(spark, folder, "documents")).report()


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return distances to other sources and the top ten distinctive terms per language and source."""
    profiles = divergence.build_term_profiles(read_table(spark, folder, "documents"))

    def to_report_rows(part: str, df: DataFrame, item_col: str) -> DataFrame:
        return df.selectExpr(
            "lang", "source", f"'{part}' part", f"{item_col} item", "value", "rank"
        )

    pairs_df = to_report_rows("pair", profiles.distances(), "other")
    return pairs_df.union(to_report_rows("term", profiles.telling_terms(), "term"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each web page's article text and its length in code points."""
    extracted_df = style_tree.extract_main_text(read_table(spark, folder, "pages"))
    return extracted_df.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
