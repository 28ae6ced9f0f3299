"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, redact, mix, encode.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages
except the last return the columns of ``documents``.

Every stage processes texts without truncation, passes extra columns through regardless of their
names, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from newsloom.llm import bpe, jaccard, plans, secret_scan
from newsloom.sources.scratch import job_scratch, create_scratch_folder


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the corpus's ``labels`` table.

    The score depends only on the text, so duplicate rows get the same result, as do null and empty
    texts. The threshold is inclusive. If there are no labels, all documents pass.
    """
    model = plans.train_quality_model(docs, plans.read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= plans.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (Jaccard threshold 0.8 on 5-word shingles).

    Rows with a null id or no words never match and are kept. Among rows with the same id, one row
    with the maximum text value is kept.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with its type and recompute ``n_chars``. No documents are dropped.

    Null and empty texts are unchanged, and duplicate rows are redacted identically.
    """
    return secret_scan.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so that every source reaches its target size.

    A null source is treated as its own source. Null and empty texts have zero size and do not
    contribute to a target. Duplicate rows are counted separately.
    """
    return plans.build_standard_mix(docs).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and flag whether they decode to the original.

    Null and empty texts produce no tokens, and duplicate rows are kept. Existing ``ids``,
    ``n_tokens`` and ``round_trip`` columns are overwritten.
    """
    encoded_df = docs.withColumn(
        "round_trip", bpe.round_trip("text", bpe.load_tokenizer())
    )
    output_columns = {
        "ids": col("round_trip.ids"),
        "n_tokens": size("round_trip.ids").cast("long"),
        "round_trip": col("round_trip.decoded") == coalesce("text", lit("")),
    }
    return encoded_df.withColumns(output_columns).drop("text")


STAGES = [
    ("quality_classifier", keep_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each output to shared storage as Parquet.

    Once a stage's output is written, its scratch data and the previous stage's output are removed.
    """
    docs = plans.read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        with job_scratch(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{folder.path}/docs")
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.schema(result_df.schema).parquet(f"{folder.path}/docs")
        previous_folder = folder
    return docs
