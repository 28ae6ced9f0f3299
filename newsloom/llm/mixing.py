"""Mix sources to target weights using hash-based sampling, without sorting any documents.

If a source's target is ``e`` times its size, each document is emitted ``floor(e)`` times, plus once
more if its hash is below the source's threshold. To find the threshold, word counts are aggregated
by source and hash bucket, and only the bucket where the cumulative count reaches the budget is
refined. Hashes do not depend on the budget, so a smaller mix is always a subset of a larger one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    least,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from newsloom.functions.expressions import aliased_exprs
from newsloom.operators.joins import lookup
from newsloom.operators.ordering import surrogate_keys
from newsloom.sources.scratch import (
    materialize,
    materialize_table,
    materialize_with_metrics,
)

WORD = r"[^\x20\x09-\x0D]+"
HASH_BITS, BUCKET_BITS = 60, 12

Weights = Mapping[str | None, float] | Sequence[float]


def _source_key(source: Column) -> Column:
    """Build a non-null join key that sorts by code point, with the null source last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1"))


def _sampling_hash(seed: int) -> Column:
    doc_hash = when(col("doc_id").isNull(), xxhash64("text")).otherwise(
        xxhash64("doc_id")
    )
    return shiftrightunsigned(xxhash64(doc_hash, lit(seed)), 64 - HASH_BITS)


@dataclass(frozen=True)
class Mix:
    """A sampling plan: per-document word counts (``ledger``) and one sampling rule per source."""

    ledger: DataFrame
    rules: DataFrame
    seed: int

    def _with_copies(self, df: DataFrame) -> DataFrame:
        with_rules = lookup(df, self.rules, "source_key", "inner")
        return with_rules.withColumn("copies", expr("epochs + int(hash < threshold)"))

    def report(self) -> DataFrame:
        """Return each row's ``size``, source size and ``target``, words ``taken`` and ``copies``."""
        return self._with_copies(self.ledger).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows, repeated by their copy count, with all columns unchanged."""
        keyed = docs.select(
            struct("*").alias("row"),
            _source_key(col("source")).alias("source_key"),
            _sampling_hash(self.seed).alias("hash"),
        )
        repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
        return self._with_copies(keyed).select("row", repeats).select("row.*")


def _assign_source_weights(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    sources = doc_sizes.groupBy("source_key").agg(
        *aliased_exprs(source_size="sum(size)")
    )
    if isinstance(weights, Mapping):
        weights_df = doc_sizes.sparkSession.createDataFrame(
            [(source, float(weight)) for source, weight in weights.items()],
            "source string, weight double",
        ).select(_source_key(col("source")).alias("source_key"), "weight")
        return materialize(
            sources.join(weights_df, "source_key", "left").fillna({"weight": 0.0})
        )
    ranked = surrogate_keys(sources, "rank", ["source_key"], after=-1)
    weight_array = lit([float(weight) for weight in weights])
    return ranked.withColumn(
        "weight", weight_array[(col("rank") % len(weights)).cast("int")]
    )


def _allocate_word_budget(
    sources: DataFrame, budget_ratio: float, max_epochs: float
) -> Column:
    """Return each source's target word count, proportional to its weight and capped at its limit.

    Uses water-filling: each pass redistributes the remaining budget among the uncapped sources,
    until no more of them reach their limit.
    """
    limit = col("source_size") * float(max_epochs)
    scale = 0.0
    prev_num_capped = None
    while True:
        is_capped = scale * col("weight") >= limit
        num_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size") * budget_ratio
            - F.sum(when(is_capped, limit).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return least(scale * col("weight"), limit)
        scale = max(scale, remaining_budget / uncapped_weight)
        prev_num_capped = num_capped


def _refine_buckets(doc_sizes: DataFrame, searches: DataFrame, shift: int) -> DataFrame:
    """Narrow each search to the sub-bucket where the cumulative word count reaches ``wanted``."""
    parent_bucket = shiftright("hash", shift + BUCKET_BITS).alias("bucket")
    keys = ["source_key", "bucket"]
    candidates = lookup(
        doc_sizes.select("*", parent_bucket), searches.select(*keys), keys, "left_semi"
    )
    histogram = candidates.groupBy(*keys, shiftright("hash", shift).alias("part")).agg(
        *aliased_exprs(words="sum(size)", low="min(hash)", high="max(hash)")
    )
    words_before = F.sum("words").over(Window.partitionBy(*keys).orderBy("part")) - col(
        "words"
    )
    return (
        histogram.withColumn("before", words_before)
        .join(searches, keys)
        .filter("before < wanted AND wanted <= before + words")
        .selectExpr(
            "budget",
            "source_key",
            "part AS bucket",
            "wanted - before AS wanted",
            # Include the boundary document unless excluding it is closer to the target.
            "if(low = high, low + int(2 * (wanted - before) >= words), NULL) AS threshold",
        )
    )


def _find_hash_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold that samples about ``wanted`` words per ``budget`` and source."""
    thresholds = targets.filter("wanted <= 0").selectExpr(
        "budget", "source_key", "0L AS threshold"
    )
    searches = targets.filter("wanted > 0").withColumn("bucket", lit(0).cast("long"))
    for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        searches = searches.select("budget", "source_key", "bucket", "wanted")
        refined, metrics = materialize_with_metrics(
            _refine_buckets(doc_sizes.filter("size > 0"), searches, shift),
            open="count_if(threshold IS NULL)",
        )
        thresholds = thresholds.union(
            refined.filter("threshold IS NOT NULL").select(*thresholds.columns)
        )
        searches = refined.filter("threshold IS NULL")
        if not metrics["open"]:
            break
    return thresholds


def plan_nested_mixes(
    docs: DataFrame,
    weights: Weights,
    budget_ratios: Sequence[float],
    max_epochs: int = 1,
    seed: int = 0,
) -> list[Mix]:
    """Plan a mix for each budget in ``budget_ratios``, given as multiples of the corpus word count.

    ``weights`` is either a mapping from source to weight, where missing sources are excluded, or a
    sequence assigned round-robin to the sources in code point order, nulls last. No document is
    sampled more than ``max_epochs`` times, and a source's shortfall is redistributed to the others
    by weight. Each source ends within half a document of its target, and results are deterministic
    regardless of partitioning.

    Requires ``doc_id``, ``text`` and ``source``; other columns are not read. Null text has zero
    words, and null is treated as its own source. Rows are not deduplicated: within a source, rows
    with the same id, or with a null id and the same text, are sampled together. An empty table
    produces empty mixes.
    """
    if (
        min(weights.values() if isinstance(weights, Mapping) else weights) < 0
        or min(budget_ratios) < 0
    ):
        raise ValueError("weights and shares must not be negative")
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            _source_key(col("source")).alias("source_key"),
            _sampling_hash(seed).alias("hash"),
            regexp_count(coalesce("text", lit("")), lit(WORD))
            .cast("long")
            .alias("size"),
        )
    )
    sources = _assign_source_weights(doc_sizes, weights)
    allocations = array(
        *(_allocate_word_budget(sources, ratio, max_epochs) for ratio in budget_ratios)
    )
    targets = (
        sources.select("*", posexplode(allocations).alias("budget", "target"))
        .withColumn("epochs", expr("nvl(floor(try_divide(target, source_size)), 0)"))
        .withColumn("wanted", expr("least(target - epochs * source_size, source_size)"))
    )
    rules = targets.join(
        _find_hash_thresholds(doc_sizes, targets), ["budget", "source_key"]
    )
    columns = ("source_key", "source_size", "target", "epochs", "threshold")
    return [
        Mix(
            doc_sizes,
            materialize_table(rules.filter(f"budget = {budget_id}").select(*columns)),
            seed,
        )
        for budget_id in range(len(budget_ratios))
    ]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget_ratio: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> Mix:
    """Plan a mix for a single budget. See ``plan_nested_mixes`` for details."""
    return plan_nested_mixes(docs, weights, [budget_ratio], max_epochs, seed)[0]
