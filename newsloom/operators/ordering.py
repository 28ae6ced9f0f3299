"""Order-dependent operations that avoid sorting an entire table or key in a single task."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead

from newsloom.functions.expressions import aliased_exprs
from newsloom.operators.joins import lookup
from newsloom.sources.scratch import materialize_with_metrics, with_known_size

POLLS_PER_BLOCK = 256
# monotonically_increasing_id starts each partition at its partition id times this value.
IDS_PER_TASK = 2**33
# With more bins than a stage can have tasks, a histogram of partition ids gives exact row counts.
RANGE_HISTOGRAM_EXPR = f"histogram_numeric(_range, {2**30})"


def surrogate_keys_with_metrics(
    rows: DataFrame, name: str, order: list[str], after: int = 0, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Assign keys as in ``surrogate_keys`` and compute the given aggregate metrics in the same pass."""
    partitioned, metrics = materialize_with_metrics(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _row",
        ),
        range_sizes=RANGE_HISTOGRAM_EXPR,
        **metric_exprs,
    )
    partition_sizes = dict(metrics["range_sizes"] or ())
    offsets = []
    for partition_id in range(max(partition_sizes, default=0) + 1):
        offsets.append(f"{after + 1 - partition_id * IDS_PER_TASK}L")
        after += int(partition_sizes.get(partition_id, 0))
    key_expr = f"_row + array({', '.join(offsets)})[_range] AS {name}"
    return partitioned.selectExpr(key_expr, *rows.columns), metrics


def surrogate_keys(
    rows: DataFrame, name: str, order: list[str], after: int = 0
) -> DataFrame:
    """Assign consecutive keys from ``after + 1``, sorted by ``order``, which must be unique per row.

    Each task numbers one range partition. The partitions are materialized so that keys are stable
    across reads, and their row counts are collected as observed metrics during the write.
    """
    return surrogate_keys_with_metrics(rows, name, order, after)[0]


def assign_poll_blocks(rows: DataFrame) -> DataFrame:
    """Map each ``poll_id`` to a ``block``, used to partition a feed's history across tasks.

    Blocks group consecutive polls by rank, so gaps between ids do not affect them.
    """
    polls = rows.select("poll_id").distinct()
    ranked, metrics = surrogate_keys_with_metrics(
        polls, "rank", ["poll_id"], size="2 * 8 * count(*)"
    )
    blocks = ranked.selectExpr("poll_id", f"rank div {POLLS_PER_BLOCK} AS block")
    return with_known_size(blocks, metrics["size"])


def with_poll_block(rows: DataFrame) -> DataFrame:
    """Add the ``block`` of each row's poll."""
    return lookup(rows, assign_poll_blocks(rows), "poll_id", "inner")


def with_neighbours(
    rows: DataFrame, key: str, order: str, bucket: Column, value_columns: list[str]
) -> DataFrame:
    """Add each row's ``position`` within its key, and its ``previous`` and ``next`` row.

    Equivalent to ``row_number``, ``lag`` and ``lead`` for keys too large for one window partition.
    Rows are sorted within buckets, which must increase with ``order``, and one summary row per bucket
    supplies the offsets and boundary rows. The neighbours are structs of ``order`` and ``value_columns``.
    """
    row_struct = f"struct({', '.join([order, *value_columns])})"
    bucketed = rows.withColumn("_bucket", bucket)
    across_buckets = Window.partitionBy(key).orderBy("_bucket")
    bucket_boundaries = (
        bucketed.groupBy(key, "_bucket")
        .agg(
            *aliased_exprs(
                _size="count(*)",
                _first=f"min({row_struct})",
                _last=f"max({row_struct})",
            )
        )
        .select(
            key,
            "_bucket",
            (F.sum("_size").over(across_buckets) - col("_size")).alias("_offset"),
            lag("_last").over(across_buckets).alias("_before"),
            lead("_first").over(across_buckets).alias("_after"),
        )
    )
    within_bucket = f"OVER (PARTITION BY {key}, _bucket ORDER BY {order})"
    return bucketed.join(bucket_boundaries, [key, "_bucket"]).selectExpr(
        *rows.columns,
        f"_offset + row_number() {within_bucket} AS position",
        f"coalesce(lag({row_struct}) {within_bucket}, _before) AS previous",
        f"coalesce(lead({row_struct}) {within_bucket}, _after) AS next",
    )


def split_by_range(rows: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split rows into contiguous, equal-width ranges of an id column that together cover every row."""
    min_id, max_id = rows.agg(F.min(column), F.max(column)).first()
    if min_id is None:
        return [rows] * num_splits
    bounds = [
        min_id + (max_id + 1 - min_id) * i // num_splits for i in range(num_splits + 1)
    ]
    return [
        rows.filter(f"{column} >= {lower} AND {column} < {upper}")
        for lower, upper in pairwise(bounds)
    ]
