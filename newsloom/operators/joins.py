"""Join helpers that adapt to table size and key skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, ceil, coalesce, col, lit, pmod, xxhash64

from newsloom.sources.files import list_input_files, get_input_size
from newsloom.sources.scratch import CONTENT_BYTES_EXPR, get_known_size

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 500_000
SMALL_SCAN_BYTES_PER_CORE = 32 * 2**20
REMEMBERED_TABLES = 1024
# Without this, Spark does not split a skewed partition if the next operator can reuse the partitioning.
SPLIT_SKEW_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_table_size_cache: dict[tuple, int] = {}


def repartition_small_scan(rows: DataFrame, key: Column | str = "item_id") -> DataFrame:
    """Repartition a small scan so expensive work uses all cores. Large scans are already parallel."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    max_bytes = num_cores * SMALL_SCAN_BYTES_PER_CORE
    return (
        rows.repartition(num_cores, key)
        if 0 < get_input_size(rows, max_bytes) <= max_bytes
        else rows
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast.

    File size alone is unreliable because repeated text compresses to almost nothing. The content
    size is measured once per version of the table's input files and cached.
    """
    if (size_bytes := get_known_size(table)) is not None:
        return size_bytes <= BROADCAST_BYTES
    files = list_input_files(table, BROADCAST_BYTES)
    if sum(file.size for file in files) > BROADCAST_BYTES:
        return False
    if not files and table.isEmpty():
        return True
    cache_key = (table.semanticHash(), *files)
    if (size_bytes := _table_size_cache.get(cache_key)) is None:
        (size_bytes,) = table.selectExpr(CONTENT_BYTES_EXPR).first()
        if len(_table_size_cache) >= REMEMBERED_TABLES:
            _table_size_cache.clear()
        if files:
            _table_size_cache[cache_key] = size_bytes
    return size_bytes <= BROADCAST_BYTES


def lookup(
    rows: DataFrame, table: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per join key.

    The table is broadcast if it is known to be small; materialize a small aggregate of large files
    first so that its size is known. Otherwise both sides are shuffled, and adaptive query execution
    splits skewed partitions by their runtime size. Building the join does not evaluate ``rows``.
    ``SPLIT_SKEW_SETTING`` is enabled for the shuffle join only if the session has not already set it.
    """
    join_keys = [on] if isinstance(on, str) else on
    if fits_broadcast(table):
        return rows.join(broadcast(table), join_keys, how)
    if rows.sparkSession.conf.get(SPLIT_SKEW_SETTING, None) is None:
        rows.sparkSession.conf.set(SPLIT_SKEW_SETTING, "true")
    return rows.join(table, join_keys, how)


def salted_join(
    rows: DataFrame, table: DataFrame, on: str, count: str, salt_by: str
) -> DataFrame:
    """Join rows to their per-key aggregates, salting hot keys to reduce skew.

    ``count`` names the column of ``table`` with each key's row count, which determines its number
    of salts. The salt is a hash of the ``salt_by`` column, which must vary within a key. Hashing is
    deterministic, so a retried task sends every row to the same partition.
    """
    table_with_salts = table.withColumn("_salts", ceil(col(count) / ROWS_PER_SALT))
    hot_keys = table_with_salts.filter("_salts > 1").select(on, "_salts")
    return (
        lookup(rows, hot_keys, on)
        .withColumn("_salt", pmod(xxhash64(salt_by), coalesce("_salts", lit(1))))
        .drop("_salts")
        .join(
            table_with_salts.selectExpr(
                "*", "explode(sequence(0, _salts - 1)) AS _salt"
            ),
            [on, "_salt"],
        )
        .drop("_salt", "_salts")
    )
