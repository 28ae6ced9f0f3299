"""Build each document's set of word shingles, ranked by document frequency.

A corpus has about as many shingles as words, far too many for one row each. Instead, documents are
hash-partitioned into shards. Each shard pre-aggregates its shingle counts and sends them,
compressed, to the buckets that own those shingles, so even a shingle that occurs in every document
is sent only once per shard. Each bucket returns the totals of shingles found in multiple documents.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from newsloom.llm.batches import (
    to_list_array,
    distinct_per_segment,
    sizes_to_offsets,
    offsets_to_segment_ids,
    select,
)
from newsloom.llm.words import (
    hash_strings,
    ngram_hashes,
    split_words,
    count_remaining_words,
)

# Target bytes of input text per shard and per bucket (about three million shingles per bucket).
SHARD_BYTES, BUCKET_BYTES = 6 * 2**20, 18 * 2**20
# Width of the keys used to count shingles within a bucket. The few collisions only overestimate
# document frequency, which adds a little work but does not affect correctness.
KEY_BITS = 28

_COUNTS_SCHEMA = "shard long, bucket long, keys binary, counts binary"
_SETS_SCHEMA = "doc_id long, n_shingles long, digest binary, shared array<long>"


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields a single shingle,
    or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    remaining_words = count_remaining_words(words.offsets)
    hashes = ngram_hashes(
        hash_strings(words.vocabulary)[words.codes], remaining_words, width
    )
    is_shingle = remaining_words >= width
    is_shingle[words.offsets[:-1][np.diff(words.offsets) > 0]] = True
    return distinct_per_segment(*select(hashes, words.offsets, is_shingle))


def _pack(numbers: np.ndarray) -> bytes:
    """Split small integers into byte planes and compress them with Zstandard."""
    return zstandard.compress(
        numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _unpack(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return byte_planes.T.ravel().view("<u4")


def _encode_messages(
    messages: list[tuple[int, int, np.ndarray, np.ndarray]],
) -> pa.Table:
    """Encode each non-empty (shard, bucket, sorted keys, counts) tuple as a compressed row."""
    rows = [
        {
            "shard": s,
            "bucket": b,
            "keys": _pack(np.diff(keys, prepend=0)),
            "counts": _pack(counts),
        }
        for s, b, keys, counts in messages
        if len(keys)
    ]
    column_types = {
        "shard": pa.int64(),
        "bucket": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
    }
    return pa.Table.from_pylist(rows, pa.schema(column_types))


def _decode_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode messages into concatenated keys and counts, with per-message offsets."""
    keys = [
        np.cumsum(_unpack(deltas), dtype=np.uint32)
        for deltas in messages["keys"].to_pylist()
    ]
    counts = [_unpack(packed) for packed in messages["counts"].to_pylist()]
    offsets = sizes_to_offsets([len(part) for part in keys])
    empty = [np.zeros(0, np.uint32)]
    return np.concatenate(keys + empty), np.concatenate(counts + empty), offsets


def _build_shard_sets(docs: pa.Table, width: int, num_buckets: int) -> tuple:
    """Deduplicate a shard by non-null id and return its ids, shingle hashes, offsets and keys."""
    order = pc.sort_indices(docs, [("doc_id", "ascending"), ("text", "descending")])
    ids = docs["doc_id"].take(order).combine_chunks()
    is_duplicate = (
        pc.equal(ids[1:], ids[:-1]).fill_null(False).to_numpy(zero_copy_only=False)
    )
    is_first = np.append(True, ~is_duplicate)
    hashes, offsets = build_shingle_sets(
        docs["text"].take(order.filter(is_first)).combine_chunks(), width
    )
    keys = (hashes % np.uint64(num_buckets << KEY_BITS)).view(np.int64)
    return ids.filter(is_first), hashes, offsets, keys


def _count_in_shard(docs: pa.Table, width: int, num_buckets: int) -> pa.Table:
    keys, counts = np.unique(
        _build_shard_sets(docs, width, num_buckets)[3], return_counts=True
    )
    bucket_ids, starts = np.unique(keys >> KEY_BITS, return_index=True)
    shard = docs["shard"][0].as_py()
    local_keys = keys & (1 << KEY_BITS) - 1
    bucket_ranges = zip(bucket_ids.tolist(), pairwise([*starts.tolist(), len(keys)]))
    return _encode_messages(
        [
            (shard, bucket, local_keys[a:b], counts[a:b])
            for bucket, (a, b) in bucket_ranges
        ]
    )


def _sum_bucket_counts(messages: pa.Table) -> pa.Table:
    keys, counts, offsets = _decode_messages(messages)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.append(True, np.diff(keys[order]) > 0))
    sums = np.add.reduceat(counts[order], starts, dtype=np.int64).clip(max=2**32 - 1)
    counts[order] = np.repeat(sums.astype(np.uint32), np.diff(starts, append=len(keys)))
    totals, _ = select(counts, offsets, counts > 1)
    keys, offsets = select(keys, offsets, counts > 1)
    bucket = messages["bucket"][0].as_py()
    shard_ranges = zip(messages["shard"].to_pylist(), pairwise(offsets.tolist()))
    return _encode_messages(
        [(shard, bucket, keys[a:b], totals[a:b]) for shard, (a, b) in shard_ranges]
    )


def _rank_in_shard(
    docs: pa.Table,
    global_counts: pa.Table,
    width: int,
    num_buckets: int,
    min_shared_percent: int,
) -> pa.Table:
    ids, hashes, offsets, keys = _build_shard_sets(docs, width, num_buckets)
    global_counts = global_counts.sort_by("bucket")
    local_keys, totals, message_offsets = _decode_messages(global_counts)
    shared_keys = (
        np.repeat(
            global_counts["bucket"].to_numpy() << KEY_BITS, np.diff(message_offsets)
        )
        | local_keys
    )
    positions = np.searchsorted(shared_keys, keys)
    is_shared = np.append(shared_keys, -1)[positions] == keys

    sizes = np.diff(offsets)
    doc_indices = offsets_to_segment_ids(offsets)
    meets_threshold = (
        100 * np.bincount(doc_indices[is_shared], minlength=len(sizes))
        >= min_shared_percent * sizes
    )
    is_candidate = (
        meets_threshold & (sizes > 0) & ids.is_valid().to_numpy(zero_copy_only=False)
    )
    keep_mask = is_shared & is_candidate[doc_indices]
    shared_hashes, shared_offsets = select(hashes.view(np.int64), offsets, keep_mask)
    frequency_order = np.lexsort((totals[positions[keep_mask]], doc_indices[keep_mask]))
    doc_ranges = zip(is_candidate.tolist(), pairwise(offsets.tolist()))
    digests = [
        xxhash.xxh3_128_digest(hashes[a:b]) if needs_digest else None
        for needs_digest, (a, b) in doc_ranges
    ]
    return pa.table(
        {
            "doc_id": ids,
            "n_shingles": sizes,
            "digest": pa.array(digests, pa.binary()),
            "shared": to_list_array(shared_hashes[frequency_order], shared_offsets),
        }
    )


def build_ranked_shingle_sets(
    docs: DataFrame, width: int, min_shared_percent: int
) -> DataFrame:
    """Return ``n_shingles``, the shingle set's ``digest`` and ``shared`` shingles per ``doc_id``.

    ``shared`` lists every shingle that may also occur in another document, in a corpus-wide order
    of ascending document frequency. A document that shares less than ``min_shared_percent`` of its
    shingles cannot reach that similarity with any other, so it gets a null digest and no shingles.
    The same applies to documents with no words or a null id.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    total_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 0
    )
    min_tasks = 2 * docs.sparkSession.sparkContext.defaultParallelism
    num_shards, num_buckets = (
        max(min_tasks, total_bytes // size + 1) for size in (SHARD_BYTES, BUCKET_BYTES)
    )
    shard_key = when(isnull("doc_id"), xxhash64("text")).otherwise(xxhash64("doc_id"))
    # Counting and ranking reuse the same exchange, so the texts are shuffled only once.
    sharded = texts.withColumn("shard", pmod(shard_key, lit(num_shards))).groupBy(
        "shard"
    )
    global_counts = (
        sharded.applyInArrow(
            lambda rows: _count_in_shard(rows, width, num_buckets), _COUNTS_SCHEMA
        )
        .groupBy("bucket")
        .applyInArrow(_sum_bucket_counts, _COUNTS_SCHEMA)
    )
    return sharded.cogroup(global_counts.groupBy("shard")).applyInArrow(
        lambda rows, totals: _rank_in_shard(
            rows, totals, width, num_buckets, min_shared_percent
        ),
        _SETS_SCHEMA,
    )
