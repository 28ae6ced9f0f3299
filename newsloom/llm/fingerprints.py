"""Context-triggered piecewise hashing (Kornblum, 2006) and fingerprint comparison.

A rolling hash is computed over a seven-byte window, and a chunk ends wherever the hash falls below
a threshold, on average once every ``block size`` bytes. Boundaries are therefore content-defined,
and an edit changes only the chunks it touches. A signature has one symbol per chunk. The fingerprint
format is ``block size:signature:signature at twice that size``, so texts of fairly different
lengths still share a block size. The hash functions differ from those used by ssdeep.

A signature always covers the full text. To keep it short, runs of a symbol or group of symbols are
collapsed to three repetitions, and the block size is increased if it is still too long.
"""

from __future__ import annotations

import re
import string
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from newsloom.llm.batches import batch_udf
from newsloom.operators.joins import lookup
from newsloom.sources.scratch import materialize

WINDOW_SIZE = 7
MIN_BLOCK_SIZE = 3
# The block size is chosen to give at least half this many chunks where possible.
TARGET_CHUNKS = 64
# Signatures longer than this are recomputed with a larger block size.
MAX_SYMBOLS = 2 * TARGET_CHUNKS + 1
# Signatures are treated as unrelated unless they share a substring of this length.
MIN_COMMON_SUBSTRING = 4
# Normalized edit distance of unrelated signatures. Below 1 because some symbols match by chance.
UNRELATED_DISTANCE = 0.85
SYMBOLS = string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LONG_RUN = re.compile(r"(.)\1{3,}+")
_REPEATED_GROUP = re.compile(rf"(.{{2,{MAX_SYMBOLS // 3}}}?)\1{{3,}}+")


def _rolling_hashes(data: bytes) -> np.ndarray:
    """Compute the 32-bit hash of the window ending at each byte, vectorized over all positions."""
    padded = b"\xff" * 7 + data
    windows = np.ndarray(len(data), "<u8", padded, strides=(1,)) >> np.uint64(
        64 - 8 * WINDOW_SIZE
    )
    windows *= _GOLDEN_RATIO
    windows ^= windows >> np.uint64(32)
    windows *= _GOLDEN_RATIO
    return (windows >> np.uint64(32)).astype(np.uint32)


def _find_chunk_boundaries(hashes: np.ndarray, block_size: int) -> np.ndarray:
    return np.flatnonzero(hashes[:-1] < 2**32 // block_size) + 1


def _compute_signature(data: bytes, boundaries: np.ndarray, block_size: int) -> str:
    offsets = [0, *boundaries.tolist(), len(data)] if data else []
    digest = xxhash.xxh3_64_intdigest
    symbols = "".join(
        [SYMBOLS[digest(data[a:b], block_size) & 63] for a, b in pairwise(offsets)]
    )
    return _REPEATED_GROUP.sub(r"\1\1\1", _LONG_RUN.sub(r"\1\1\1", symbols))


def piecewise_hash(text: str | None) -> str:
    """Compute the fingerprint of a full text."""
    data = (text or "").encode()
    hashes = _rolling_hashes(data)
    block_size = MIN_BLOCK_SIZE
    while block_size * TARGET_CHUNKS < len(data):
        block_size *= 2
    coarse = _find_chunk_boundaries(hashes, 2 * block_size)
    fine = _find_chunk_boundaries(hashes, block_size)
    while block_size > MIN_BLOCK_SIZE and len(fine) < TARGET_CHUNKS // 2:
        block_size //= 2
        coarse = fine
        fine = _find_chunk_boundaries(hashes, block_size)
    fine_sig = _compute_signature(data, fine, block_size)
    coarse_sig = _compute_signature(data, coarse, 2 * block_size)
    while max(len(fine_sig), len(coarse_sig)) > MAX_SYMBOLS:
        block_size *= 2
        fine_sig = coarse_sig
        coarse_sig = _compute_signature(
            data, _find_chunk_boundaries(hashes, 2 * block_size), 2 * block_size
        )
    return f"{block_size}:{fine_sig}:{coarse_sig}"


def edit_distance(a: str, b: str) -> int:
    """Compute the insertion/deletion edit distance using bit-parallel LCS over ``a``."""
    symbol_masks: dict[str, int] = {}
    for position, symbol in enumerate(a):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = unmatched = (1 << len(a)) - 1
    for symbol in b:
        matches = unmatched & symbol_masks.get(symbol, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(b) - len(a) + 2 * unmatched.bit_count()


def _signature_similarity(a: str, b: str) -> float:
    substring_len = max(2, min(MIN_COMMON_SUBSTRING, min(len(a), len(b)) // 3))
    if not any(
        a[start : start + substring_len] in b
        for start in range(len(a) - substring_len + 1)
    ):
        return 0.0
    return max(1 - edit_distance(a, b) / (UNRELATED_DISTANCE * (len(a) + len(b))), 0.0)


def _parse_fingerprint(fingerprint: str) -> dict[int, str]:
    parts = re.fullmatch(r"([0-9]{1,18}):([^:]*):([^:]*)", fingerprint)
    return {int(parts[1]): parts[2], 2 * int(parts[1]): parts[3]} if parts else {}


def compare(first: str | None, second: str | None) -> float | None:
    """Return the similarity of two fingerprints, or None if either is missing or malformed."""
    first_sigs = _parse_fingerprint(first or "")
    second_sigs = _parse_fingerprint(second or "")
    if not first_sigs or not second_sigs:
        return None
    if first == second:
        return 1.0
    common_sizes = first_sigs.keys() & second_sigs.keys()
    return max(
        (
            _signature_similarity(first_sigs[size], second_sigs[size])
            for size in common_sizes
        ),
        default=0.0,
    )


def fingerprint(text: Column | str) -> Column:
    """Return a column with the fingerprint of each full text, up to about 270 characters long.

    Identical texts have identical fingerprints. Null or empty text produces ``3::``.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(piecewise_hash, texts.to_pylist())), pa.string())

    return batch_udf(lambda: hash_batch, "string")(text)


def likeness(first: Column | str, second: Column | str) -> Column:
    """Score fingerprint similarity from 0 to 1, approximating the fraction of shared text.

    The score is the best edit-distance match at a common block size. It is 1 for identical
    fingerprints, 0 if there is no common block size, and null if either is null or malformed. A word
    or line repeated many times in a row counts as only three repetitions.
    """

    def compare_batch(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            list(map(compare, left.to_pylist(), right.to_pylist())), pa.float64()
        )

    return batch_udf(lambda: compare_batch, "double")(first, second)


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text`` without truncation.

    Row order, duplicate rows and other columns are preserved. Empty input produces no rows.
    """
    return docs.withColumn("fingerprint", fingerprint("text"))


def compare_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Add a similarity score (``likeness``) to each (``doc_id``, ``other_id``) document pair.

    Only fingerprints are shuffled, never texts. The score is null if either id is null or unknown.
    Documents are deduplicated by id, keeping the minimum fingerprint.
    """
    fingerprints = with_fingerprint(docs.select("doc_id", "text"))
    fingerprints = materialize(
        fingerprints.groupBy("doc_id").agg(F.min("fingerprint").alias("ours"))
    )
    keyed = pairs.select("doc_id", "other_id", struct("*").alias("pair"))
    joined = lookup(
        lookup(keyed, fingerprints, "doc_id"),
        fingerprints.toDF("other_id", "theirs"),
        "other_id",
    )
    scored = col("pair").withField("likeness", likeness("ours", "theirs"))
    return joined.select(scored.alias("pair")).select("pair.*")
