"""Word tokenization and n-gram hashing for batches of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from newsloom.llm.batches import sizes_to_offsets, select

# The multipliers of the SplitMix64 finaliser.
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Text ``i`` consists of the ``vocabulary`` entries ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. A null text yields no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    codes, offsets = select(
        encoded.indices.to_numpy(),
        sizes_to_offsets(pc.list_value_length(token_lists).to_numpy()),
        pc.binary_length(tokens).to_numpy() > 0,
    )
    return TokenizedTexts(encoded.dictionary, codes, offsets)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = hashes ^ (hashes >> np.uint64(30))
    mixed *= _MIX_A
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_B
    mixed ^= mixed >> np.uint64(31)
    return mixed


def count_remaining_words(offsets: np.ndarray) -> np.ndarray:
    """Count the words from each position to the end of its text, inclusive."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def ngram_hashes(
    word_hashes: np.ndarray, remaining_words: np.ndarray, n: int
) -> np.ndarray:
    """Hash the n-gram starting at each word, truncated at the end of its text."""
    hashes = word_hashes.copy()
    for shift in range(1, min(n, len(word_hashes))):
        extended = mix_hashes(hashes[:-shift])
        extended += word_hashes[shift:]
        np.copyto(hashes[:-shift], extended, where=remaining_words[:-shift] > shift)
    return hashes
