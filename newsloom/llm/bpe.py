"""Byte-level BPE encoding and decoding of corpora using a tokenization automaton."""

from __future__ import annotations

import json
import os
import pickle
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import size

from newsloom.llm.automaton import TokenAutomaton, compile_merges
from newsloom.llm.batches import (
    to_list_array,
    batch_udf,
    sizes_to_offsets,
    release_memory,
)
from newsloom.llm.presplit import build_character_classes, presplit

DEFAULT_FILE = "byte_bpe_50k.json"
# Per-task token cache limits: maximum number of words, and maximum word length in bytes.
CACHED_WORDS, CACHED_LENGTH = 500_000, 64


@dataclass(frozen=True)
class Tokenizer:
    """A compiled BPE automaton and its added tokens, which are matched verbatim in the text."""

    # Only tasks need the automaton's tables, so they are stored and shipped compressed.
    packed: bytes
    added: dict[str, int]
    special: frozenset[int]
    classes: np.ndarray

    def automaton(self) -> TokenAutomaton:
        return TokenAutomaton(**pickle.loads(zstandard.decompress(self.packed)))


def _build_symbol_to_byte_map() -> dict[str, int]:
    """Map the symbols used in tokenizer files to byte values.

    Printable bytes represent themselves; the rest use code points starting at U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(non_printable)
    }


def _require_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(token[flag] for token in spec["added_tokens"] for flag in token_flags)
        or not _build_symbol_to_byte_map().keys() <= model["vocab"].keys()
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _compile_tokenizer(spec: dict) -> Tokenizer:
    _require_byte_level(spec)
    byte_map = _build_symbol_to_byte_map()

    def to_bytes(symbols: str) -> bytes:
        return bytes(byte_map[symbol] for symbol in symbols)

    model = spec["model"]
    added_tokens = spec["added_tokens"]
    vocab = {
        to_bytes(s): token
        for s, token in model["vocab"].items()
        if byte_map.keys() >= set(s)
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    automaton = compile_merges(
        vocab, [(to_bytes(left), to_bytes(right)) for left, right in pairs]
    )
    return Tokenizer(
        zstandard.compress(pickle.dumps(vars(automaton))),
        {token["content"]: token["id"] for token in added_tokens},
        frozenset(token["id"] for token in added_tokens if token["special"]),
        build_character_classes(),
    )


@cache
def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Compile a ``tokenizers`` JSON file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

    Only the driver reads the file. The compiled tables, whose size depends only on the vocabulary,
    are shipped to executors with the job. Truncation and padding settings are ignored.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE), "rb"
    ) as file:
        tokenizer = _compile_tokenizer(json.load(file))
    release_memory()
    return tokenizer


class _WordTokenCache(dict):
    """Cache of packed token ids by word. The automaton runs only on a cache miss."""

    def __init__(self, automaton: TokenAutomaton, added_tokens: dict[str, int]) -> None:
        super().__init__()
        self.encode = automaton.encode
        self.added = {
            content.encode(): [token] for content, token in added_tokens.items()
        }

    def __missing__(self, word: bytes) -> bytes:
        packed = array("i", self.added.get(word) or self.encode(word)).tobytes()
        if len(self) >= CACHED_WORDS:
            self.clear()
        if len(word) <= CACHED_LENGTH:
            self[word] = packed
        return packed


def _gather_bytes(values: pa.Array, indices: np.ndarray, offsets: np.ndarray) -> tuple:
    """Return the concatenated bytes of the values at ``indices``, and each row's byte offsets."""
    _, value_offsets, data = values.take(indices).buffers()
    byte_offsets = np.frombuffer(value_offsets, np.int64)[offsets]
    return data[: byte_offsets[-1]], byte_offsets


def _make_encoder(
    tokenizer: Tokenizer, match_special: bool
) -> Callable[[pa.Array], pa.Array]:
    added_tokens = {
        content: token
        for content, token in tokenizer.added.items()
        if match_special or token not in tokenizer.special
    }
    token_cache = _WordTokenCache(tokenizer.automaton(), added_tokens)

    def encode_batch(texts: pa.Array) -> pa.Array:
        words = presplit(texts, tokenizer.classes, added_tokens)
        packed = [
            token_cache[word]
            for word in words.vocabulary.to_numpy(zero_copy_only=False)
        ]
        data, byte_offsets = _gather_bytes(
            pa.array(packed, pa.large_binary()), words.codes, words.offsets
        )
        return to_list_array(np.frombuffer(data, np.int32), byte_offsets // 4)

    return encode_batch


def _make_decoder(
    tokenizer: Tokenizer, skip_special: bool
) -> Callable[[pa.Array], pa.Array]:
    id_to_bytes = dict(enumerate(tokenizer.automaton().labels))
    for content, token in tokenizer.added.items():
        id_to_bytes[token] = (
            b"" if skip_special and token in tokenizer.special else content.encode()
        )
    unk_id = max(id_to_bytes) + 1
    labels = pa.array(
        [id_to_bytes.get(token, b"") for token in range(unk_id + 1)], pa.large_binary()
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        row_offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        data, byte_offsets = _gather_bytes(
            labels, np.where((ids < 0) | (ids > unk_id), unk_id, ids), row_offsets
        )
        texts = [
            str(data[a:b], "utf-8", "replace")
            for a, b in pairwise(byte_offsets.tolist())
        ]
        return pa.array(texts, pa.string())

    return decode_batch


def encode(
    text: Column | str, tokenizer: Tokenizer, match_special: bool = True
) -> Column:
    """Encode text as token ids without truncation. Null or empty text gives an empty array.

    No special tokens are inserted. Those already in the text are mapped to their ids unless
    ``match_special`` is false.
    """
    return batch_udf(lambda: _make_encoder(tokenizer, match_special), "array<int>")(
        text
    )


def decode(
    ids: Column | str, tokenizer: Tokenizer, skip_special: bool = False
) -> Column:
    """Decode token ids to text.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    return batch_udf(lambda: _make_decoder(tokenizer, skip_special), "string")(ids)


def round_trip(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Return a struct of token ``ids`` and ``decoded`` text, using one worker instead of two."""

    def init_task() -> Callable[[pa.Array], pa.Array]:
        encode_batch = _make_encoder(tokenizer, True)
        decode_batch = _make_decoder(tokenizer, False)

        def round_trip_batch(texts: pa.Array) -> pa.Array:
            ids = encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, decode_batch(ids)], ["ids", "decoded"]
            )

        return round_trip_batch

    return batch_udf(init_task, "struct<ids: array<int>, decoded: string>")(text)


def tokenize(
    docs_df: DataFrame, tokenizer: Tokenizer, match_special: bool = True
) -> DataFrame:
    """Tokenize the ``text`` column into ``ids`` and ``n_tokens`` columns, without a shuffle.

    All rows are preserved, including duplicates, and existing columns with these names are
    overwritten. Empty input produces empty output.
    """
    encoded_df = docs_df.withColumn("ids", encode("text", tokenizer, match_special))
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))
