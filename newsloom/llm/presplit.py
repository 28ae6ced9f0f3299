r"""Vectorised pre-tokenization of text batches for byte-level BPE.

Texts are split into words matching
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

from __future__ import annotations

import sys
from collections.abc import Collection

import numpy as np
import pyarrow as pa
import regex

from newsloom.llm.batches import sizes_to_offsets
from newsloom.llm.words import TokenizedTexts

SYMBOL, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Letters and numbers newer than Unicode 16, which the tokenizers library treats as symbols.
RECENT_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
"""


def build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    characters = str(
        np.arange(sys.maxunicode + 1, dtype="<u4"), "utf-32-le", "surrogatepass"
    )
    classes = np.full(len(characters), SYMBOL, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    for hex_range in RECENT_CODE_POINTS.split():
        bounds = [int(bound, 16) for bound in hex_range.split("-")]
        classes[bounds[0] : bounds[-1] + 1] = SYMBOL
    return classes


def _find_word_starts(
    code_points: np.ndarray, classes: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts, plus the end position. Words never cross ``boundaries``."""
    char_classes = classes[code_points]
    starts = boundaries.copy()
    starts[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before a word, and attach it to the word if it is " ".
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == SPACE) & (char_classes[1:] != SPACE) & ~boundaries[1:-1]
    )
    starts[last_spaces] = True
    starts[last_spaces + 1] = code_points[last_spaces] != ord(" ")
    apostrophes = np.flatnonzero(starts[:-1] & (code_points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
    return starts


def presplit(
    texts: pa.Array, classes: np.ndarray, special_tokens: Collection[str]
) -> TokenizedTexts:
    """Split texts into UTF-8 words, keeping each occurrence of a special token as one word."""
    strings = texts.fill_null("").to_pylist()
    joined = "".join(strings)
    text_offsets = sizes_to_offsets([len(text) for text in strings])
    special_pattern = "|".join(
        map(regex.escape, sorted(special_tokens, key=len, reverse=True))
    )
    special_spans = [
        (start + match.start(), start + match.end())
        for text, start in zip(strings, text_offsets.tolist())
        if any(token in text for token in special_tokens)
        for match in regex.finditer(special_pattern, text)
    ]
    boundaries = np.zeros(len(joined) + 1, bool)
    boundaries[text_offsets] = boundaries[np.array(special_spans, int).ravel()] = True
    starts = _find_word_starts(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), classes, boundaries
    )
    for start, end in special_spans:
        starts[start + 1 : end] = False

    data = joined.encode() + b"\0"
    word_offsets = np.flatnonzero(starts)
    byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)[
        word_offsets
    ]
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(word_offsets) - 1, buffers
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_offsets, text_offsets),
    )
