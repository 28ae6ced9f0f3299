"""Vocabulary divergence between the sources of a language, in exact integer arithmetic.

A *group* is a (language, source) pair. Each term has a smoothed relative frequency (``share``) in
each group, which depends only on its count in that group. The divergence of two groups is the
triangular discrimination of their frequencies, summed over all terms. It therefore depends only on
their *contingency table*: the number of terms with each combination of frequencies.

Given a one-hot matrix with a row per term and a column per (group, frequency), the Gram matrix
contains the contingency tables of all pairs. It is computed in blocks of terms and tiles of groups,
and the divergence is evaluated once per table entry, regardless of how many terms the entry counts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from newsloom.functions.expressions import aliased_exprs
from newsloom.llm.batches import limit_batch_size, map_batches, offsets_to_segment_ids
from newsloom.llm.words import split_words
from newsloom.operators.joins import lookup
from newsloom.sources.scratch import materialize, materialize_table

GROUP = ["lang", "source"]
# Fixed-point scale for frequencies. The squared difference of two frequencies must fit in 63 bits.
SCALE = 10**9
# Approximate terms per block and groups per tile. A task processes one block for a pair of tiles.
BLOCK_TERMS, TILE_GROUPS = 8192, 32
# Maximum one-hot columns per matrix product. Sums stay far below 2 ** 24, so float32 is exact.
PRODUCT_COLUMNS = 512

_SEPARATORS = bytes(
    code for code in range(128) if chr(code) not in string.ascii_letters
)
_TO_TERMS = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
_COUNTS = "lang string, source string, term string, count long, documents long"
_EXCESS = "lang string, source string, other string, excess long"


def _count_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the term count and document frequency of each (group, term) in a batch."""
    texts = [
        text.translate(_TO_TERMS) for text in docs["text"].cast(pa.binary()).to_pylist()
    ]
    words = split_words(pa.array(texts, pa.binary()).view(pa.string()))
    keys = zip(*(docs[name].to_pylist() for name in GROUP))
    first_rows = {}
    group_ids = np.array(
        [first_rows.setdefault(key, row) for row, key in enumerate(keys)], np.int64
    )
    vocab_size = max(len(words.vocabulary), 1)
    doc_term_keys = (
        offsets_to_segment_ids(words.offsets).astype(np.int64) * vocab_size
        + words.codes
    )
    doc_term_keys, counts = np.unique(doc_term_keys, return_counts=True)
    group_term_keys = (
        group_ids[doc_term_keys // vocab_size] * vocab_size + doc_term_keys % vocab_size
    )
    unique_keys, inverse, doc_counts = np.unique(
        group_term_keys, return_inverse=True, return_counts=True
    )
    columns = {name: docs[name].take(unique_keys // vocab_size) for name in GROUP}
    columns["term"] = words.vocabulary.take(unique_keys % vocab_size)
    columns["count"] = np.bincount(inverse, counts, len(unique_keys)).astype(np.int64)
    return pa.record_batch(columns | {"documents": doc_counts})


def _chi_square_term(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _chi_square_term_sql(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def iter_joint_tables(
    frequencies: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the contingency tables for each chunk of rows in a term-by-group matrix.

    Each item holds the group and frequency of every one-hot column, and the Gram matrix. Chunks are
    halved until they need few enough columns. Rare terms need few, so their chunks stay large.
    """
    n_terms, n_groups = frequencies.shape
    levels, columns = np.unique(
        frequencies * n_groups + np.arange(n_groups), return_inverse=True
    )
    if len(levels) > PRODUCT_COLUMNS and n_terms > 1:
        yield from iter_joint_tables(frequencies[: n_terms // 2])
        yield from iter_joint_tables(frequencies[n_terms // 2 :])
        return
    indicators = np.zeros((n_terms, len(levels)), np.float32)
    np.put_along_axis(indicators, columns.reshape(n_terms, n_groups), 1, axis=1)
    yield levels % n_groups, levels // n_groups, indicators.T @ indicators


def _compute_block_excess(cell: pa.Table) -> pa.Table:
    """Compute pairwise divergence for one term block and tile pair, minus the zero-count baseline."""
    terms, sources = (
        cell[c].combine_chunks().dictionary_encode() for c in ("term", "source")
    )
    term_ids = terms.indices.to_numpy()
    group_ids = sources.indices.to_numpy()
    _, first_rows = np.unique(group_ids, return_index=True)
    zero_count_freqs, tiles = (
        cell[name].to_numpy()[first_rows] for name in ("unused", "tile")
    )
    frequencies = np.tile(zero_count_freqs, (len(terms.dictionary), 1))
    frequencies[term_ids, group_ids] = cell["share"].to_numpy()

    excess = -len(frequencies) * _chi_square_term(
        zero_count_freqs[:, None], zero_count_freqs
    )
    for group, frequency, joint in iter_joint_tables(
        frequencies[np.argsort(frequencies.sum(axis=1))]
    ):
        a, b = np.nonzero(joint)
        contributions = joint[a, b].astype(np.int64) * _chi_square_term(
            frequency[a], frequency[b]
        )
        np.add.at(excess, (group[a], group[b]), contributions)
    is_same_tile = cell["low"][0] == cell["high"][0]
    a, b = np.nonzero(excess * ((tiles[:, None] != tiles) | is_same_tile))
    names = {"source": sources.dictionary.take(a), "other": sources.dictionary.take(b)}
    return pa.table(
        {"lang": pa.repeat(cell["lang"][0], len(a)), **names, "excess": excess[a, b]}
    )


def _with_rank(rows: DataFrame, tiebreak_col: str) -> DataFrame:
    window = Window.partitionBy(*GROUP).orderBy(desc("value"), tiebreak_col)
    return rows.withColumn("rank", row_number().over(window))


@dataclass(frozen=True)
class TermProfiles:
    """Per-group term counts for a corpus.

    ``groups`` holds each group's total ``occurrences`` of vocabulary terms, along with its
    language's vocabulary size (``terms``) and ``lang_occurrences``. ``counts`` has a row for each
    vocabulary ``term`` that a group uses, with its ``count`` in the group and its ``lang_count``.
    """

    groups: DataFrame
    counts: DataFrame
    smoothing: int

    def _share(self, count: str, total: str) -> str:
        smoothed = f"CAST({count} + {self.smoothing} AS DECIMAL(20, 0)) * {SCALE}"
        return f"(1 + nvl({smoothed} div nullif({total} + {self.smoothing} * terms, 0), 0))"

    def _placed(self, rows: DataFrame) -> DataFrame:
        """Add the zero-count frequency (``unused``) and ``tile``, with one row per ``other_tile``."""
        n_tiles = f"ceil(sources / {TILE_GROUPS})"
        return rows.selectExpr(
            "*",
            f"{self._share('0', 'occurrences')} AS unused",
            f"pmod(xxhash64(source), {n_tiles}) AS tile",
            f"explode(sequence(0, {n_tiles} - 1)) AS other_tile",
        )

    def shares(self) -> DataFrame:
        """Join ``counts`` to the group statistics and add ``share`` and ``lang_share``."""
        return lookup(self.counts, self.groups, GROUP, "inner").selectExpr(
            "*",
            f"{self._share('count', 'occurrences')} AS share",
            f"{self._share('lang_count', 'lang_occurrences')} AS lang_share",
        )

    def distances(self) -> DataFrame:
        """Return the divergence (``value``) of each group from each ``other`` source in its language.

        ``rank`` starts at 1 for the most divergent source, with ties broken by name. All values are
        0 if the vocabulary is empty.
        """
        groups = self._placed(self.groups)
        n_blocks = f"ceil(terms / {BLOCK_TERMS})"
        tile_pair_exprs = (
            "least(tile, other_tile) AS low",
            "greatest(tile, other_tile) AS high",
        )
        common_exprs = (*GROUP, "unused", "tile", *tile_pair_exprs)
        term_exprs = ("term", "share", f"pmod(xxhash64(term), {n_blocks}) AS block")
        # An empty placeholder term puts every group in every block without affecting the sums.
        placeholder_exprs = ("''", "unused", f"explode(sequence(0, {n_blocks} - 1))")
        excess = (
            self._placed(self.shares())
            .selectExpr(*common_exprs, *term_exprs)
            .union(
                groups.filter("terms > 0").selectExpr(*common_exprs, *placeholder_exprs)
            )
            .groupBy("lang", "block", "low", "high")
            .applyInArrow(_compute_block_excess, _EXCESS)
        )
        other_groups = groups.filter("tile = other_tile").selectExpr(
            "lang", "other_tile", "source AS other", "unused AS other_unused"
        )
        baseline = (
            groups.repartition("lang", "tile", "other_tile")
            .join(other_groups, ["lang", "other_tile"])
            .filter("source <> other")
            .selectExpr(
                *GROUP,
                "other",
                f"terms * {_chi_square_term_sql('unused', 'other_unused')}",
            )
        )
        pairs = excess.union(baseline).groupBy(*GROUP, "other")
        return _with_rank(pairs.agg(*aliased_exprs(value="sum(excess)")), "other")

    def telling_terms(self, top: int = 10) -> DataFrame:
        """Return each group's ``top`` overrepresented terms relative to its language.

        Ties are broken by term.
        """
        overrepresented = self.shares().filter("share > lang_share")
        scored = overrepresented.selectExpr(
            *GROUP, "term", f"{_chi_square_term_sql('share', 'lang_share')} value"
        )
        return _with_rank(scored, "term").filter(col("rank") <= top)


def build_term_profiles(
    docs: DataFrame, min_documents: int = 10, smoothing: int = 2
) -> TermProfiles:
    """Count the terms in the full ``text`` of each document, grouped by ``lang`` and ``source``.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. A language's
    vocabulary consists of the terms found in at least ``min_documents`` of its rows. ``smoothing``
    is added to every count.

    A null text, language or source is treated as an empty string. Groups without terms are kept,
    rows are not deduplicated, and other columns are not read. Empty input produces no groups.
    """
    limit_batch_size(docs.sparkSession)
    filled_docs = docs.selectExpr(
        *(f"nvl({name}, '') AS {name}" for name in (*GROUP, "text"))
    )
    raw_counts = materialize(
        filled_docs.mapInArrow(partial(map_batches, _count_terms), _COUNTS)
        .groupBy(*GROUP, "term")
        .agg(*aliased_exprs(count="sum(count)", documents="sum(documents)"))
    )
    vocabulary = materialize(
        raw_counts.groupBy("lang", "term")
        .agg(*aliased_exprs(lang_count="sum(count)", documents="sum(documents)"))
        .filter(col("documents") >= min_documents)
        .drop("documents")
    )
    counts = materialize(
        raw_counts.drop("documents").join(vocabulary.hint("merge"), ["lang", "term"])
    )
    group_totals = materialize(
        counts.select(*GROUP, "count")
        .union(filled_docs.selectExpr(*GROUP, "0L"))
        .groupBy(*GROUP)
        .agg(*aliased_exprs(occurrences="sum(count)"))
    )
    lang_totals = (
        vocabulary.selectExpr("lang", "1L AS terms", "lang_count", "0L AS sources")
        .union(group_totals.selectExpr("lang", "0L", "0L", "1L"))
        .groupBy("lang")
        .agg(
            *aliased_exprs(
                terms="sum(terms)",
                lang_occurrences="sum(lang_count)",
                sources="sum(sources)",
            )
        )
    )
    groups = lookup(group_totals, materialize_table(lang_totals), "lang", "inner")
    return TermProfiles(materialize_table(groups), counts, smoothing)
