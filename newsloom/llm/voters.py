"""Weak supervision for toxicity: lexicon and regex labeling functions, plus lexicon mining."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, log

from newsloom.functions.expressions import aliased_exprs
from newsloom.llm.batches import (
    batch_udf,
    limit_batch_size,
    map_batches,
    offsets_to_segment_ids,
)
from newsloom.llm.words import split_words
from newsloom.sources.scratch import materialize

STEM_LENGTHS = (4, 5, 7)
# Log-likelihood ratio threshold. About 1 in 10,000 unrelated terms reaches it by chance.
MIN_EVIDENCE = 9.0
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_OTHER_PUNCTUATION = "¡¿«»‘’“”„…–—"
_TERM_COUNTS_SCHEMA = "term string, texts double, toxic double"


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that votes for ``label`` if a text contains one of its terms or matches its RE2 pattern.

    Otherwise it abstains. A term is a lowercase word, or a stem with a length in ``STEM_LENGTHS``
    followed by ``*``.
    """

    name: str
    label: int
    terms: tuple[str, ...] = ()
    pattern: str | None = None


def _make_lexicon_function(name: str, words: str, label: int = 1) -> LabelingFunction:
    return LabelingFunction(name, label, tuple(words.split()))


# Common abusive words and phrases, plus two indicators of non-toxic text.
LABELING_FUNCTIONS = (
    _make_lexicon_function(
        "fools", "idiot idiots moron morons imbecile cretin dimwit halfwit dumbass"
    ),
    _make_lexicon_function("stupidity", "stupid dumb idiotic moronic brainless"),
    _make_lexicon_function(
        "mockery", "loser losers clown clowns jerk freak creep weirdo"
    ),
    _make_lexicon_function("contempt", "pathetic worthless despicable contemptible"),
    _make_lexicon_function("disgust", "disgusting repulsive revolting vile"),
    _make_lexicon_function("dehumanising", "scum scumbag trash vermin filth subhuman"),
    _make_lexicon_function("profanity", "fuck* shit shitty bullshit"),
    _make_lexicon_function(
        "vulgar_names",
        "asshole assholes bitch bitches bastard bastards dickhead wanker",
    ),
    _make_lexicon_function(
        "german", "arschloch vollidiot dummkopf trottel abschaum scheiße wichser"
    ),
    _make_lexicon_function(
        "french", "connard connasse crétin imbécile abruti salaud salope"
    ),
    _make_lexicon_function(
        "spanish", "idiota imbécil estúpido gilipollas pendejo cabrón escoria"
    ),
    LabelingFunction(
        "name_calling",
        1,
        pattern=r"\byou(?:'re| are) (?:nothing but|a waste|a disgrace)\b",
    ),
    LabelingFunction(
        "silencing",
        1,
        pattern=r"\b(?:shut (?:up|your)|get lost|go to hell|nobody likes you)\b",
    ),
    LabelingFunction(
        "threat",
        1,
        pattern=r"\b(?:kill|hurt|beat|destroy) (?:you|yourself)\b|\bhope you die\b",
    ),
    LabelingFunction(
        "hatred", 1, pattern=r"\b(?:hate|despise) (?:you|your kind|those people)\b"
    ),
    LabelingFunction(
        "masked",
        1,
        pattern=r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|[i1]d[i1]0t)",
    ),
    _make_lexicon_function(
        "courtesy", "thanks thank kindly appreciate danke merci gracias", label=0
    ),
    LabelingFunction("citation", 0, pattern=r"\baccording to\b|\bet al\.|\bdoi:"),
)


class Terms:
    """The terms in a batch of texts: lowercased words without punctuation, and their stems."""

    def __init__(self, texts: pa.Array) -> None:
        text_bytes = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        cleaned = pa.array(
            [text.translate(_PUNCTUATION_TO_SPACE) for text in text_bytes], pa.binary()
        )
        self.words = split_words(cleaned.view(pa.string()))
        normalized = pc.utf8_trim(
            pc.utf8_lower(self.words.vocabulary), _OTHER_PUNCTUATION
        )
        self.forms = [normalized]
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(normalized, 0, length), "*", ""
            )
            long_enough = pc.greater_equal(pc.utf8_length(normalized), length)
            self.forms.append(pc.if_else(long_enough, stems, None))

    def distinct(self) -> pa.Array:
        return pa.concat_arrays(self.forms).unique().drop_null()

    def among(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``vocabulary`` terms in each text, and the per-text offsets.

        ``vocabulary`` must not contain duplicates.
        """
        text_ids = offsets_to_segment_ids(self.words.offsets)
        packed_pairs = []
        for form in self.forms:
            term_ids = (
                pc.index_in(form, vocabulary).fill_null(-1).to_numpy()[self.words.codes]
            )
            matches = np.flatnonzero(term_ids >= 0)
            packed_pairs.append(
                text_ids[matches].astype(np.int64) << 32 | term_ids[matches]
            )
        unique_pairs, _ = np.unique(np.concatenate(packed_pairs), return_counts=True)
        start_keys = np.arange(len(self.words.offsets)) << 32
        return unique_pairs.astype(np.int32), np.searchsorted(unique_pairs, start_keys)


def apply_labeling_functions(
    labeling_functions: Sequence[LabelingFunction], texts: pa.Array
) -> np.ndarray:
    """Return a boolean (texts x labeling functions) matrix, true where a function does not abstain."""
    vocabulary = pa.array(
        sorted({term for lf in labeling_functions for term in lf.terms}), pa.string()
    )
    term_ids, offsets = Terms(texts).among(vocabulary)
    text_ids = offsets_to_segment_ids(offsets)
    votes = np.zeros((len(texts), len(labeling_functions)), bool)
    for lf_index, lf in enumerate(labeling_functions):
        in_lexicon = pc.is_in(vocabulary, pa.array(lf.terms, pa.string())).to_numpy(
            zero_copy_only=False
        )
        votes[text_ids[in_lexicon[term_ids]], lf_index] = True
        if lf.pattern:
            matched = pc.match_substring_regex(texts, lf.pattern, ignore_case=True)
            votes[:, lf_index] |= matched.fill_null(False).to_numpy(
                zero_copy_only=False
            )
    return votes


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    terms = Terms(batch["text"])
    vocabulary = terms.distinct()
    term_ids, offsets = terms.among(vocabulary)
    targets, weights = (
        batch[name].to_numpy()[offsets_to_segment_ids(offsets)]
        for name in ("target", "weight")
    )
    sums = (
        np.bincount(term_ids, values, len(vocabulary))
        for values in (weights, weights * targets)
    )
    text_counts, toxic_counts = (values.astype(float) for values in sums)
    return pa.record_batch(
        {"term": vocabulary, "texts": text_counts, "toxic": toxic_counts}
    ).filter(text_counts > 0)


def telling_terms(sample: DataFrame, min_precision: float) -> list[str]:
    """Return the terms in ``text`` significantly associated with a ``target`` near 1.

    Terms are ranked by descending log-likelihood ratio of their toxicity rate against the base
    rate. Rows are weighted by ``weight``. The sample must be bounded, because its terms are
    collected to the driver.
    """
    limit_batch_size(sample.sparkSession)
    sample = sample.select("text", col("target").cast("double"), "weight")
    smoothed_rate = "(nvl(sum(weight * target), 0) + 0.5) / (nvl(sum(weight), 0) + 1)"
    (base_rate,) = sample.selectExpr(f"round({smoothed_rate}, 9)").first()
    term_rate = col("toxic") / col("texts")
    log_likelihood_ratio = col("toxic") * log(term_rate / base_rate) + coalesce(
        (col("texts") - col("toxic")) * log((1 - term_rate) / (1 - base_rate)), lit(0)
    )
    significant_terms = (
        sample.mapInArrow(partial(map_batches, _count_terms), _TERM_COUNTS_SCHEMA)
        .groupBy("term")
        .agg(*aliased_exprs(texts="round(sum(texts), 6)", toxic="round(sum(toxic), 6)"))
        .filter(
            (term_rate >= min_precision)
            & (term_rate > base_rate)
            & (log_likelihood_ratio >= MIN_EVIDENCE)
        )
        .select(-log_likelihood_ratio, "term")
    )
    return [row.term for row in sorted(significant_terms.collect())]


def mine_lexicons(
    labeled: DataFrame, seed_lfs: Sequence[LabelingFunction], max_lexicons: int = 12
) -> list[LabelingFunction]:
    """Mine lexicons, in any language, for the texts with ``label`` 1 that ``seed_lfs`` miss.

    A stem is dropped if it is a prefix of another mined term, so that each word votes only once.
    """
    toxic_lfs = [lf for lf in seed_lfs if lf.label]

    def has_toxic_vote(texts: pa.Array) -> pa.Array:
        return pa.array(apply_labeling_functions(toxic_lfs, texts).any(axis=1))

    unflagged = materialize(
        labeled.filter(~batch_udf(lambda: has_toxic_vote, "boolean")("text"))
    )
    candidates = telling_terms(
        unflagged.withColumnRenamed("label", "target"), min_precision=0.6
    )
    sorted_terms = sorted(
        candidates, key=lambda term: (term.rstrip("*"), not term.endswith("*"))
    )
    redundant_stems = {
        a for a, b in pairwise(sorted_terms) if a.endswith("*") and b.startswith(a[:-1])
    }
    selected_terms = [term for term in candidates if term not in redundant_stems]
    lexicons = (
        tuple(selected_terms[i::max_lexicons])
        for i in range(min(max_lexicons, len(selected_terms)))
    )
    return [
        LabelingFunction(f"mined_{i}", 1, terms) for i, terms in enumerate(lexicons)
    ]
