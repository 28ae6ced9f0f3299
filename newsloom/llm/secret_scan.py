"""Secrets in texts: known forms, and any long token that passes for random.

Every token of enough bits takes the tests of ``randomness``, and so do its parts between ``/``,
``-`` and ``_``. Words, paths and identifiers fail them, and are dismissed. How much evidence that
takes is set over the whole corpus by the Benjamini-Hochberg procedure, so that real keys are
expected to be at most a given share of the dismissed tokens. The tests gain power with length, so
each class of lengths gets its own bar.

Only built-in expressions are used, and nothing but a histogram of fixed size is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    desc,
    exp,
    flatten,
    floor,
    inline_outer,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
)

from newsloom.llm.randomness import infer_encoding, non_randomness_score
from newsloom.llm.spans import find_matches, let, redact

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
# Forms that are secrets whether or not they look random.
BASE_PATTERNS = {
    "assign": _ASSIGNMENT,
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6

FALSE_DISCOVERY_RATE = 0.01
# Twenty symbols hold at least 80 bits in each of the encodings.
TOKEN = "[A-Za-z0-9+/_-]{20,}"
# A key may also be one step of a path, or follow a prefix such as "live_key_".
TOKEN_PARTS = ("[A-Za-z0-9_-]{20,}", "[A-Za-z0-9+]{20,}")
# Random tokens of this length practically always mix letters with digits, or cases many times.
_MIXED_CHARS_PATTERN = r"[A-Za-z][0-9]|[0-9][A-Za-z]|\A(?:[^a-z]*+[a-z]++[A-Z]){4}"
# Surprise is rounded down to such steps, and any beyond the last one counts alike.
STEPS_PER_UNIT, LAST_STEP = 16, 800


def _score_token(token: Column) -> Column:
    """A token's ``encoding``, ``length_class`` and ``step`` of surprise; null if it is no key."""

    def tested(encoding: Column) -> Column:
        step = floor(STEPS_PER_UNIT * non_randomness_score(token, encoding.classes))
        verdict = struct(
            encoding["name"].alias("encoding"),
            floor(2 * log2(length(token))).cast("int").alias("length_class"),
            least(step, lit(LAST_STEP)).alias("step"),
        )
        return when(encoding.isNotNull(), verdict)

    return when(token.rlike(_MIXED_CHARS_PATTERN), let(infer_encoding(token), tested))


def compute_rejection_thresholds(
    docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE
) -> dict[int, int]:
    """For each class of lengths, the step of surprise from which its tokens are dismissed.

    All tokens of all texts count. A class, of which there are at most 62, is absent if none of
    its tokens can be dismissed at the given false-discovery rate.
    """

    def with_parts(token: Column) -> Column:
        parts = (regexp_extract_all(token, lit(part), 0) for part in TOKEN_PARTS)
        return array_distinct(concat(array(token), *parts))

    tokens = flatten(transform(regexp_extract_all("text", lit(TOKEN), 0), with_parts))
    # An outer generator is not preceded by a filter that would run all the tests a second time.
    histogram = (
        docs.select(inline_outer(transform(tokens, _score_token)))
        .filter("step IS NOT NULL")
        .groupBy("length_class", "step")
        .count()
    )
    peers = Window.partitionBy("length_class")
    rank = F.sum("count").over(peers.orderBy(desc("step")))
    allowed = rate * rank / F.sum("count").over(peers)
    passed = histogram.withColumn(
        "passed", exp(-col("step") / STEPS_PER_UNIT) <= allowed
    )
    return dict(
        passed.filter("passed").groupBy("length_class").agg(F.min("step")).collect()
    )


def _build_span(match: Column, order: int, kind: Column) -> Column:
    return struct(
        match.start.alias("start"),
        lit(order).alias("order"),
        match.end.alias("end"),
        kind.alias("kind"),
    )


def _find_pattern_spans(text: Column, order: int, kind: str) -> Column:
    if kind == "assign":
        possible = when(text.contains("=") | text.contains(":"), text)
        matches = F.filter(
            find_matches(possible, _ASSIGNMENT),
            lambda m: length(regexp_extract(m.value, _ASSIGNMENT, 2))
            >= MIN_ASSIGNED_LENGTH,
        )
    else:
        matches = find_matches(text, BASE_PATTERNS[kind])
    return transform(matches, lambda match: _build_span(match, order, lit(kind)))


def _find_random_token_spans(text: Column, bars: Mapping[int, int]) -> Column:
    bar = lit([bars.get(length_class, LAST_STEP + 1) for length_class in range(64)])
    reported_anyway = rf"\A(?:{BASE_PATTERNS['access']}|{BASE_PATTERNS['hex']})\z"

    def if_random(match: Column) -> Column:
        return let(
            when(~match.value.rlike(reported_anyway), _score_token(match.value)),
            lambda verdict: when(
                verdict.step < bar[verdict.length_class],
                _build_span(
                    match, len(BASE_PATTERNS), concat(lit("random_"), verdict.encoding)
                ),
            ),
        )

    def of_token(token: Column) -> Column:
        def placed(part: Column, offset: Column | int) -> Column:
            bounds = ((part[name] + offset).alias(name) for name in ("start", "end"))
            return struct(*bounds, part.value.alias("value"))

        def parts(pattern: str) -> Column:
            return transform(
                find_matches(token.value, pattern), lambda p: placed(p, token.start)
            )

        def whole_or_parts(spans: Column) -> Column:
            passed = F.filter(spans, lambda span: span.isNotNull())
            return when(spans[0].isNull(), passed).otherwise(F.slice(spans, 1, 1))

        tested = array_distinct(
            concat(array(placed(token, 0)), *map(parts, TOKEN_PARTS))
        )
        return let(transform(tested, if_random), whole_or_parts)

    return flatten(transform(find_matches(text, TOKEN), of_token))


def detect_secret_spans(text: Column, bars: Mapping[int, int]) -> Column:
    """The ``kind``, ``start`` and ``end`` of all secrets in a whole text, given the corpus's bars.

    The kinds are those of ``BASE_PATTERNS``, each with its whole leftmost non-overlapping matches,
    and ``random_<encoding>``. Spans come by start, then in that order, and they may overlap. A
    null or empty text has none.
    """
    base = (
        _find_pattern_spans(text, order, kind)
        for order, kind in enumerate(BASE_PATTERNS)
    )
    return transform(
        sort_array(concat(*base, _find_random_token_spans(text, bars))),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )


def find_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Add or replace ``spans``, those of each row's ``text``, however long it is.

    Every row stays with its other columns, repeats too, and an empty table stays empty.
    """
    return docs.withColumn(
        "spans",
        detect_secret_spans(col("text"), compute_rejection_thresholds(docs, rate)),
    )


def redact_secrets(docs: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Replace the secrets in ``text`` by their kind. Nothing else changes; null stays null."""
    text = col("text")
    spans = detect_secret_spans(text, compute_rejection_thresholds(docs, rate))
    return docs.withColumn("text", let(spans, lambda found: redact(text, found)))
