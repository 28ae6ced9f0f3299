"""Find, extract and replace text spans using only built-in expressions.

A span is a struct of zero-based code point offsets: ``start`` (inclusive) and ``end`` (exclusive).
All operations are row-local and run in roughly linear time regardless of the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    array_sort,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

CONTEXT_CHARS = 48


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an associative operation, doubling the stride each pass.

    Appending to an array element by element would take quadratic time.
    """

    def apply_pass(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def build_exponents(bound: Column) -> Column:
        return sequence(lit(0), log2(size(bound) + 0.5).cast("int"))

    return let(
        values, lambda bound: aggregate(build_exponents(bound), bound, apply_pass)
    )


def find_matches(text: Column, pattern: str) -> Column:
    """Find the leftmost non-overlapping matches of a pattern, which must not match the empty string.

    Each match is a span with its ``value`` and the context ``before`` and ``after`` it. Context is
    truncated at ``CONTEXT_CHARS`` characters or at the adjacent match.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            scan(lengths, lambda a, b: a + b),
            lambda end, i: struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_spans_or_empty(values: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(values, gaps))
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans_or_empty)


def _with_slicer(
    text: Column, body: Callable[[Callable[..., Column]], Column]
) -> Column:
    """Call ``body`` with a random-access slice function that avoids rescanning the text."""

    def make_slicer(utf32_bytes: Column) -> Callable[[Column, Column], Column]:
        # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
        bom = lit(b"\x00\x00\xfe\xff")
        return lambda start, end: decode(
            concat(bom, substring(utf32_bytes, 4 * start + 1, 4 * (end - start))),
            "UTF-32",
        )

    return let(
        encode(text, "UTF-32"), lambda utf32_bytes: body(make_slicer(utf32_bytes))
    )


def cut(text: Column, spans: Column) -> Column:
    """Extract the substring covered by each span."""
    return _with_slicer(
        text, lambda slicer: transform(spans, lambda s: slicer(s.start, s.end))
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its ``kind``, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Text without spans, including
    null text, is returned unchanged.
    """

    def build_redacted_text(
        slicer: Callable[..., Column], ordered: Column, max_ends: Column
    ) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            placeholder = concat(lit("["), upper(span.kind), lit("]"))
            return when(
                span.start >= max_ends[i],
                concat(slicer(max_ends[i], span.start), placeholder),
            )

        suffix = slicer(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(ordered, build_segment), ""), suffix)

    def replace_spans(ordered: Column) -> Column:
        max_ends = scan(array_prepend(ordered["end"], 0), greatest)
        return let(
            max_ends,
            lambda ends: _with_slicer(
                text, lambda slicer: build_redacted_text(slicer, ordered, ends)
            ),
        )

    sorted_spans = array_sort(
        spans,
        lambda a, b: when(a.start == b.start, b.end - a.end).otherwise(
            a.start - b.start
        ),
    )
    return when(size(spans) > 0, let(sorted_spans, replace_spans)).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )
