"""Detect PII by matching regex patterns, validating the matches and scoring them by context.

All logic uses row-level built-in expressions, so a scan needs no Python UDFs or shuffles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    concat_ws,
    conv,
    exists,
    forall,
    least,
    left,
    lit,
    regexp_count,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substr,
    transform,
    when,
)

from newsloom.llm.spans import find_matches, let, redact, total

MIN_SCORE = 0.5
# Score boost for a nearby positive context word, and penalty for a negative one.
SUPPORT, OPPOSITION = 0.3, 0.2
# Context words that suggest a number is not PII.
NEGATIVE_CONTEXT_WORDS = (
    "version|build|release|isbn|order|invoice|tracking|serial|sku|dummy|placeholder"
)


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, position: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return when(product > 9, product - 9).otherwise(product)

    return total(transform(split(reverse(digits), ""), weight_digit)) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate the check digits of an IBAN with spaces removed (ISO 7064)."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_card(value: Column) -> Column:
    return let(_digits(value), lambda d: F.length(d).between(13, 19) & passes_luhn(d))


def _is_iban(value: Column) -> Column:
    iban = replace(value, lit(" "))
    return let(iban, lambda x: F.length(x).between(15, 34) & passes_mod_97(x))


def _is_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_ipv6(value: Column) -> Column:
    n_groups = regexp_count(value, lit("[^:]+"))
    n_double_colons = regexp_count(value, lit("(?=::)"))
    return when(n_double_colons == 0, n_groups == 8).otherwise(
        (n_double_colons == 1) & n_groups.between(3, 7)
    )


def _is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(9, 15)


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of PII.

    Matches of ``pattern`` that pass the ``confirm`` validator get the base ``score``, which nearby
    ``context`` words boost. Texts with none of the ``hints`` characters cannot match and are skipped.
    """

    kind: str
    pattern: str
    hints: str
    score: float
    context: str
    confirm: Callable[[Column], Column] | None = None


DIGITS = "0123456789"
_CARD_WORDS = "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta"
_PHONE_WORDS = "phone|tel|telephone|mobile|cell|call|fax|telefon|téléphone|teléfono"
_BANK_WORDS = "iban|account|bank|konto|compte|cuenta"
_HOST_WORDS = "ip|ipv4|ipv6|address|host|client|login"
# Country codes by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY DO GT HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}
_IBAN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()
)

# High-confidence patterns: context never lowers them below MIN_SCORE. Lookbehinds and possessive
# quantifiers don't affect matches; they keep time linear and avoid stack overflow on very long runs.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        0.8,
        "email|e-mail|mail|contact|correo|courriel",
    ),
    Recogniser(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", DIGITS, 0.7, _HOST_WORDS, _is_ipv4
    ),
    Recogniser("card", r"[0-9](?:[ -]?[0-9])++", DIGITS, 0.8, _CARD_WORDS, _is_card),
    Recogniser("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", 0.7, _PHONE_WORDS, _is_phone),
)
RECOGNISERS = (
    *BASE_RECOGNISERS,
    Recogniser(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN})\b",
        DIGITS,
        0.8,
        _BANK_WORDS,
        _is_iban,
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?!:?\w)",
        ":",
        0.6,
        _HOST_WORDS,
        _is_ipv6,
    ),
    # Ambiguous numeric patterns that only reach MIN_SCORE with a positive context word.
    Recogniser(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        "-",
        0.4,
        "ssn|social security|taxpayer",
        _is_ssn,
    ),
    Recogniser(
        "local_phone",
        r"(?=[(0-9])(?<![\w+(])(?<![0-9)][ .-])"
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![ .-]?[0-9])",
        DIGITS,
        0.3,
        _PHONE_WORDS,
        _is_phone,
    ),
    Recogniser(
        "birth_date",
        r"(?=[0-9])\b(?:[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][0-9]{4})\b",
        DIGITS,
        0.2,
        "born|birth|birthday|dob|geboren|naissance|nacimiento",
    ),
)


def _find_scored_spans(text: Column, recogniser: Recogniser) -> Column:
    def has_context(match: Column, words: str) -> Column:
        context = concat_ws(" ", match["before"], match["after"])
        return context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

    def score_match(match: Column) -> Column:
        adjustment = SUPPORT * has_context(
            match, recogniser.context
        ) - OPPOSITION * has_context(match, NEGATIVE_CONTEXT_WORDS)
        return struct(
            lit(recogniser.kind).alias("kind"),
            match.start.alias("start"),
            match.end.alias("end"),
            F.round(least(recogniser.score + adjustment, lit(1.0)), 6).alias("score"),
        )

    matches = find_matches(text, recogniser.pattern)
    if recogniser.confirm:
        matches = F.filter(matches, lambda match: recogniser.confirm(match.value))
    has_hint = exists(lit(list(recogniser.hints)), lambda hint: text.contains(hint))
    return when(has_hint, transform(matches, score_match)).otherwise(array())


def detect_pii_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the ``kind``, ``start``, ``end`` and ``score`` of every PII span in the full text.

    Spans are ordered by recogniser, then by start offset. Each kind uses leftmost non-overlapping
    matches; a match that fails validation is dropped, not retried. Spans of different kinds may
    overlap. Null or empty text yields no spans.
    """
    spans = concat(
        *(_find_scored_spans(text, recogniser) for recogniser in recognisers)
    )
    return F.filter(spans, lambda span: span.score >= min_score)


def find_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace a ``spans`` column with the PII found in ``text``, with no length limit.

    All rows (including duplicates) and other columns are preserved. Empty input gives empty output.
    """
    return docs.withColumn(
        "spans", detect_pii_spans(col("text"), recognisers, min_score)
    )


def redact_pii(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with its kind, leaving nulls and other data unchanged."""
    text = col("text")
    spans = detect_pii_spans(text, recognisers, min_score)
    return docs.withColumn(
        "text", let(spans, lambda pii_spans: redact(text, pii_spans))
    )
