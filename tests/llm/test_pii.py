"""Tests for PII detection and redaction. All addresses and numbers are synthetic test data."""

import hashlib
import re
from random import Random

from newsloom.llm import pii, plans
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_edge_case_documents, get_physical_plan


def extract_digits(value):
    return [int(c) for c in value if c.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 13 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def detect_pii_spans(spark, texts):
    rows = pii.find_pii(documents(spark, texts)).collect()
    return [row.spans for row in sorted(rows)]


def test_base_spans_match_reference_regexes_on_random_texts(spark):
    rng = Random(5)
    fragments = [
        *"a_@.+- (😀é0\n",
        "a@b.c",
        "1.2.",
        "255",
        "256",
        "4111 1111 1111 1111",
    ]
    fragments += ["+49 30 ", "12345", " version ", " order "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    expected = list(map(base_spans, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == set(REFERENCE_RULES)
    detected = detect_pii_spans(spark, texts)
    assert [
        [s[:3] for s in spans if s.kind in REFERENCE_RULES] for spans in detected
    ] == expected


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "to DE89 3704 0044 0532 0130 00 NOW": ["iban"],
        "to GB82WEST12345698765432.": ["iban"],
        "to GB82WEST12345698765433.": [],
        "my SSN is 078-05-1120": ["ssn"],
        "part 078-05-1120": [],
        "my SSN is 666-05-1120": [],
        "call (202) 555-0143": ["local_phone"],
        "lot (202) 555-0143": [],
        "call +1 (202) 555-0143": ["phone"],
        "born 1980-02-29": ["birth_date"],
        "due 1980-02-29": [],
        "from 2001:db8::8a2e:370:7334": ["ipv6"],
        "at 12:30:45": [],
    }
    assert [
        [s.kind for s in spans] for spans in detect_pii_spans(spark, cases)
    ] == list(cases.values())


def test_context_adjusts_score_without_dropping_base_spans(spark):
    detected = detect_pii_spans(
        spark, ["host 10.0.0.1", "see 10.0.0.1", "version 10.0.0.1"]
    )
    assert [span.score for (span,) in detected] == [1.0, 0.7, 0.5]


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    texts = ["﻿😀 a@b.example﻿, x@10.0.0.1 and 10.0.0.2", "nothing", "", None]
    redacted = pii.redact_pii(documents(spark, texts)).collect()
    expected = ["﻿😀 [EMAIL]﻿, [EMAIL] and [IP]", *texts[1:]]
    assert [row.text for row in sorted(redacted)] == expected


def test_long_runs_and_many_spans_avoid_quadratic_runtime(spark):
    texts = [
        "1" * 400_000,
        "a" * 400_000 + "@",
        "a@b" + ".c" * 200_000,
        "é a@b.c" * 40_000,
    ]
    detected = detect_pii_spans(spark, texts)
    assert [len(spans) for spans in detected] == [0, 0, 1, 40_000]
    assert detected[3][-1].end == len(texts[3])


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark)
    result_df = pii.find_pii(edge_case_df)
    assert [row.spans for row in result_df.collect()] == [[]] * edge_case_df.count()
    assert not re.search("Exchange|Python", get_physical_plan(result_df))
    assert_rows(pii.redact_pii(edge_case_df), edge_case_df.collect())
    assert pii.find_pii(edge_case_df.limit(0)).collect() == []


def test_sample_report_matches_reference(spark, sample):
    def build_expected_row(doc_id, text):
        spans = base_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    docs = (
        plans.read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    assert_rows(
        plans.personal_data(spark, sample), [build_expected_row(*row) for row in docs]
    )
