"""Tests for secret detection and redaction. All keys and passwords are synthetic test data."""

import hashlib
import math
import re
from itertools import pairwise
from random import Random
from statistics import fmean, pstdev

from pyspark.sql.functions import col

from newsloom.llm import plans, randomness, secret_scan
from tests.compare import assert_rows
from tests.llm.corpus import documents, make_edge_case_documents, get_physical_plan

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
NAME_PARTS = "get user account request handler factory service string builder index value".split()


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def key(rng, encoding, length):
    return "".join(rng.choices("".join(randomness.ENCODINGS[encoding]), k=length))


def generate_identifier(rng):
    words = [*rng.sample(NAME_PARTS, 5), f"v{rng.randrange(20)}"]
    return rng.choice(
        ["".join(map(str.title, words)), "_".join(words), "/".join(words)]
    )


def detect_secret_spans(spark, texts):
    rows = secret_scan.find_secrets(documents(spark, texts)).collect()
    return [row.spans for row in sorted(rows)]


def test_base_spans_match_reference_regexes_on_random_texts(spark):
    rng = Random(6)
    fragments = [*"=: \"'😀g\n", "token", "API_KEY", "ſecret"]
    fragments += ["AKIA", "ABCDEFGH12", "0123456789ab", "xyz"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(4000)]
    expected = list(map(base_spans, texts))
    assert {kind for spans in expected for kind, _, _ in spans} == set(REFERENCE_RULES)
    assert [
        [s for s in spans if s.kind in REFERENCE_RULES]
        for spans in detect_secret_spans(spark, texts)
    ] == expected


def test_p_values_are_near_uniform_for_random_keys_and_low_for_patterns(spark):
    rng = Random(7)
    keys = [
        key(rng, encoding, 40) for encoding in randomness.ENCODINGS for _ in range(250)
    ]
    # Each pattern targets a different test: skewed counts, uniform in two long runs, uniform but alternating.
    patterns = ["0a" * 5 + "f7" * 25, "".join(sorted("0123456789abcdef" * 3))]
    patterns.append("0f1e2d3c4b5a6978" * 3)
    text = col("text")
    score = randomness.non_randomness_score(
        text, randomness.infer_encoding(text).classes
    )
    p_values = [
        math.exp(-s)
        for (s,) in documents(spark, keys + patterns).select(score).collect()
    ]
    assert 0.4 < sum(p < 0.5 for p in p_values[:-3]) / len(keys) < 0.6
    assert sum(p < 0.01 for p in p_values[:-3]) / len(keys) < 0.03
    assert max(p_values[-3:]) < 1e-5


def test_detects_random_keys_and_ignores_identifiers(spark):
    rng = Random(8)
    keys = [
        key(rng, encoding, n)
        for encoding in randomness.ENCODINGS
        for n in (24, 40, 64) * 30
    ]
    identifiers = [generate_identifier(rng) for _ in range(1000)] + [
        "INTERNATIONALIZATIONS",
        "9" * 22,
    ]
    detected = detect_secret_spans(
        spark, [f"é {token}." for token in keys + identifiers]
    )
    key_matches = [
        (2, 2 + len(token)) in [s[1:] for s in spans]
        for token, spans in zip(keys, detected)
    ]
    assert sum(key_matches) > 0.95 * len(keys)
    assert sum(map(bool, detected[len(keys) :])) < 0.01 * len(identifiers)


def test_detects_keys_inside_paths_and_after_prefixes(spark):
    rng = Random(10)
    prefixes = ["", "service_live_key_", "/services/incoming/", "/web-hooks/"]
    texts = [prefix + key(rng, "base62", 32) for prefix in prefixes for _ in range(200)]
    identifiers = [rng.choice(prefixes) + generate_identifier(rng) for _ in range(1000)]
    detected = detect_secret_spans(spark, texts + identifiers)
    for index, prefix in enumerate(prefixes):
        detected_for_prefix, key_start = detected[200 * index :][:200], len(prefix)
        assert (
            sum(
                any(s.start <= key_start == s.end - 32 for s in spans)
                for spans in detected_for_prefix
            )
            >= 190
        )
    assert sum(map(bool, detected[len(texts) :])) < 0.01 * len(identifiers)


def compute_reference_surprisal(token, char_classes):
    alphabet = "".join(char_classes)
    n_pairs = len(token) - 1

    def two_sided_surprisal(z):
        return abs(z) * (0.717 + 0.416 * abs(z))

    def chi_squared_surprisal(bins):
        expected_counts = [len(token) * len(chars) / len(alphabet) for chars in bins]
        statistic = sum(
            (sum(map(token.count, chars)) - e) ** 2 / e
            for chars, e in zip(bins, expected_counts)
        )
        variance = 2 / 9 / (len(bins) - 1)
        z = (math.cbrt(statistic / (len(bins) - 1)) - 1 + variance) / variance**0.5
        tail_prob = math.exp(-two_sided_surprisal(z)) / 2
        return -math.log(tail_prob if z > 0 else 1 - tail_prob)

    indices = range(len(alphabet))
    standardized = [
        (alphabet.index(symbol) - fmean(indices)) / pstdev(indices) for symbol in token
    ]
    runs_z = (
        2 * sum(a * b < 0 for a, b in pairwise(standardized)) - n_pairs
    ) / n_pairs**0.5
    serial_z = sum(a * b for a, b in pairwise(standardized)) / n_pairs**0.5
    order_surprisal = two_sided_surprisal(runs_z) + two_sided_surprisal(
        (serial_z + 0.75 * runs_z) / (1 - 0.75**2) ** 0.5
    )
    total = (
        chi_squared_surprisal(alphabet)
        + chi_squared_surprisal(char_classes)
        + order_surprisal
    )
    return total - math.log(sum(total**n / math.factorial(n) for n in range(4)))


def test_randomness_tests_and_rejection_threshold_match_reference(spark):
    rng = Random(11)
    char_classes = randomness.ENCODINGS["base62"]
    tokens = [
        f"Zz9{key(rng, 'base62', 33 - n % 20)}{'a' * (n % 20)}" for n in range(300)
    ]
    quantized_scores = [
        min(int(16 * compute_reference_surprisal(token, char_classes)), 800)
        for token in tokens
    ]
    ranked = enumerate(sorted(quantized_scores, reverse=True), 1)
    threshold = min(
        score
        for rank, score in ranked
        if math.exp(-score / 16) <= 0.01 * rank / len(quantized_scores)
    )
    assert list(map(bool, detect_secret_spans(spark, tokens))) == [
        score < threshold for score in quantized_scores
    ]


def test_rejection_threshold_adapts_to_corpus_per_length_bucket(spark):
    rng = Random(9)
    keys = [key(rng, "base62", length) for length in (40, 200) for _ in range(100)]
    thresholds = secret_scan.compute_rejection_thresholds(
        documents(spark, keys + ["a1" * 20] * 3000)
    )
    patterned_bucket, random_bucket = (
        int(2 * math.log2(length)) for length in (40, 200)
    )
    assert thresholds[patterned_bucket] < thresholds.get(random_bucket, math.inf)


def test_redaction_replaces_secrets_with_placeholders(spark):
    texts = [
        f'a token = "{"0123456789abcdef" * 2}" b',
        "AKIA" + "EXAMPLE0" * 2 + " é",
        "token: no",
    ]
    redacted = secret_scan.redact_secrets(documents(spark, texts)).collect()
    assert [row.text for row in sorted(redacted)] == [
        'a [ASSIGN]" b',
        "[ACCESS] é",
        "token: no",
    ]


def test_handles_edge_case_rows_long_token_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark)
    result_df = secret_scan.find_secrets(edge_case_df)
    flagged_df = result_df.filter("size(spans) > 0")
    assert_rows(flagged_df.select("doc_id", "spans"), [(5, [("hex", 0, 300_000)])])
    assert result_df.count() == edge_case_df.count() and not re.search(
        "Exchange|Python", get_physical_plan(result_df)
    )
    assert detect_secret_spans(spark, [key(Random(1), "base64", 200_000)]) == [
        [("random_base64", 0, 200_000)]
    ]
    assert secret_scan.redact_secrets(edge_case_df.limit(0)).collect() == []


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
        plans.secrets(spark, sample), [build_expected_row(*row) for row in docs]
    )
