"""Tests that piecewise hash similarity tracks edit size and distinguishes unrelated texts."""

from random import Random
from statistics import mean

import pytest
from xxhash import xxh3_64_intdigest

from newsloom.llm import fingerprints
from newsloom.llm.fingerprints import compare, edit_distance, piecewise_hash
from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)


def likeness(a, b):
    return compare(piecewise_hash(a), piecewise_hash(b))


def test_edit_distance_matches_dynamic_programming_reference():
    rng = Random(0)
    for _ in range(300):
        a, b = ("".join(rng.choices("abc", k=rng.randrange(80))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            prev_row, row = row, [i]
            for j, y in enumerate(b):
                row.append(prev_row[j] if x == y else 1 + min(prev_row[j + 1], row[j]))
        assert edit_distance(a, b) == row[-1]


@pytest.mark.parametrize("words", [40, 400, 20_000])
def test_similarity_approximates_text_overlap(words):
    rng = Random(words)
    scores_by_overlap = {0.9: [], 0.5: [], 0.0: []}
    for _ in range(30):
        text = generate_text(rng, words)
        other_text = generate_text(rng, words)
        for overlap, scores in scores_by_overlap.items():
            prefix_length = int(overlap * len(text))
            scores.append(
                likeness(text, text[:prefix_length] + other_text[prefix_length:])
            )
    for overlap, scores in scores_by_overlap.items():
        assert mean(scores) == pytest.approx(overlap, abs=0.07)


def test_chunks_are_content_defined_and_cover_entire_text():
    text = generate_text(Random(1), 5000)
    assert likeness(text, "shifted " + text) > 0.9
    assert 0.9 < likeness(text, text + " and one more word") < 1
    assert piecewise_hash("abcdefgh " * 9000 + "x") != piecewise_hash(
        "abcdefgh " * 9000 + "y"
    )


def make_repetitive_prefixes():
    """Yield a prefix of one repeated random line (about 1/7 of the text) and two different bodies."""
    rng = Random(2)
    for _ in range(300):
        prefix = f"{generate_text(rng, 4)[:15]}\n" * 150
        yield prefix, *(generate_text(rng, 5000)[:15_000] for _ in range(2))


def test_different_bodies_score_low_despite_shared_repetitive_prefix():
    for prefix, body, other_body in make_repetitive_prefixes():
        assert likeness(prefix + body, prefix + other_body) < 0.35


def test_identical_bodies_score_high_despite_repetitive_prefix():
    for prefix, body, _ in make_repetitive_prefixes():
        assert likeness(prefix + body, body) > 0.75


def test_many_distinct_chunks_increase_block_size():
    rng = Random(3)
    for _ in range(200):
        label = generate_text(rng, 4)[:15]
        lines = [f"{label} {rng.randrange(10**8):08}\n" for _ in range(1000)]
        text = "".join(lines[:600])
        other_text = "".join(lines[:200] + lines[600:])
        assert len(piecewise_hash(text)) <= 270
        assert likeness(text, other_text) < 0.7


def test_compare_requires_block_sizes_within_factor_of_two():
    assert compare("6:ABCDEFGH:abcdefgh", "12:abcdefgh:XYZ") == 1
    assert compare("6:ABCDEFGH:abcdefgh", "24:ABCDEFGH:abcdefgh") == 0
    assert compare("3::", "3::") == 1 and compare("3::", piecewise_hash("a")) == 0
    assert compare(None, "3::") is None and compare("3::", "no fingerprint") is None


def compute_reference_signature(data, block_size):
    """Return one symbol per chunk, finding chunk boundaries with a bytewise rolling hash."""
    window, start, signature = 2**56 - 1, 0, ""
    for end, byte in enumerate(data, 1):
        window = window >> 8 | byte << 48
        mixed = window * 0x9E3779B97F4A7C15 % 2**64
        rolling_hash = (mixed ^ mixed >> 32) * 0x9E3779B97F4A7C15 % 2**64 >> 32
        if rolling_hash < 2**32 // block_size or end == len(data):
            signature += fingerprints.SYMBOLS[
                xxh3_64_intdigest(data[start:end], block_size) % 64
            ]
            start = end
    return signature


def plain_fingerprint(text):
    """Compute the reference fingerprint, assuming the text has no repeated content."""
    data = text.encode()
    block_size = next(
        3 << power for power in range(40) if 64 * (3 << power) >= len(data)
    )
    while block_size > 3 and len(compute_reference_signature(data, block_size)) <= 32:
        block_size //= 2
    return f"{block_size}:{compute_reference_signature(data, block_size)}:{compute_reference_signature(data, 2 * block_size)}"


def test_fingerprints_match_bytewise_reference(spark):
    texts = [
        "",
        "a",
        "é😀 ü",
        *(generate_text(Random(size), size) for size in (3, 40, 300, 2500)),
    ]
    result_df = fingerprints.with_fingerprint(documents(spark, texts))
    assert_rows(
        result_df.select("doc_id", "fingerprint"),
        [*enumerate(map(plain_fingerprint, texts))],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = make_edge_case_documents(spark)
    result_df = fingerprints.with_fingerprint(edge_case_df)
    expected = [(row[0], piecewise_hash(row[1])) for row in make_edge_case_rows()]
    assert_rows(result_df.select("doc_id", "fingerprint"), expected)
    assert piecewise_hash(None) == piecewise_hash("") == "3::"
    assert (
        result_df.columns == edge_case_df.columns
        and "Exchange" not in get_physical_plan(result_df)
    )
    assert fingerprints.with_fingerprint(edge_case_df.limit(0)).collect() == []


def test_compare_pairs_scores_each_input_pair(spark):
    docs_df = documents(spark, [generate_text(Random(seed), 200) for seed in (1, 1, 2)])
    pairs = [(0, 1, "x"), (0, 2, "y"), (0, 2, "y"), (0, 9, "z"), (None, 1, "n")]
    pairs_df = spark.createDataFrame(pairs, "doc_id long, other_id long, ours string")
    expected = [
        (*pair, score) for pair, score in zip(pairs, [1.0, 0.0, 0.0, None, None])
    ]
    assert_rows(fingerprints.compare_pairs(pairs_df, docs_df), expected)
