"""Tests comparing the BPE automaton with naive merging and the tokenizers library."""

import hashlib
import os
import struct
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from newsloom.llm import bpe, plans
from newsloom.llm.automaton import compile_merges
from newsloom.llm.presplit import presplit
from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
    get_physical_plan,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_FILE)
    )


def encode_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def apply_reference_merges(word, merges):
    tokens = [bytes([byte]) for byte in word]
    for pair in merges:
        pos = 0
        while pos < len(tokens) - 1:
            if (tokens[pos], tokens[pos + 1]) == pair:
                tokens[pos : pos + 2] = [b"".join(pair)]
            pos += 1
    return tokens


def test_automaton_matches_reference_on_short_words_with_random_merges():
    words = [
        bytes(word) for length in range(9) for word in product(b"ab", repeat=length)
    ]
    for seed in range(150):
        rng, tokens, merges = Random(seed), [b"a", b"b"], []
        for _ in range(14):
            pair = (rng.choice(tokens), rng.choice(tokens))
            if (token := b"".join(pair)) not in tokens and len(token) <= 6:
                tokens.append(token)
                merges.append(pair)
        automaton = compile_merges({token: n for n, token in enumerate(tokens)}, merges)
        for word in words:
            assert [
                tokens[n] for n in automaton.encode(word)
            ] == apply_reference_merges(word, merges)


def test_rejects_out_of_order_merges_and_unsupported_tokenizers():
    with pytest.raises(ValueError, match="out of order"):
        compile_merges({b"a": 0, b"aa": 1, b"aaa": 2}, [(b"aa", b"a"), (b"a", b"a")])
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )


def test_presplit_matches_library_across_unicode_code_points(library):
    code_points = [
        *range(0x3000),
        *range(0xA000, 0xD800, 3),
        *range(0xE000, 0x34000, 5),
    ]
    text = "".join(f"a{c}\n1{c}\n!{c}" for c in map(chr, code_points))
    words = presplit(pa.array([text]), bpe.load_tokenizer().classes, [])
    expected = [
        text[a:b].encode() for _, (a, b) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert words.vocabulary.take(words.codes).to_pylist() == expected


def test_random_texts_match_library_encoding_and_round_trip(spark, library):
    rng = Random(3)
    fragments = [*"'''strevmld  \n\t\xa0\x85\x1c1٣é!.😀\0中", "<|endoftext|>", "<|"]
    fragments += ["'ll", "====", " the"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(8000)]
    tokenizer = bpe.load_tokenizer()
    encoded_df = bpe.tokenize(documents(spark, texts), tokenizer)
    for row in encoded_df.withColumn("decoded", bpe.decode("ids", tokenizer)).collect():
        assert (row.ids, row.decoded) == (encode_token_ids(library, row.text), row.text)
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_special_token_options_and_decoding_of_invalid_ids(spark, library):
    tokenizer = bpe.load_tokenizer()
    encoded_df = bpe.tokenize(
        documents(spark, ["a<|endoftext|>"]), tokenizer, match_special=False
    )
    assert encoded_df.first().ids == encode_token_ids(
        library, "a<|"
    ) + encode_token_ids(library, "endoftext|>")
    rows = [
        ([64, 50256, 65],),
        (None,),
        ([64, None, -1, 10**6],),
        (encode_token_ids(library, "😀")[:1],),
    ]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    decoded_df = ids_df.select(bpe.decode("ids", tokenizer, True))
    assert [text for (text,) in decoded_df.collect()] == ["ab", "", "a", "�"]


def test_tokenize_handles_edge_cases_and_empty_input(spark, library):
    edge_case_df = make_edge_case_documents(spark)
    tokenizer = bpe.load_tokenizer()
    encoded_df = bpe.tokenize(edge_case_df, tokenizer)
    expected = [
        (row[0], ids := encode_token_ids(library, row[1]), len(ids))
        for row in make_edge_case_rows()
    ]
    assert encoded_df.columns == edge_case_df.columns
    assert_rows(encoded_df.select("doc_id", "ids", "n_tokens"), expected)
    assert bpe.tokenize(edge_case_df.limit(0), tokenizer).collect() == []


def test_sample_digests_match_library(spark, sample, library):
    def compute_digests(doc_id, text):
        ids = encode_token_ids(library, text)
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )

    docs = (
        plans.read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    assert_rows(
        plans.bpe_round_trip(spark, sample), [compute_digests(*row) for row in docs]
    )
