"""Tests for the Merkle manifest against in-memory reference trees built level by level."""

from hashlib import sha256
from itertools import groupby, product

import numpy as np
import pytest

from newsloom.llm.manifest import build_manifest, compute_root_from_proof, load_manifest
from newsloom.llm.merkle_blocks import TreeShape, address
from tests.compare import assert_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    make_edge_case_rows,
)


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    doc_id, text, lang, source, n_chars = row
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_reference_tree(nodes, fan_out):
    """Return the Merkle root and each leaf's proof as (left, right) sibling hashes per level."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def build_reference_manifest(rows, fan_out=3):
    """Return each row with its leaf hash, source subroot, Merkle root and inclusion proof."""

    def sort_key(row):
        source_key = row[3] is not None, (row[3] or "").encode()
        return source_key, row[0] is not None, row[0] or 0, plain_leaf(row)

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), key=lambda row: row[3])
    ]
    subtrees = [
        build_reference_tree(list(map(plain_leaf, group)), fan_out)
        for group in source_groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (row, plain_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def assert_proofs(manifest, rows, fan_out=3):
    actual = [
        (*row[:-1], list(map(tuple, row.proof))) for row in manifest.proofs().collect()
    ]
    expected = build_reference_manifest(rows, fan_out)
    assert_rows(
        actual, [(row[0], leaf, row[3], *rest) for row, leaf, *rest in expected]
    )


@pytest.mark.parametrize(("fan_out", "levels"), list(product((2, 3), range(1, 9))))
def test_addresses_follow_van_emde_boas_layout(fan_out, levels):
    def build_layout(depth, index, levels):
        if levels == 1:
            return [(depth, index)]
        top_levels = levels // 2
        nodes = build_layout(depth, index, top_levels)
        for subtree_index in range(
            index * fan_out**top_levels, (index + 1) * fan_out**top_levels
        ):
            nodes += build_layout(
                depth + top_levels, subtree_index, levels - top_levels
            )
        return nodes

    addresses = [
        address(levels, d, np.array(i), fan_out) for d, i in build_layout(0, 0, levels)
    ]
    assert addresses == list(range(len(addresses)))


@pytest.mark.parametrize("shape", [TreeShape(3, 2), TreeShape(2, 3)])
def test_multi_tier_proofs_match_reference_for_full_and_partial_blocks(spark, shape):
    sizes = [1, 2, 3, 4, 8, 9, 10, 27, 28, 81, 82, 250]
    sources = [f"s{size}" for size in sizes for _ in range(size)]
    rows = [
        (n * 37 % 1009 - 500, f"text {n}", "xx", s, n) for n, s in enumerate(sources)
    ]
    manifest = build_manifest(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), shape=shape
    )
    assert len(manifest.sources.tiers) == 3 and len(manifest.crown.tiers) == 2
    assert_proofs(manifest, rows, shape.fan_out)


def test_each_edge_case_row_gets_a_verifiable_leaf(spark):
    manifest = build_manifest(make_edge_case_documents(spark))
    assert_proofs(manifest, make_edge_case_rows())
    result_df = manifest.verify(make_edge_case_documents(spark))
    assert_rows(
        result_df.groupBy("verified").count(), [(True, len(make_edge_case_rows()))]
    )


def test_single_leaf_is_root_and_empty_input_has_no_root(spark):
    (row,) = build_manifest(documents(spark, ["only"])).proofs().collect()
    assert (row.subroot, row.root, row.proof) == (row.leaf, row.leaf, [])
    empty_manifest = build_manifest(documents(spark, []))
    assert (
        empty_manifest.root() is None
        and empty_manifest.verify(documents(spark, ["added"])).isEmpty()
    )


def test_saved_manifest_detects_changed_missing_and_added_rows(spark, tmp_path):
    build_manifest(documents(spark, ["a", "b", None, "d"])).save(
        str(tmp_path / "manifest")
    )
    manifest = load_manifest(spark, str(tmp_path / "manifest"))
    modified_df = documents(spark, ["a", "b", "", "d", "e"]).filter("doc_id <> 1")
    result_df = manifest.verify(modified_df).selectExpr(
        "doc_id", "verified", "folded_root IS NULL"
    )
    assert_rows(
        result_df,
        [(0, True, False), (1, False, True), (2, False, False), (3, True, False)],
    )
    assert_rows(manifest.unlisted(modified_df).select("doc_id"), [(2,), (4,)])
    roots_df = (
        manifest.proofs().select(compute_root_from_proof("leaf", "proof")).distinct()
    )
    assert_rows(roots_df, [(manifest.root(),)])
