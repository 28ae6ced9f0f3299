"""Forests of Merkle trees, stored as aligned subtrees in van Emde Boas order.

A *block* is a subtree of bounded height stored in one row. Its nodes are laid out by recursively
splitting it at half its height: first the top half, then each subtree below it (Prokop, 1999). The
layout is cache-oblivious, so a leaf-to-root path touches few contiguous byte ranges, and a node's
offset can be computed from its depth and index alone. The roots of a tree's blocks are the leaves
of the next tier, so no task ever holds more than one block of a tree.
"""

from __future__ import annotations

from binascii import hexlify, unhexlify
from dataclasses import dataclass
from hashlib import sha256
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from newsloom.llm.batches import to_list_array, sizes_to_offsets
from newsloom.sources.scratch import materialize_with_metrics

DIGEST_BYTES = 32
# One entry per level from the leaf up: the concatenated hex digests of the left and right siblings.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"
_BLOCK_SCHEMA = "tree string, size long, block long, height long, leaves long, nodes binary, top string"


def tree_size(levels: int, fan_out: int) -> int:
    """Return the node count of a complete tree with the given number of levels."""
    return (fan_out**levels - 1) // (fan_out - 1)


def address(levels: int, depth: int, index: np.ndarray, fan_out: int) -> np.ndarray:
    """Map left-to-right node indices at ``depth`` to offsets in the van Emde Boas layout."""
    if levels == 1:
        return np.zeros_like(index)
    upper_levels = levels // 2
    lower_levels = levels - levels // 2
    if depth < upper_levels:
        return address(upper_levels, depth, index, fan_out)
    subtree, local_index = np.divmod(index, fan_out ** (depth - upper_levels))
    start = tree_size(upper_levels, fan_out) + subtree * tree_size(
        lower_levels, fan_out
    )
    return start + address(lower_levels, depth - upper_levels, local_index, fan_out)


def _to_node_array(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, np.uint8).reshape(-1, DIGEST_BYTES)


@dataclass(frozen=True)
class TreeShape:
    """The fan-out and block height of a Merkle tree. Only the fan-out affects root digests."""

    fan_out: int = 3
    block_height: int = 7

    def __post_init__(self) -> None:
        if self.fan_out < 2 or self.block_height < 1:
            raise ValueError("fan_out must be at least 2, and block_height at least 1")

    @property
    def block_leaves(self) -> int:
        return self.fan_out**self.block_height

    def build_block(self, leaves: pa.Table) -> pa.Table:
        """Hash a block bottom-up. A tree's last block has the same height as its other blocks."""
        fan_out = self.fan_out
        size = leaves["size"][0].as_py()
        num_leaves = len(leaves)
        height = next(
            h for h in count() if fan_out**h >= size or h == self.block_height
        )
        nodes = np.zeros((tree_size(height + 1, fan_out), DIGEST_BYTES), np.uint8)
        addresses = address(height + 1, height, np.arange(num_leaves), fan_out)
        digests = leaves.sort_by("position")["digest"].to_pylist()
        nodes[addresses] = _to_node_array(unhexlify("".join(digests)))
        stride = 2 * DIGEST_BYTES * fan_out
        for depth in reversed(range(height)):
            children = hexlify(nodes[addresses])
            parents = [
                sha256(children[i : i + stride]).digest()
                for i in range(0, len(children), stride)
            ]
            addresses = address(height + 1, depth, np.arange(len(parents)), fan_out)
            nodes[addresses] = _to_node_array(b"".join(parents))
        fields = {"height": height, "leaves": num_leaves, "nodes": nodes.tobytes()}
        (keys,) = leaves.select(["tree", "size", "block"]).slice(0, 1).to_pylist()
        return pa.Table.from_pylist([keys | fields | {"top": nodes[0].tobytes().hex()}])

    def siblings(self, block: dict, leaf_indices: np.ndarray) -> pa.StructArray:
        """Return the proof steps from the given leaves to the block root, concatenated by leaf."""
        fan_out = self.fan_out
        height = block["height"]
        nodes = _to_node_array(block["nodes"])
        addresses, sides = np.zeros((2, len(leaf_indices), height, fan_out), np.int64)
        for level in range(height):
            ancestor = leaf_indices[:, None] // fan_out**level
            group = ancestor - ancestor % fan_out + np.arange(fan_out)
            addresses[:, level] = address(height + 1, height - level, group, fan_out)
            sides[:, level] = np.sign(group - ancestor) * (
                group * fan_out**level < block["leaves"]
            )

        def concat_digests(mask: np.ndarray) -> pa.Array:
            offsets = sizes_to_offsets(
                2 * DIGEST_BYTES * mask.sum(axis=2).ravel()
            ).astype(np.int32)
            hex_data = hexlify(nodes[addresses[mask]].tobytes())
            return pa.StringArray.from_buffers(
                len(offsets) - 1, *map(pa.py_buffer, (offsets, hex_data))
            )

        steps = [concat_digests(sides < 0), concat_digests(sides > 0)]
        return pa.StructArray.from_arrays(steps, ["before", "after"])

    def answer(self, requests: pa.Table, blocks: pa.Table) -> pa.Table:
        """Add the block's ``path`` to each request, prepending the in-block steps to the proof."""
        if not len(requests):
            return pa.table({})
        (block,) = blocks.drop_columns("path").to_pylist()
        path = blocks["path"].combine_chunks()
        num_requests = len(requests)
        block_steps = self.siblings(
            block, requests["position"].to_numpy() % self.block_leaves
        )
        upper_steps = path.field("proof").flatten().cast(block_steps.type)
        order = np.hstack(
            [
                np.arange(len(block_steps)).reshape(num_requests, block["height"]),
                np.tile(
                    len(block_steps) + np.arange(len(upper_steps)), (num_requests, 1)
                ),
            ]
        )
        steps = pa.concat_arrays([block_steps, upper_steps]).take(order.ravel())
        fields = dict(
            zip(path.type.names, path.take(np.zeros(num_requests, np.int64)).flatten())
        )
        fields["proof"] = to_list_array(
            steps, order.shape[1] * np.arange(num_requests + 1)
        )
        paths = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return requests.drop_columns("block").append_column("path", paths)


@dataclass(frozen=True)
class MerkleForest:
    """Merkle tree blocks by tier, from the leaves up. A tree's final tier has a single block."""

    tiers: list[DataFrame]
    shape: TreeShape

    def _last_blocks(self, tier: DataFrame) -> DataFrame:
        return tier.filter(col("size") <= self.shape.block_leaves)

    def tops(self) -> DataFrame:
        """Return the root digest (``top``) of each ``tree``."""
        root_blocks = self._last_blocks(self.tiers[0])
        for tier in self.tiers[1:]:
            root_blocks = root_blocks.union(self._last_blocks(tier))
        return root_blocks.select("tree", "top")

    def with_paths(self, requests: DataFrame, root_paths: DataFrame) -> DataFrame:
        """Add the ``path`` of the leaf at each ``tree`` and ``position``.

        ``root_paths`` has one ``path`` per ``tree``: a struct whose ``proof`` continues from the
        tree's root and whose other fields are passed through. Each block receives its root's path
        once from the tier above, which avoids shuffling a proof per leaf.
        """
        shape, (blocks, *upper_tiers) = self.shape, self.tiers
        block_paths = (
            self._last_blocks(blocks).select("tree", "block").join(root_paths, "tree")
        )
        if upper_tiers:
            non_root_blocks = blocks.filter(col("size") > shape.block_leaves)
            upper_requests = non_root_blocks.selectExpr("tree", "block AS position")
            block_paths = block_paths.union(
                MerkleForest(upper_tiers, shape).with_paths(upper_requests, root_paths)
            )
        grouped_blocks = blocks.join(block_paths, ["tree", "block"]).groupBy(
            "tree", "block"
        )
        keyed_requests = requests.selectExpr(
            "*", f"position div {shape.block_leaves} AS block"
        )
        schema = StructType([*requests.schema, root_paths.schema["path"]]).toNullable()
        cogrouped = keyed_requests.groupBy("tree", "block").cogroup(grouped_blocks)
        return cogrouped.applyInArrow(
            lambda rows, block: shape.answer(rows, block), schema
        )


def build_forest(leaves: DataFrame, shape: TreeShape) -> MerkleForest:
    """Build a forest from rows of ``tree``, its ``size``, 0-based ``position`` and hex ``digest``."""
    leaves_per_block, tiers = shape.block_leaves, []
    while True:
        blocks, metrics = materialize_with_metrics(
            leaves.selectExpr(
                "tree",
                "size",
                "position",
                "digest",
                f"position div {leaves_per_block} block",
            )
            .groupBy("tree", "block")
            .applyInArrow(lambda rows: shape.build_block(rows), _BLOCK_SCHEMA),
            unfinished=f"count_if(size > {leaves_per_block})",
        )
        tiers.append(blocks)
        if not metrics["unfinished"]:
            return MerkleForest(tiers, shape)
        leaves = blocks.filter(f"size > {leaves_per_block}").selectExpr(
            "tree",
            f"(size - 1) div {leaves_per_block} + 1 AS size",
            "block AS position",
            "top AS digest",
        )
