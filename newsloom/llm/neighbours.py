"""NN-descent (Dong, Charikar and Li, 2011) implemented as joins on a table of neighbour lists.

*Nodes* are rows of ``node``, ``component`` and ``embedding``. The *graph* has one row per
``neighbour`` in a node's list, with their ``cosine`` similarity, whether the edge was added in the
last step (``fresh``), and whether the list was ``enlarged``. A *link* is an edge that meets the
similarity threshold. Nodes in the same component are never candidates for each other: they are
already known to be connected and would displace candidates from other components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    desc,
    floor,
    lit,
    log2,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from newsloom.functions.expressions import aliased_exprs
from newsloom.llm.batches import (
    to_list_array,
    batch_udf,
    flatten_list_array,
    rebatch,
    sizes_to_offsets,
)
from newsloom.sources.scratch import IterationCheckpoint

CODE_BITS = 62
PROPOSALS_PER_NODE = 3
COSINE_SENTINEL = -2.0
_PROPOSAL_SCHEMA = "node long, neighbour long, cosine double"


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent parameters that trade off recall against cost."""

    # Size of a neighbour list before it saturates with links and is enlarged.
    neighbours: int = 6
    # Each search is initialised from this many random projection trees with this leaf size.
    trees: int = 6
    leaf_size: int = 512
    # A search stops when a step adds at most this fraction of links, or after this many steps.
    settled: float = 0.001
    max_steps: int = 8


def estimate_min_searches(
    num_nodes: int, threshold: float, config: NNDescentConfig, recall: float
) -> int:
    """Estimate the number of searches needed to reach the target ``recall`` on isolated pairs.

    An isolated pair is only found if it shares a leaf. Each hyperplane separates it with probability
    angle / pi, and every doubling of ``num_nodes`` adds one hyperplane above the leaves.
    """
    depth = math.log2(max(num_nodes / config.leaf_size, 1))
    collision_prob = (1 - math.acos(min(max(threshold, 0), 1)) / math.pi) ** depth
    miss_prob = (1 - collision_prob) ** config.trees
    max_miss_prob = max(1 - recall, 1 / (num_nodes + 1))
    return (
        1
        if miss_prob <= max_miss_prob
        else math.ceil(math.log(max_miss_prob, miss_prob))
    )


def normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """L2-normalise finite, non-zero vectors. Return a padded float64 matrix and their dimensions."""
    values, offsets = flatten_list_array(vectors)
    dimensions = np.diff(offsets)
    matrix = np.zeros((len(dimensions), dimensions.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < dimensions[:, None]] = values
    # Scale by a power of two to keep the squares in range without introducing rounding error.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True), dimensions


def cosine_similarities(left: tuple, right: tuple) -> np.ndarray:
    """Compute pairwise cosine similarities between two results of ``normalize_vectors``.

    Pairs with mismatched dimensions get ``COSINE_SENTINEL``.
    """
    (a, a_dimensions), (b, b_dimensions) = left, right
    width = min(a.shape[1], b.shape[1])
    similarities = a[:, :width] @ b[:, :width].T
    similarities[a_dimensions[:, None] != b_dimensions] = COSINE_SENTINEL
    return similarities


def _seed_neighbours(nodes: DataFrame, config: NNDescentConfig, seed: int) -> DataFrame:
    """Generate initial candidates: the nearest neighbours within each random projection leaf.

    Leaves are chunks of a sorted order, so large groups of similar vectors are spread across tasks.
    """

    def compute_lsh_codes(embeddings: pa.Array) -> pa.Array:
        vectors, _ = normalize_vectors(embeddings)
        planes = np.random.default_rng(seed).normal(
            size=(vectors.shape[1], config.trees * CODE_BITS)
        )
        sign_bits = (vectors @ planes > 0).reshape(-1, CODE_BITS)
        offsets = config.trees * np.arange(len(vectors) + 1)
        return to_list_array(sign_bits @ (1 << np.arange(CODE_BITS)), offsets)

    def find_leaf_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for leaf in rebatch(batches, config.leaf_size):
            ids = leaf["node"].to_numpy()
            components = leaf["component"].to_numpy()
            normalized = normalize_vectors(leaf["embedding"])
            similarities = cosine_similarities(normalized, normalized)
            similarities[components[:, None] == components] = COSINE_SENTINEL
            k = min(config.neighbours, len(leaf))
            a = np.repeat(np.arange(len(leaf)), k)
            b = np.argpartition(similarities, -k, axis=1)[:, -k:].ravel()
            candidates = {
                "node": ids[a],
                "neighbour": ids[b],
                "cosine": similarities[a, b],
            }
            yield pa.record_batch(candidates).filter(
                similarities[a, b] > COSINE_SENTINEL
            )

    sort_keys = ("tree", "code", xxhash64("node", "tree", lit(seed)))
    return (
        nodes.withColumn(
            "codes", batch_udf(lambda: compute_lsh_codes, "array<long>")("embedding")
        )
        .select(
            "node", "component", "embedding", posexplode("codes").alias("tree", "code")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(find_leaf_neighbours, _PROPOSAL_SCHEMA)
    )


def _propose_neighbours(neighbourhoods: pa.Array, threshold: float) -> pa.RecordBatch:
    """Compare each neighbourhood's members pairwise, and return their links and top candidates."""
    members = neighbourhoods.flatten()
    sizes = pc.list_value_length(neighbourhoods).to_numpy()
    is_valid = np.arange(sizes.max()) < sizes[:, None]
    indices = np.where(
        is_valid, sizes_to_offsets(sizes)[:-1, None] + np.arange(sizes.max()), 0
    )
    vectors, dimensions = (
        values[indices] for values in normalize_vectors(members.field("embedding"))
    )
    ids, components, is_fresh = (
        members.field(name).to_numpy(zero_copy_only=False)[indices]
        for name in ("node", "component", "fresh")
    )

    def pairwise(operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        return operation(values[:, :, None], values[:, None, :])

    eligible = pairwise(np.logical_and, is_valid) & pairwise(np.logical_or, is_fresh)
    eligible &= pairwise(np.not_equal, components) & pairwise(np.equal, dimensions)
    similarities = np.where(
        eligible, vectors @ vectors.transpose(0, 2, 1), COSINE_SENTINEL
    )
    top_k_cutoff = np.sort(similarities, axis=2)[:, :, -PROPOSALS_PER_NODE:][:, :, :1]
    selected = eligible & (similarities >= top_k_cutoff.clip(max=threshold))
    neighbourhood, a, b = np.nonzero(selected)
    columns = [ids[neighbourhood, a], ids[neighbourhood, b], similarities[selected]]
    return pa.record_batch(columns, ["node", "neighbour", "cosine"])


def _local_join(
    nodes: DataFrame, graph: DataFrame, threshold: float, config: NNDescentConfig
) -> DataFrame:
    """Generate candidates by comparing each node's forward and reverse neighbours pairwise.

    As in the paper, each step uses a bounded number of neighbours, fresh and most similar first, so
    hubs and enlarged lists add no extra cost. Neighbourhoods with no fresh member have already been
    compared and are skipped.
    """
    bidirectional_sql = (
        "stack(2, node, neighbour, 0, neighbour, node, 1) AS (pivot, member, direction)"
    )
    rank_window = Window.partitionBy("pivot", "direction").orderBy(
        desc("fresh"), desc("cosine"), "member"
    )
    return (
        graph.selectExpr(bidirectional_sql, "cosine", "fresh")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= config.neighbours)
        .withColumn("has_news", bool_or("fresh").over(Window.partitionBy("pivot")))
        .filter("has_news")
        .selectExpr("pivot", "member AS node", "fresh")
        .join(nodes, "node")
        .groupBy("pivot")
        .agg(
            *aliased_exprs(
                circle="collect_list(struct(node, component, fresh, embedding))"
            )
        )
        .mapInArrow(
            lambda batches: (
                _propose_neighbours(b["circle"], threshold) for b in batches
            ),
            _PROPOSAL_SCHEMA,
        )
    )


def _update_graph(
    graph: DataFrame | None,
    candidates: DataFrame,
    threshold: float,
    config: NNDescentConfig,
) -> DataFrame:
    """Merge the candidates into the graph, keeping each node's most similar neighbours.

    A list is saturated when its links alone would fill it. Its capacity then doubles until there is
    room again, so discovered links are never evicted.
    """
    edges = candidates.withColumn("fresh", lit(True))
    if graph is not None:
        edges = edges.union(graph.selectExpr("node", "neighbour", "cosine", "false"))
    node_window = Window.partitionBy("node")
    load_factor = (
        count_if(col("cosine") >= threshold).over(node_window) / config.neighbours
    )
    doublings = when(load_factor >= 1, floor(log2(load_factor)) + 1).otherwise(0)
    return (
        edges.repartition("node")
        .groupBy("node", "neighbour")
        .agg(*aliased_exprs(cosine="max(cosine)", fresh="bool_and(fresh)"))
        .withColumn(
            "place", row_number().over(node_window.orderBy(desc("cosine"), "neighbour"))
        )
        .withColumn("doublings", doublings)
        .filter(f"place <= {config.neighbours} * pow(2, doublings)")
        .selectExpr("node", "neighbour", "cosine", "fresh", "doublings > 0 AS enlarged")
    )


def descend(
    nodes: DataFrame,
    graph: DataFrame | None,
    threshold: float,
    config: NNDescentConfig,
    seed: int,
) -> tuple[DataFrame, int]:
    """Build or refine a neighbour graph. Return it with the number of links in its enlarged lists.

    Each step's checkpoint is released once the next is materialised. The input graph is untouched.
    """
    checkpoint = IterationCheckpoint()
    is_link_sql = f"cosine >= {threshold}D"

    def run_step(
        graph: DataFrame | None, candidates: DataFrame
    ) -> tuple[DataFrame, dict]:
        return checkpoint.replace(
            _update_graph(graph, candidates, threshold, config),
            links=f"count_if({is_link_sql})",
            gained=f"count_if({is_link_sql} AND fresh AND NOT enlarged)",
            crowding=f"count_if({is_link_sql} AND enlarged)",
        )

    graph, metrics = run_step(graph, _seed_neighbours(nodes, config, seed))
    for _ in range(config.max_steps):
        graph, metrics = run_step(graph, _local_join(nodes, graph, threshold, config))
        if metrics["gained"] <= config.settled * metrics["links"]:
            break
    return graph, metrics["crowding"]
