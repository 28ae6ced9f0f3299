"""Near-duplicate detection for embeddings, using connected components of a neighbour graph.

NN-descent runs a minimum number of times based on the table size, then repeats until an audit
shows sufficient recall and saturated neighbour lists stop gaining edges. The edges of a dense
cluster are never fully enumerated. Instead, they are counted exactly within each component by
comparing nearby tiles.
"""

from __future__ import annotations

import math
import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from newsloom.functions.expressions import aliased_exprs
from newsloom.llm.batches import batch_udf, limit_batch_size
from newsloom.llm.components import smallest_reachable
from newsloom.llm.neighbours import (
    CODE_BITS,
    NNDescentConfig,
    cosine_similarities,
    descend,
    estimate_min_searches,
    normalize_vectors,
)
from newsloom.llm.recall import RecallMetrics, draw_audit_sample
from newsloom.operators.joins import lookup
from newsloom.operators.ordering import surrogate_keys
from newsloom.sources.scratch import (
    materialize,
    materialize_table,
    materialize_with_metrics,
)

TILE_VECTORS = 1024
# Vectors that are adjacent in sort order can be far apart, which would make a single cone too wide.
CONES_PER_TILE = 4
# Exceeds the rounding error of an angle, so cone pruning never drops an edge at the threshold.
ANGLE_SLACK = 1e-5
# The search fails if its final recall is below this value.
LEAST_RECALL = 0.9
# Default search limit, as a multiple of the estimated minimum number of searches.
PATIENCE = 12
_CONES = "component long, tile long, tiles long, core boolean, axis array<double>, radius double"
_USABLE = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
)


@dataclass(frozen=True)
class NearDuplicates:
    """The result of a near-duplicate search.

    ``vectors`` has one row per ``vec_id`` with its degree (``n_links``), the minimum id in its
    component (``component_id``), and a ``kept`` flag marking the row with that id. ``links`` holds
    the graph edges that meet the threshold, with identical vectors represented by their minimum id.
    ``recall`` holds the metrics from the last audit.
    """

    vectors: DataFrame
    links: DataFrame
    recall: RecallMetrics


class LowRecallError(RuntimeError):
    """Raised when recall is still too low after the maximum number of searches."""

    def __init__(self, recall: RecallMetrics) -> None:
        super().__init__(
            f"the audit found a recall of {recall.least:.3f}, below {LEAST_RECALL}"
        )
        self.recall = recall


def _count_partners_in_cell(tile_pair: pa.Table, threshold: float) -> pa.Table:
    tiles = tile_pair["tile"].to_numpy()
    low = tile_pair["low"][0].as_py()
    high = tile_pair["high"][0].as_py()
    left = tile_pair.filter(tiles == low)
    right = tile_pair.filter(tiles == high)
    adjacency = (
        cosine_similarities(
            normalize_vectors(left["embedding"]), normalize_vectors(right["embedding"])
        )
        >= threshold
    )
    adjacency = np.triu(adjacency, 1) if low == high else adjacency
    neighbour_counts = [
        adjacency @ right["copies"].to_numpy(),
        left["copies"].to_numpy() @ adjacency,
    ]
    ids = [left["node"].to_numpy(), right["node"].to_numpy()]
    return pa.table(
        {"node": np.concatenate(ids), "partners": np.concatenate(neighbour_counts)}
    )


def _compute_locality_keys(lists: pa.Array, centres: pa.Array) -> pa.Array:
    """Compute each vector's ``cosine`` similarity to its centre and an LSH sort key (``code``)."""
    unit_vectors, _ = normalize_vectors(lists)
    hyperplanes = np.random.default_rng(0).normal(
        size=(unit_vectors.shape[1], CODE_BITS)
    )
    codes = (unit_vectors @ hyperplanes > 0) @ (1 << np.arange(CODE_BITS))
    centre_similarities = (unit_vectors * normalize_vectors(centres)[0]).sum(axis=1)
    return pa.StructArray.from_arrays([centre_similarities, codes], ["cosine", "code"])


def tile_components(members: DataFrame, threshold: float) -> DataFrame:
    """Partition each ``component`` into tiles, adding ``tile``, a ``tiles`` count and a ``core`` flag.

    Core vectors lie within half the threshold angle of the component's first member, so they all
    match each other without being compared. Non-core (*rim*) vectors fill the first tiles, sorted
    so that each tile holds nearby vectors.
    """
    centres = members.filter("node = component").selectExpr(
        "component", "embedding AS centre"
    )
    locality_keys = batch_udf(
        lambda: _compute_locality_keys, "struct<cosine: double, code: long>"
    )("embedding", "centre")
    is_core = col("place.cosine") > math.sqrt((1 + threshold) / 2) + 1e-9
    keyed = lookup(members, materialize_table(centres), "component").withColumn(
        "place", locality_keys
    )
    keyed = keyed.select(*members.columns, is_core.alias("core"), "place.code")
    ranked = surrogate_keys(keyed, "rank", ["component", "core", "code", "node"])
    component_stats = ranked.groupBy("component").agg(
        *aliased_exprs(
            first="min(rank)",
            in_core="sum(if(core, copies, 0))",
            rim_tiles=f"ceil(count_if(NOT core) / {TILE_VECTORS})",
            core_tiles=f"ceil(count_if(core) / {TILE_VECTORS})",
        )
    )
    non_core_tile = f"(rank - first) div {TILE_VECTORS}"
    return lookup(ranked, materialize_table(component_stats), "component").selectExpr(
        "*",
        f"if(core, rim_tiles + pmod(xxhash64(node), core_tiles), {non_core_tile}) AS tile",
        "rim_tiles + core_tiles AS tiles",
    )


def _build_covering_cones(tile: pa.Table) -> pa.Table:
    """Build bounding cones for a tile, choosing each ``axis`` by farthest-point sampling."""
    unit_vectors, _ = normalize_vectors(tile["embedding"])
    axis_indices = [0]
    for _ in range(CONES_PER_TILE - 1):
        axis_indices.append(
            (unit_vectors @ unit_vectors[axis_indices].T).max(axis=1).argmin()
        )
    angles = np.arccos((unit_vectors @ unit_vectors[axis_indices].T).clip(-1, 1))
    nearest_cone = angles.argmin(axis=1)
    (keys,) = (
        tile.select(["component", "tile", "tiles", "core"]).slice(0, 1).to_pylist()
    )
    cones = (
        {
            "axis": unit_vectors[axis_indices[cone]].tolist(),
            "radius": angles[nearest_cone == cone, cone].max(),
        }
        for cone in np.unique(nearest_cone)
    )
    return pa.Table.from_pylist([keys | cone for cone in cones])


def find_candidate_tile_pairs(tiled: DataFrame, threshold: float) -> DataFrame:
    """Pair each non-core ``low`` tile with the ``high`` tiles whose cones could contain a match."""
    grouped_tiles = tiled.filter("rim_tiles > 0").groupBy("component", "tile")
    cones = materialize(grouped_tiles.applyInArrow(_build_covering_cones, _CONES))
    low_cones = cones.filter("NOT core").selectExpr(
        *("component", "tile AS low", "axis AS low_axis", "radius AS low_radius"),
        "explode(sequence(tile, tiles - 1)) AS high",
    )
    high_cones = cones.selectExpr("component", "tile AS high", "axis", "radius")
    cosine = (
        "aggregate(zip_with(axis, low_axis, (a, b) -> a * b), 0D, (sum, x) -> sum + x)"
    )
    angular_gap = expr(f"acos(greatest(least({cosine}, 1), -1)) - radius - low_radius")
    candidates = low_cones.join(high_cones, ["component", "high"]).filter(
        angular_gap <= math.acos(threshold) + ANGLE_SLACK
    )
    return candidates.select("component", "low", "high").distinct()


def count_partners(tiled: DataFrame, threshold: float) -> DataFrame:
    """Count each ``node``'s neighbours within its component, weighted by their ``copies``."""
    tile_expr = "explode(array_distinct(array(low, high))) AS tile"
    tile_pairs = find_candidate_tile_pairs(tiled, threshold).selectExpr("*", tile_expr)
    compared_counts = (
        tiled.select("component", "tile", "node", "copies", "embedding")
        .join(tile_pairs, ["component", "tile"])
        .groupBy("component", "low", "high")
        .applyInArrow(
            lambda tile_pair: _count_partners_in_cell(tile_pair, threshold),
            "node long, partners long",
        )
    )
    core_counts = tiled.filter("core").selectExpr(
        "node", "in_core - copies AS partners"
    )
    return (
        core_counts.union(compared_counts)
        .groupBy("node")
        .agg(*aliased_exprs(partners="sum(partners)"))
    )


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    descent: NNDescentConfig = NNDescentConfig(),
    min_recall: float = 0.98,
    audit_size: int = 2000,
    max_searches: int | None = None,
) -> NearDuplicates:
    """Match rows whose ``embedding`` cosine similarity is at least ``threshold`` in double precision.

    The recall audit samples at most ``audit_size`` vectors, so its cost is linear in the table size.
    If recall is below ``min_recall`` after ``max_searches`` (which by default scales with the table),
    a warning is issued, or ``LowRecallError`` is raised if it is also below ``LEAST_RECALL``. Every
    returned edge meets the threshold.

    A vector has no matches if it is null, empty or all zeros, contains a null or non-finite value,
    or has a null id. Vectors of different dimensions never match. Rows are deduplicated by id,
    including null, keeping the maximum embedding. Other columns are not read, and empty input
    produces no rows.
    """
    digest = "struct(xxhash64(embedding) AS first, xxhash64(1, embedding) AS second)"
    vectors = materialize(
        embeddings.select("vec_id", "embedding")
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(*aliased_exprs(embedding="max(embedding)"))
        .selectExpr(
            "*", f"if(vec_id IS NOT NULL AND {_USABLE}, {digest}, NULL) AS digest"
        )
    )
    valid_vectors = vectors.filter("digest IS NOT NULL")
    distinct_vectors, metrics = materialize_with_metrics(
        valid_vectors.groupBy("digest").agg(
            *aliased_exprs(
                node="min(vec_id)", copies="count(*)", embedding="any_value(embedding)"
            )
        ),
        nodes="count(*)",
    )
    limit_batch_size(embeddings.sparkSession)
    node_vectors = distinct_vectors.select("node", "embedding")
    audit = draw_audit_sample(node_vectors, threshold, audit_size)
    search_vectors = node_vectors.union(audit.probes)
    graph = None
    saturation = 0
    nodes = search_vectors.withColumn("component", col("node"))
    min_searches = estimate_min_searches(
        metrics["nodes"], threshold, descent, min_recall
    )
    for search_index in range(
        PATIENCE * min_searches if max_searches is None else max_searches
    ):
        prev_saturation = saturation
        graph, saturation = descend(nodes, graph, threshold, descent, search_index)
        matches = graph.filter(col("cosine") >= threshold)
        edges = audit.without_probes(matches)
        components = smallest_reachable(edges.selectExpr("node AS a", "neighbour AS b"))
        nodes = lookup(search_vectors, components, "node")
        nodes = nodes.withColumn("component", coalesce("component", "node"))
        recall = audit.recall(nodes, matches)
        targets_met = recall.least >= min_recall and search_index + 1 >= min_searches
        if (
            targets_met
            and saturation - prev_saturation <= descent.settled * prev_saturation
        ):
            break
    if recall.least < min(LEAST_RECALL, min_recall):
        raise LowRecallError(recall)
    if recall.least < min_recall:
        message = f"the audit found a recall of {recall.least:.3f}, below {min_recall}"
        warnings.warn(message, stacklevel=2)

    members = lookup(distinct_vectors.drop("digest"), components, "node", "inner")
    neighbour_counts = count_partners(
        tile_components(members, threshold), threshold
    ).join(components, "node")
    digest_stats = distinct_vectors.join(neighbour_counts, "node", "left").selectExpr(
        "digest",
        "copies - 1 + nvl(partners, 0) AS n_links",
        "nvl(component, node) AS component_id",
    )
    matches = lookup(
        valid_vectors.select("vec_id", "digest"),
        materialize_table(digest_stats),
        "digest",
    )
    invalid_vectors = vectors.filter("digest IS NULL").selectExpr(
        "vec_id", "0L", "vec_id AS component_id"
    )
    endpoints = aliased_exprs(
        vec_id="least(node, neighbour)", other_id="greatest(node, neighbour)"
    )
    return NearDuplicates(
        matches.drop("digest")
        .union(invalid_vectors)
        .selectExpr("*", "vec_id <=> component_id AS kept"),
        edges.groupBy(*endpoints).agg(*aliased_exprs(cosine="max(cosine)")),
        recall,
    )
