"""Estimate the recall of a neighbour search at a cost linear in the table size.

A bounded sample of *queries*, drawn from the ids divisible by 20, is compared with all vectors by
brute force. In a table with few duplicates the queries may have no links, so synthetic *probes* are
also injected: sampled vectors rotated until their similarity to the source vector is just above the
threshold, which is the hardest case to find. Probes are searched like any other vector but are
excluded from the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from newsloom.functions.expressions import aliased_exprs
from newsloom.llm.batches import to_list_array, rebatch, sizes_to_offsets
from newsloom.llm.neighbours import cosine_similarities, normalize_vectors
from newsloom.operators.joins import lookup
from newsloom.sources.scratch import materialize_table

QUERY_STEP = 20
QUERIES_PER_PROBE = 4
# Probe rotation angle, as a fraction of the angle at the similarity threshold.
PROBE_ANGLE_FACTOR = 0.99
BLOCK_VECTORS = 1024


class RecallMetrics(NamedTuple):
    """Mean per-query recall (``audited``), true ``links`` count and probe recall (``planted``).

    Each recall is None if there was nothing to find.
    """

    audited: float | None
    links: int
    planted: float | None

    @property
    def least(self) -> float:
        return min(
            recall for recall in (self.audited, self.planted, 1.0) if recall is not None
        )


def _count_true_links(
    nodes: DataFrame, queries: pa.Table, threshold: float
) -> DataFrame:
    """Count each linked query ``node``'s true links (``due``) and those ``found`` in its component."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit_vectors, dimensions = normalize_vectors(queries["embedding"])
        ids = queries["node"].to_numpy()
        components = queries["component"].to_numpy()
        expected, found = np.zeros((2, len(queries)), np.int64)
        for block in rebatch(batches, BLOCK_VECTORS):
            candidates = normalize_vectors(block["embedding"])
            for start in range(0, len(queries), BLOCK_VECTORS):
                tile = slice(start, start + BLOCK_VECTORS)
                is_linked = (
                    cosine_similarities(
                        (unit_vectors[tile], dimensions[tile]), candidates
                    )
                    >= threshold
                )
                hit_indices = start + np.flatnonzero(is_linked.any(axis=1))
                is_linked = is_linked[hit_indices - start] & (
                    ids[hit_indices, None] != block["node"].to_numpy()
                )
                same_component = (
                    components[hit_indices, None] == block["component"].to_numpy()
                )
                expected[hit_indices] += is_linked.sum(axis=1)
                found[hit_indices] += (is_linked & same_component).sum(axis=1)
        yield pa.record_batch({"node": ids, "due": expected, "found": found}).filter(
            expected > 0
        )

    counts = nodes.mapInArrow(count_partition, "node long, due long, found long")
    return counts.groupBy("node").agg(
        *aliased_exprs(due="sum(due)", found="sum(found)")
    )


@dataclass(frozen=True)
class AuditSample:
    """Queries (``node``) and probes (``node``, ``embedding``) used to measure recall."""

    queries: DataFrame
    probes: DataFrame
    threshold: float

    def without_probes(self, df: DataFrame) -> DataFrame:
        """Drop node or edge rows that reference a probe."""
        for column in sorted({"node", "neighbour"} & set(df.columns)):
            probe_ids = broadcast(self.probes.selectExpr(f"node AS {column}"))
            df = df.join(probe_ids, column, "left_anti")
        return df

    def recall(self, nodes: DataFrame, links: DataFrame) -> RecallMetrics:
        """Compute the recall of a search from its links and each node's ``component``."""
        queries = lookup(nodes, self.queries, "node", "left_semi").toArrow()
        link_counts = _count_true_links(
            self.without_probes(nodes), queries, self.threshold
        )
        query_recall, num_true_links = link_counts.selectExpr(
            "avg(found / due)", "nvl(sum(due), 0)"
        ).first()
        # A probe close to a cluster of near-duplicates may link to any of them.
        linked_nodes = links.selectExpr("explode(array(node, neighbour)) AS node")
        num_found = (
            lookup(linked_nodes, self.probes, "node", "left_semi").distinct().count()
        )
        num_probes = self.probes.count()
        return RecallMetrics(
            query_recall, num_true_links, num_found / num_probes if num_probes else None
        )


def _rotate_embeddings(sample: pa.Table, angle: float) -> pa.Array:
    """Normalize each ``embedding`` and rotate it by ``angle`` in a random direction."""
    unit_vectors, dimensions = normalize_vectors(sample["embedding"])
    dimension_mask = np.arange(unit_vectors.shape[1]) < dimensions[:, None]
    orthogonal = (
        np.random.default_rng(0).normal(size=unit_vectors.shape) * dimension_mask
    )
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-12)
    rotated = math.cos(angle) * unit_vectors + math.sin(angle) * orthogonal
    return to_list_array(rotated[dimension_mask], sizes_to_offsets(dimensions))


def draw_audit_sample(nodes: DataFrame, threshold: float, size: int) -> AuditSample:
    """Sample up to ``size`` queries and ``ceil(size / QUERIES_PER_PROBE)`` probes by id hash."""

    def sample_by_hash(df: DataFrame, count: int) -> DataFrame:
        return df.orderBy(xxhash64("node")).limit(count)

    queries = sample_by_hash(
        nodes.select("node").filter(col("node") % QUERY_STEP == 0), size
    )
    probe_sources = sample_by_hash(nodes, math.ceil(size / QUERIES_PER_PROBE)).toArrow()
    rotated = _rotate_embeddings(
        probe_sources, PROBE_ANGLE_FACTOR * math.acos(threshold)
    )
    probes = nodes.sparkSession.createDataFrame(
        probe_sources.set_column(1, "embedding", rotated)
    )
    embedding_type = dict(nodes.dtypes)["embedding"]
    probes = probes.select(
        *aliased_exprs(
            node="xxhash64(node, 1)", embedding=f"CAST(embedding AS {embedding_type})"
        )
    )
    colliding_ids = nodes.select("node").join(broadcast(probes), "node", "left_semi")
    valid_probes = probes.join(broadcast(colliding_ids), "node", "left_anti")
    return AuditSample(
        materialize_table(queries), materialize_table(valid_probes), threshold
    )
