"""Distributed and in-memory connected components, labelled by their minimum node."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from newsloom.functions.expressions import aliased_exprs
from newsloom.operators.graph import connected_components
from newsloom.operators.joins import salted_join
from newsloom.sources.scratch import materialize, materialize_table


def smallest_reachable(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` in edges ``(a, b)`` with its minimum reachable node as ``component``."""
    nodes_df = materialize(connected_components(edges_df))
    stats_df = nodes_df.groupBy("component").agg(
        *aliased_exprs(least="min(node)", nodes="count(*)")
    )
    joined_df = salted_join(
        nodes_df, materialize(stats_df), "component", "nodes", "node"
    )
    return materialize_table(joined_df.selectExpr("node", "least AS component"))


def local_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum reachable node for each node in ``0 .. num_nodes - 1``.

    Edges ``(src, dst)`` are undirected.
    """
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
