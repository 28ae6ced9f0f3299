"""Graph algorithms as iterative joins. Each iteration is materialized to truncate lineage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from newsloom.functions.expressions import aliased_exprs
from newsloom.operators.joins import lookup, salted_join
from newsloom.sources.scratch import (
    get_known_size,
    materialize,
    materialize_table,
    materialize_with_metrics,
)

DAMPING = 0.85
RANK_TOLERANCE = 1e-12
MEMBERS_PER_TILE = 256


def _relabel_nodes(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    keyed = rows.select(col(column).alias("node"), struct("*").alias("row"))
    label = coalesce("component", "node").alias(column)
    return lookup(keyed, labels, "node").select(
        *(
            label if name == column else col("row")[name].alias(name)
            for name in rows.columns
        )
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_table(canonical_edges.distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is mapped to the first
    node of its neighbourhood in a random order, and the contracted graph replaces the previous one.
    The graph shrinks by a constant factor per iteration, so even long chains converge quickly.
    """
    edges = _normalise_edges(edges)
    levels = []
    while get_known_size(edges):
        # Ids often follow the edges, so id order tends to resolve most nodes in the first iteration.
        order_expr = f"xxhash64(peer, {len(levels)})" if levels else "peer"
        labels = materialize_table(
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, peer)")
            .groupBy("node")
            .agg(*aliased_exprs(component=f"min_by(peer, {order_expr})"))
        )
        levels.append(labels)
        edges = _normalise_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", labels), "b", labels)
        )
    if not levels:
        return edges.selectExpr("a AS node", "b AS component")
    return reduce(
        lambda acc, level: _relabel_nodes(level, "component", acc), reversed(levels)
    )


def with_component(rows: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's node. An isolated node is its own component."""
    labelled = rows.withColumn("component", col(node))
    return _relabel_nodes(labelled, "component", connected_components(edges))


def find_forest_roots(links: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` with a ``parent``. Links must be acyclic.

    Uses pointer jumping: each iteration doubles the distance covered, and nodes that have reached
    their root are no longer updated.
    """
    non_root_nodes = links.selectExpr("node AS root", "true AS climbing")
    initial = links.selectExpr("node", "parent", "parent AS root", "1L AS depth")
    current = materialize(
        lookup(initial, non_root_nodes, "root").fillna({"climbing": False})
    )
    resolved: list[DataFrame] = []
    while True:
        all_nodes = reduce(DataFrame.unionByName, resolved, current)
        unresolved = current.filter("climbing").drop("climbing")
        if unresolved.isEmpty():
            return all_nodes.drop("climbing")
        resolved.append(current.filter("NOT climbing"))
        ancestors = all_nodes.selectExpr(
            "node AS root", "root AS above", "depth AS steps", "climbing"
        )
        current = materialize(
            lookup(unresolved, ancestors, "root").selectExpr(
                "node", "parent", "above AS root", "depth + steps AS depth", "climbing"
            )
        )


def count_cooccurrences(groups: DataFrame) -> DataFrame:
    """Return partial co-occurrence counts (``a``, ``b``, ``groups``) for the caller to sum by pair.

    ``members`` is a sorted array drawn from a vocabulary, such as sources or category names. Groups
    with identical members are aggregated before pairs are generated, so the cost scales with the
    number of distinct arrays. Long arrays are split into tiles that are exploded in separate tasks.
    """
    tile_size = MEMBERS_PER_TILE
    last_tile_index = f"(size(members) - 1) div {tile_size}"
    return (
        groups.filter("size(members) > 1")
        .groupBy("members")
        .agg(*aliased_exprs(groups="count(*)"))
        .selectExpr("*", f"explode(sequence(0, {last_tile_index})) AS i")
        .selectExpr("*", f"explode(sequence(i, {last_tile_index})) AS j")
        .selectExpr(
            "groups",
            f"slice(members, int(i * {tile_size} + 1), {tile_size}) AS firsts",
            f"slice(members, int(j * {tile_size} + 1), {tile_size}) AS seconds",
        )
        .repartition("firsts", "seconds")
        .selectExpr("groups", "seconds", "explode(firsts) AS a")
        .selectExpr("a", "explode(filter(seconds, b -> a < b)) AS b", "groups")
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Compute the weighted PageRank of each ``node``.

    ``edges`` must be distinct, with columns ``giver`` (source), ``taker`` (target) and ``weight``.
    Dangling nodes distribute their rank uniformly. Power iteration runs until the total absolute
    change is below ``tolerance``. Each iteration costs one join and one write, and its totals are
    collected as observed metrics during that write.
    """
    num_nodes = max(nodes.count(), 1)
    outgoing_totals = materialize(
        edges.groupBy("giver").agg(
            *aliased_exprs(given="sum(weight)", edges="count(*)")
        )
    )
    transitions = materialize(
        salted_join(edges, outgoing_totals, "giver", "edges", "taker").selectExpr(
            "giver AS node", "taker", f"{DAMPING}D * weight / given AS share"
        )
    )
    ranks = nodes.withColumn("inflow", lit(0.0))
    base_rank, delta = 1 / num_nodes, 1.0
    while delta >= tolerance:
        contributions = transitions.join(ranks, "node").selectExpr(
            "taker", f"share * (inflow + {base_rank}D)", "0D"
        )
        ranks, metrics = materialize_with_metrics(
            ranks.selectExpr("node", "0D AS inflow", "inflow AS before")
            .union(contributions)
            .groupBy("node")
            .agg(*aliased_exprs(inflow="sum(inflow)", before="sum(before)")),
            total="nvl(sum(inflow), 0)",
            moved="nvl(sum(abs(inflow - before)), 0)",
        )
        # Redistribute any rank not propagated along an edge uniformly, so the ranks still sum to 1.
        base_rank = (1 - metrics["total"]) / num_nodes
        delta = metrics["moved"]
    return ranks.select("node", (col("inflow") + base_rank).alias("rank"))
