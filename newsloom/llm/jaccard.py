"""Exact, size-aware self-join on the Jaccard similarity of word shingles.

With shingles sorted rarest first, two similar sets share ``SUBSET_SIZE`` shingles within short
prefixes. This reduces the problem to an overlap join, solved following Deng, Tao and Li (2018):

- a *small* set, one with a short prefix, enumerates all subsets of that size and is joined to the
  small sets that share one;
- a *large* set scans the inverted list of each shingle in its prefix and counts hits per candidate;
- the size boundary between the two is chosen to minimize the measured cost.

Comparisons are batched. Identical sets are deduplicated before the join, and similar sets are
packed into tiles of bounded size. The inverted lists reference tiles, and a set is shuffled only to
tiles that contain a candidate for it, where one matrix product computes all overlaps. Shingles are
compared by their 64-bit hashes.

Enumerating or counting the edges of a large near-duplicate cluster is inherently quadratic, but
finding the cluster is not. ``near_duplicate_groups`` first uses a few MinHash blocking passes to
prove that a cluster (``family``) is connected, then searches only for edges to sets outside it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, desc, expr, lit, log2, struct

from newsloom.functions.expressions import aliased_exprs
from newsloom.llm.batches import flatten_list_array, offsets_to_segment_ids
from newsloom.llm.components import local_connected_components, smallest_reachable
from newsloom.llm.shingles import build_ranked_shingle_sets
from newsloom.operators.joins import lookup
from newsloom.sources.scratch import get_known_size, materialize, materialize_table

SUBSET_SIZE = 2
# A subset is both indexed and probed, whereas an inverted list entry is only read.
SUBSET_COST = 2
# Approximate maximum number of shingles and sets per tile.
TILE_SHINGLES, TILE_SETS = 2**20, 1024
MATRIX_CELLS = 2**22
# Blocking passes used to find clusters. Near duplicates missed by all passes use the regular join.
TILINGS = 3
_SUMMARY = "a long, b long, partners long"


def _find_skewed_keys(sets: DataFrame, key: str) -> DataFrame:
    """Return the keys whose sets need multiple tiles based on ``length``, with their ``tiles`` count."""
    total_size = f"sum(greatest(length, {TILE_SHINGLES // TILE_SETS}))"
    tile_counts = sets.groupBy(key).agg(
        *aliased_exprs(tiles=f"ceil({total_size} / {TILE_SHINGLES})")
    )
    return materialize_table(tile_counts.filter("tiles > 1"))


def _assign_tiles(classes: DataFrame, how: str = "left") -> DataFrame:
    """Assign each distinct set a ``tile`` by its blocking key (``home``), salting skewed keys."""
    tile_expr = "xxhash64(home, pmod(xxhash64(set_id, home), nvl(tiles, 1))) AS tile"
    with_tile_counts = lookup(classes, _find_skewed_keys(classes, "home"), "home", how)
    return materialize_table(
        with_tile_counts.selectExpr("set_id AS doc_id", "copies", "family", tile_expr)
    )


def _build_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Build each set's prefix, which shares at least ``need`` shingles with any similar set."""
    min_overlap = f"({percent} * n_shingles + 99) div 100"
    return sets.selectExpr(
        "doc_id",
        "nvl(family, tile) AS tile",
        "family IS NOT NULL AS connected",
        "n_shingles",
        "size(shared) AS length",
        f"least({min_overlap}, {SUBSET_SIZE}) AS need",
        f"slice(shared, 1, int(size(shared) - {min_overlap} + {SUBSET_SIZE})) AS prefix",
    )


def _build_signatures(prefixes: DataFrame, size: int, percent: int) -> DataFrame:
    """Generate a signature for every subset of ``size`` shingles in each prefix.

    ``reach`` is the positional filter bound: the size of the largest set that the remaining shingles
    could still match, assuming the subset is among the first shingles the two sets share.
    """
    subsets = prefixes.selectExpr("*", "0L AS signature", "0 AS used")
    for _ in range(size):
        subsets = subsets.selectExpr(
            "*",
            "posexplode(slice(prefix, used + 1, size(prefix))) AS (skipped, shingle)",
        ).selectExpr(
            *prefixes.columns,
            "xxhash64(signature, shingle) AS signature",
            "used + skipped + 1 AS used",
        )
    max_match_size = (
        f"(length - used + {SUBSET_SIZE}) * {100 + percent}L div {percent} - n_shingles"
    )
    return subsets.selectExpr(
        "*", f"{size} AS hits", f"{max_match_size} AS reach"
    ).drop("prefix", "used")


def find_optimal_boundary(prefixes: DataFrame) -> int:
    """Find the prefix length cutoff that minimizes the cost of subset enumeration plus list scans."""
    postings = prefixes.selectExpr(
        "tile", "size(prefix) AS size", "explode(prefix) AS shingle"
    )
    list_sizes = postings.groupBy("shingle").agg(
        *aliased_exprs(entries="count(DISTINCT tile)")
    )
    falling_factorial = " * ".join(
        ["1D", *(f"greatest(size - {i}, 0)" for i in range(1, SUBSET_SIZE))]
    )
    subsets_per_posting = f"{falling_factorial} / {math.factorial(SUBSET_SIZE)}"
    savings = (
        postings.join(list_sizes, "shingle")
        .groupBy(ceil(log2("size")).alias("power"))
        .agg(
            *aliased_exprs(
                saving=f"sum(entries - {SUBSET_COST} * {subsets_per_posting})"
            )
        )
    )
    total_saving, savings_by_boundary = 0.0, {0: 0.0}
    for power, saving in sorted(savings.collect()):
        savings_by_boundary[2**power] = total_saving = total_saving + saving
    return max(savings_by_boundary, key=savings_by_boundary.get)


def _find_candidate_tiles(
    prefixes: DataFrame, boundary: int, percent: int
) -> DataFrame:
    """Pair each set with every tile (``other``) that may contain a similar set, including its own.

    A known cluster is indexed as a single tile, which is not a candidate for its own members.
    """
    is_small = expr(f"size(prefix) <= {boundary} AND need = {SUBSET_SIZE}")
    # Small sets are also added to the inverted lists, but only so that large sets can find them.
    probes = _build_signatures(
        prefixes.withColumn("seeks", ~is_small), 1, percent
    ).unionByName(
        _build_signatures(
            prefixes.filter(is_small).withColumn("seeks", lit(True)),
            SUBSET_SIZE,
            percent,
        )
    )
    inverted_index = probes.groupBy("signature", col("tile").alias("other")).agg(
        *aliased_exprs(
            sets="count(*)",
            any_seeks="bool_or(seeks)",
            smallest="min(n_shingles)",
            farthest="max(reach)",
        )
    )
    return (
        probes.join(inverted_index, "signature")
        .filter(
            "(seeks OR any_seeks) AND (tile <> other OR sets > 1 AND NOT connected)"
        )
        .filter("smallest <= reach AND n_shingles <= farthest")
        .groupBy("doc_id", "other")
        .agg(*aliased_exprs(met="sum(hits) >= max(need)"))
        .filter("met")
        .drop("met")
    )


def _find_similar_sets(tile_pair: pa.Table, percent: int) -> tuple[np.ndarray, ...]:
    """Find similar sets across two tiles, or within a single tile.

    Return the left and right row indices, intersection size and union size of each pair.
    """
    shingles, offsets = flatten_list_array(tile_pair["shared"])
    tiles = tile_pair["tile"].to_numpy()
    sizes = tile_pair["n_shingles"].to_numpy()
    low = tile_pair["low"][0].as_py()
    high = tile_pair["high"][0].as_py()
    left = np.flatnonzero(tiles == low)
    right = np.flatnonzero(tiles == high)

    order = np.argsort(shingles)
    equals_next = np.append(shingles[order[1:]] == shingles[order[:-1]], False)
    equals_previous = np.roll(equals_next, 1)
    is_repeated = equals_next | equals_previous
    rows = offsets_to_segment_ids(offsets)[order[is_repeated]]
    columns = np.cumsum(~equals_previous[is_repeated]) - 1
    intersection = np.zeros((len(left), len(right)), np.int64)
    n_columns = columns.max(initial=-1) + 1
    step = max(MATRIX_CELLS // len(tile_pair), 1)
    for start in range(0, n_columns, step):
        chunk = slice(*np.searchsorted(columns, [start, start + step]))
        matrix = np.zeros((len(tile_pair), min(step, n_columns - start)), np.float32)
        matrix[rows[chunk], columns[chunk] - start] = 1
        intersection += (matrix[left] @ matrix[right].T).astype(np.int64)

    union = sizes[left, None] + sizes[right] - intersection
    is_similar = 100 * intersection >= percent * union
    a, b = np.nonzero(np.triu(is_similar, 1) if low == high else is_similar)
    return left[a], right[b], intersection[a, b], union[a, b]


def _build_pair_table(tile_pair: pa.Table, percent: int) -> pa.Table:
    a, b, intersection, union = _find_similar_sets(tile_pair, percent)
    ids = tile_pair["doc_id"].to_numpy()
    columns = [
        np.minimum(ids[a], ids[b]),
        np.maximum(ids[a], ids[b]),
        intersection / union,
    ]
    return pa.table(columns, ["set_id", "other_id", "jaccard"])


def _summarize_links(tile_pair: pa.Table, percent: int) -> pa.Table:
    """Return one row per matched set with its local component id and matching document count."""
    a, b, _, _ = _find_similar_sets(tile_pair, percent)
    ids = tile_pair["doc_id"].to_numpy()
    copies = tile_pair["copies"].to_numpy()
    neighbour_counts = np.bincount(a, copies[b], len(tile_pair)) + np.bincount(
        b, copies[a], len(tile_pair)
    )
    columns = [
        ids,
        ids[local_connected_components(len(tile_pair), a, b)],
        neighbour_counts.astype(np.int64),
    ]
    return pa.table(columns, ["a", "b", "partners"]).filter(neighbour_counts > 0)


def _summaries(cells: GroupedData, percent: int) -> DataFrame:
    return cells.applyInArrow(
        lambda tile_pair: _summarize_links(tile_pair, percent), _SUMMARY
    )


def _deduplicate_shingle_sets(
    docs: DataFrame, width: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-document shingle sets and a table with one row per distinct set.

    Each distinct set uses its minimum shared shingle as its blocking key (``home``).
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be positive, and percent from 1 to 100")
    sets = materialize(build_ranked_shingle_sets(docs, width, percent))
    agg_exprs = aliased_exprs(
        set_id="min(doc_id)",
        copies="count(*)",
        home="min(array_min(shared))",
        length="min(size(shared))",
        family="bigint(NULL)",
    )
    return sets, materialize(
        sets.dropna(subset="digest").groupBy("digest").agg(*agg_exprs)
    )


def _generate_candidates(
    sets: DataFrame, classes: DataFrame, percent: int, boundary: int | None
) -> tuple[GroupedData, int]:
    """Return the candidate sets grouped by tile pair, and the size boundary used to find them."""
    tile_assignments = _assign_tiles(classes)
    distinct_sets = lookup(
        sets.dropna(subset="digest"), tile_assignments, "doc_id", "inner"
    )
    prefixes = materialize(_build_prefixes(distinct_sets, percent))
    boundary = find_optimal_boundary(prefixes) if boundary is None else boundary
    cluster_tiles = (
        tile_assignments.selectExpr("family AS other", "tile AS part")
        .dropna()
        .distinct()
    )
    candidate_tiles = _find_candidate_tiles(prefixes, boundary, percent).join(
        cluster_tiles, "other", "left"
    )
    candidate_sets = distinct_sets.join(candidate_tiles, "doc_id").selectExpr(
        "least(tile, nvl(part, other)) AS low",
        "greatest(tile, nvl(part, other)) AS high",
        *("doc_id", "tile", "n_shingles", "copies", "shared"),
    )
    return candidate_sets.groupBy("low", "high"), boundary


def _with_families(sets: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pre-cluster the distinct sets, adding the minimum id of each one's cluster, if any, as ``first``.

    Clusters larger than one tile get a ``family`` id, which replaces their blocking key (``home``).
    Each blocking pass groups sets by a different MinHash and verifies pairs only within the tiles of
    skewed keys. Tiles from different passes overlap, so their edges connect transitively.
    """
    minhash_exprs = (
        f"array_min(transform(shared, s -> xxhash64(s, {seed})))"
        for seed in range(TILINGS)
    )
    representatives = materialize_table(
        classes.selectExpr("set_id AS doc_id", "copies", "family", "length")
    )
    distinct_sets = lookup(
        sets.dropna(subset="digest"), representatives, "doc_id", "inner"
    )
    blocking_keys = ("doc_id AS set_id", "copies", "family", "length")
    blocking_keys = distinct_sets.selectExpr(
        *blocking_keys, f"explode(array({', '.join(minhash_exprs)})) AS home"
    )
    tile_assignments = _assign_tiles(materialize(blocking_keys), "inner").selectExpr(
        "*", "tile AS low", "tile AS high"
    )
    grouped_tiles = (
        sets.drop("digest").join(tile_assignments, "doc_id").groupBy("low", "high")
    )
    components = smallest_reachable(_summaries(grouped_tiles, percent)).toDF(
        "set_id", "first"
    )
    members = classes.join(components, "set_id", "left")
    cluster_id = expr("if(tiles IS NULL, NULL, xxhash64('family', first))")
    with_tile_counts = lookup(
        members, _find_skewed_keys(members.dropna(subset="first"), "first"), "first"
    )
    clustered = with_tile_counts.withColumns(
        {"family": cluster_id, "home": coalesce(cluster_id, "home")}
    )
    return materialize(clustered.drop("tiles"))


def _join_to_documents(
    sets: DataFrame, set_stats: DataFrame, **defaults: str
) -> DataFrame:
    """Join ``set_stats`` to documents on ``digest``, using ``defaults`` where the digest is null."""
    docs = sets.select("doc_id", "n_shingles", "digest")
    joined = lookup(
        docs.dropna(subset="digest"), materialize_table(set_stats), "digest"
    )
    unmatched = docs.filter("digest IS NULL").select(
        "doc_id", "n_shingles", *aliased_exprs(**defaults)
    )
    return unmatched.unionByName(joined.drop("digest"))


@dataclass(frozen=True)
class JaccardJoin:
    """Join candidates ready for verification, and the size ``boundary`` used to generate them."""

    sets: DataFrame
    classes: DataFrame
    cells: GroupedData
    percent: int
    boundary: int

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct sets (``set_id`` < ``other_id``) with their ``jaccard``."""
        percent = self.percent
        schema = "set_id long, other_id long, jaccard double"
        return self.cells.applyInArrow(
            lambda tile_pair: _build_pair_table(tile_pair, percent), schema
        )

    def documents(self) -> DataFrame:
        """Return ``n_shingles``, ``component_id``, ``n_links`` and ``set_id`` for each ``doc_id``.

        These are the shingle set size, the minimum id in the connected component, the number of
        other matching documents, and the minimum id with an identical set. The edge list is never
        materialized.
        """
        summaries = materialize(_summaries(self.cells, self.percent))
        neighbour_counts = summaries.groupBy(col("a").alias("set_id")).agg(
            *aliased_exprs(partners="sum(partners)")
        )
        components = smallest_reachable(summaries).toDF("set_id", "component")
        set_stats = self.classes.join(
            neighbour_counts.join(components, "set_id"), "set_id", "left"
        )
        set_stats = set_stats.selectExpr(
            "digest",
            "nvl(component, set_id) AS component_id",
            "copies - 1 + nvl(partners, 0) AS n_links",
            "set_id",
        )
        defaults = {"component_id": "doc_id", "n_links": "0L", "set_id": "doc_id"}
        return _join_to_documents(self.sets, set_stats, **defaults)


def jaccard_join(
    docs: DataFrame, width: int = 5, percent: int = 80, boundary: int | None = None
) -> JaccardJoin:
    """Match documents whose ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``width`` words forms
    a single shingle, and one that is null or has no words has no matches. Rows are deduplicated by
    ``doc_id``, keeping the maximum text; rows with a null id are all kept and have no matches. Texts
    are never truncated, other columns are not read, and empty input produces no rows. Passing
    ``boundary`` overrides the cost-based size boundary without affecting the results.
    """
    sets, classes = _deduplicate_shingle_sets(docs, width, percent)
    candidates, boundary = _generate_candidates(sets, classes, percent, boundary)
    return JaccardJoin(sets, classes, candidates, percent, boundary)


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Return the same result as ``jaccard_join(...).documents()``, without ``n_links``.

    Edges within a known cluster are skipped, so the cost of a large cluster is linear in its size.
    """
    sets, classes = _deduplicate_shingle_sets(docs, width, percent)
    classes = _with_families(sets, classes, percent)
    edges = _summaries(
        _generate_candidates(sets, classes, percent, None)[0], percent
    ).select("a", "b")
    components = smallest_reachable(
        edges.union(classes.select("set_id", "first").dropna())
    )
    set_stats = classes.join(components.toDF("set_id", "component"), "set_id", "left")
    set_stats = set_stats.selectExpr(
        "digest", "nvl(component, set_id) AS component_id", "set_id"
    )
    return _join_to_documents(sets, set_stats, component_id="doc_id", set_id="doc_id")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate group, preserving all columns."""
    groups = near_duplicate_groups(docs, width, percent)
    rows = docs.select("doc_id", struct("*").alias("row"))
    # Few ids are dropped or duplicated, so identify them by id to avoid shuffling all other texts.
    duplicate_ids = (
        docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    flagged_ids = groups.filter("doc_id <> component_id").selectExpr(
        "doc_id", "true AS dropped"
    )
    flagged_ids = flagged_ids.union(duplicate_ids.selectExpr("doc_id", "false"))
    flagged_ids = materialize_table(
        flagged_ids.groupBy("doc_id").agg(*aliased_exprs(dropped="bool_or(dropped)"))
    )
    deduplicated = lookup(rows, flagged_ids, "doc_id", "left_anti")
    ids_to_deduplicate = materialize_table(
        flagged_ids.filter("NOT dropped").select("doc_id")
    )
    if get_known_size(ids_to_deduplicate):
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(desc("row.text"))
        )
        ranked = lookup(rows, ids_to_deduplicate, "doc_id", "left_semi").withColumn(
            "place", row_number
        )
        deduplicated = deduplicated.union(ranked.filter("place = 1").drop("place"))
    return deduplicated.select("row.*")
