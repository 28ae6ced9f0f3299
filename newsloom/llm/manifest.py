"""Merkle manifest of a dataset: a single root digest and a short inclusion proof for every row.

Each source has a Merkle tree over its rows, ordered by id, whose root is the source's *subroot*. A
top-level tree (``crown``) over the subroots, ordered by source, produces the dataset *root*. Texts
are hashed map-side, so only digests are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
)

from newsloom.functions.expressions import aliased_exprs
from newsloom.llm.merkle_blocks import (
    PROOF_SCHEMA,
    MerkleForest,
    TreeShape,
    build_forest,
)
from newsloom.operators.joins import lookup
from newsloom.operators.ordering import surrogate_keys
from newsloom.schemas import quote_identifier
from newsloom.sources import files
from newsloom.sources.scratch import materialize, materialize_table

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Non-null key that preserves the sort order of sources, with the null source first.
_TREE_KEY_SQL = "nvl(concat(':', source), '')"
_SOURCE_FROM_TREE_SQL = "if(tree = '', NULL, substr(tree, 2))"


def leaf_digest(columns: Sequence[str] = LEAF_COLUMNS) -> Column:
    """Return a row's SHA-256, encoding each value as ``<byte length>:<value>``, or ``-`` if null."""
    values = [col(quote_identifier(name)).cast("string") for name in columns]
    encoded = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in values
    )
    return sha2(concat(*(coalesce(text, lit("-")) for text in encoded)), 256)


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the root from a leaf and its proof. No other data is needed to verify a row."""
    return aggregate(
        proof, leaf, lambda node, step: sha2(concat(step.before, node, step.after), 256)
    )


@dataclass(frozen=True)
class Manifest:
    """A dataset's stored Merkle trees, and each row's ``leaf``, ``tree`` and ``position``."""

    leaves: DataFrame
    sources: MerkleForest
    subroots: DataFrame
    crown: MerkleForest
    columns: Sequence[str]

    def root(self) -> str | None:
        """Return the root digest of the dataset, or None if it is empty."""
        root_row = self.crown.tops().first()
        return root_row.top if root_row else None

    def _proved(self, leaves: DataFrame) -> DataFrame:
        root_path_sql = (
            f"struct(top AS root, CAST(array() AS {PROOF_SCHEMA}) AS proof) AS path"
        )
        subroots = self.crown.with_paths(
            self.subroots, self.crown.tops().selectExpr("tree", root_path_sql)
        )
        subroot_paths = subroots.selectExpr(
            "source AS tree", "struct(digest AS subroot, path.*) AS path"
        )
        return self.sources.with_paths(leaves, subroot_paths).selectExpr(
            "* EXCEPT (tree, position, path)",
            f"{_SOURCE_FROM_TREE_SQL} AS source",
            "path.*",
        )

    def proofs(self) -> DataFrame:
        """Return each row's ``doc_id``, ``leaf``, ``source``, ``subroot``, ``root`` and ``proof``."""
        return self._proved(self.leaves)

    def verify(self, received: DataFrame) -> DataFrame:
        """Return ``proofs`` with a ``folded_root`` recomputed from ``received`` and a ``verified`` flag.

        Leaves are matched to received rows by a null-safe join on ``doc_id``. Among duplicates, the
        unmodified row is preferred, then the one with the smallest digest. An unmatched leaf has a
        null ``folded_root`` and fails verification. Use ``unlisted`` to find added rows.
        """
        join_key_sql = "nvl(string(doc_id), '') AS key"
        digests = materialize(
            received.select(expr(join_key_sql), leaf_digest(self.columns).alias("leaf"))
        )
        min_digests = digests.groupBy("key").agg(*aliased_exprs(least="min(leaf)"))
        distinct_digests = digests.selectExpr("leaf", "true AS intact").distinct()
        joined = (
            self.leaves.selectExpr("*", join_key_sql)
            .join(min_digests.hint("merge"), "key", "left")
            .join(distinct_digests.hint("merge"), "leaf", "left")
            .selectExpr(*self.leaves.columns, "if(intact, leaf, least) AS presented")
        )
        recomputed = self._proved(joined).withColumn(
            "folded_root", compute_root_from_proof("presented", "proof")
        )
        return recomputed.selectExpr(
            "* EXCEPT (presented)", "folded_root <=> root AS verified"
        )

    def unlisted(self, received: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``leaf`` of received rows that were added or modified."""
        digests = received.select("doc_id", leaf_digest(self.columns).alias("leaf"))
        manifest_digests = self.leaves.select("leaf").distinct()
        return digests.join(manifest_digests, "leaf", "left_anti").select(
            "doc_id", "leaf"
        )

    def save(self, path: str) -> None:
        """Write the manifest to a new directory for ``load_manifest``. The index is written last."""
        forests = {"sources": self.sources, "crown": self.crown}
        tables = {"leaves": self.leaves, "subroots": self.subroots}
        for name, forest in forests.items():
            tables |= {f"{name}_{i}": tier for i, tier in enumerate(forest.tiers)}
        for name, df in tables.items():
            df.write.parquet(f"{path}/{name}")
        index = {name: len(forest.tiers) for name, forest in forests.items()}
        index |= {"columns": list(self.columns), "shape": astuple(self.crown.shape)}
        files.write_text(
            self.leaves.sparkSession, f"{path}/index.json", json.dumps(index)
        )


def load_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load a manifest written by ``Manifest.save``."""
    index = json.loads(files.read_text(spark, f"{path}/index.json"))

    def read_table(name: str) -> DataFrame:
        return spark.read.parquet(f"{path}/{name}")

    def read_forest(name: str) -> MerkleForest:
        return MerkleForest(
            [read_table(f"{name}_{i}") for i in range(index[name])],
            TreeShape(*index["shape"]),
        )

    return Manifest(
        read_table("leaves"),
        read_forest("sources"),
        read_table("subroots"),
        read_forest("crown"),
        index["columns"],
    )


def _with_leaf_positions(df: DataFrame, *order_by: str) -> DataFrame:
    """Add each row's ``position`` in its ``tree`` and the tree's ``size``, using range partitioning."""
    ranked = surrogate_keys(df, "rank", ["tree", *order_by])
    tree_stats = ranked.groupBy("tree").agg(
        *aliased_exprs(first="min(rank)", size="count(*)")
    )
    joined = lookup(ranked, materialize_table(tree_stats), "tree", "inner")
    return joined.selectExpr(*df.columns, "rank - first AS position", "size")


def build_manifest(
    docs: DataFrame,
    columns: Sequence[str] = LEAF_COLUMNS,
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Build a manifest whose leaves hash each row's ``columns``, ordered by ``source`` and ``doc_id``.

    Each group of ``fan_out`` nodes is hashed into a parent from their concatenated hex digests until
    one node remains. A trailing partial group is hashed too, even if it has only one node. A source
    with a single leaf uses that leaf as its subroot.

    Null ids and the null source sort first. Rows with the same id are ordered by digest, and every
    row gets a leaf, including exact duplicates. Null and empty values hash differently, texts are
    never truncated, and other columns are not read. An empty table has no root.
    """
    digests = materialize(
        docs.select(
            "doc_id",
            leaf_digest(columns).alias("leaf"),
            *aliased_exprs(tree=_TREE_KEY_SQL),
        )
    )
    # Duplicate rows are interchangeable, so salt them with a unique id to spread them across tasks.
    salted = digests.withColumn("copy", monotonically_increasing_id())
    leaves = _with_leaf_positions(salted, "doc_id", "leaf", "copy").drop("copy")
    source_forest = build_forest(leaves.withColumnRenamed("leaf", "digest"), shape)
    source_roots = source_forest.tops().selectExpr(
        "'' AS tree", "tree AS source", "top AS digest"
    )
    subroots = _with_leaf_positions(source_roots, "source")
    return Manifest(
        leaves.drop("size"),
        source_forest,
        subroots,
        build_forest(subroots, shape),
        columns,
    )
