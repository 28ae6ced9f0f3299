"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, where branches with the same path of tags and classes
form one *node*. A site's template repeats its layout and text on every page while its articles do
not, so each node gets two entropy-based importance scores:

- ``presentation`` is the entropy of its *styles*, the sequences of blocks it contains;
- ``content`` is 1 minus the entropy of the distribution of its text runs across its pages.

The tree is a table with one row per node and is built by aggregation, so no task has to load a
whole host, however large. Each page is then joined with the statistics of its nodes, and its
low-importance branches are pruned.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, lower, nullif, regexp_extract, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from newsloom.functions.expressions import aliased_exprs
from newsloom.llm.batches import batch_udf
from newsloom.llm.page_outline import FURNITURE, Outline
from newsloom.llm.page_pruning import Node, compute_keep_mask
from newsloom.operators.joins import lookup
from newsloom.sources.scratch import materialize, materialize_table

_HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_PAGE_FEATURES_SCHEMA = """struct<edition: long, layout: long, nodes: array<long>, styles: array<long>,
    runs: array<struct<branch: int, run: long, chars: int>>>"""
_PAGE_SCHEMA = """struct<layout: long, blocks: array<struct<branch: int, text: string>>,
    branches: array<struct<parent: int, tag: string, role: int, heading: int, chars: int,
        linked_chars: int, repeats: boolean>>>"""


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if it has none."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def _hash(text: str, seed: int = 0) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _build_nodes(host: str | None, page: Outline) -> tuple[list[int], Counter]:
    """Return the node id of each branch and the count of each (parent, label) pair."""
    node_ids = [_hash(host or "")]
    label_counts = Counter()
    for branch in page.branches[1:]:
        label_counts[key := (branch.parent, branch.label)] += 1
        node_ids.append(
            _hash(f"{label_counts[key]} {branch.label}", node_ids[branch.parent])
        )
    return node_ids, label_counts


def _extract_page_features(host: str, html: str | None) -> tuple:
    """Extract a page's tree features. Pages sharing an ``edition`` differ only in boilerplate."""
    page = Outline(html or "")
    node_ids, _ = _build_nodes(host, page)
    runs, styles, is_boilerplate = [], [], []
    for index, branch in enumerate(page.branches):
        is_boilerplate.append(
            index > 0 and (branch.role == FURNITURE or is_boilerplate[branch.parent])
        )
        styles.append(_hash("\n".join(branch.style)))
        runs += [(index, _hash(run), len(run)) for run in dict.fromkeys(branch.runs)]
    content_runs = [run for index, run, _ in runs if not is_boilerplate[index]] or runs
    return (
        _hash(str(content_runs), node_ids[0]),
        _hash(str(node_ids)),
        node_ids,
        styles,
        runs,
    )


def _build_page_record(host: str | None, html: str | None) -> tuple:
    page = Outline(html or "")
    node_ids, label_counts = _build_nodes(host, page)
    branches = []
    for b in page.branches:
        # Unlike sections or elements sharing a class, generic sibling containers may be unrelated.
        is_repeated = label_counts[b.parent, b.label] > 1 and b.label not in (
            "div",
            "table",
            "tr",
            "td",
        )
        branches.append(
            (b.parent, b.tag, b.role, b.heading, b.chars, b.linked_chars, is_repeated)
        )
    return _hash(str(node_ids)), page.blocks, branches


def _make_row_udf(row_fn: Callable, return_type: str) -> Callable[..., Column]:
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(row_fn, *(column.to_pylist() for column in columns)), arrow_type
        )

    return batch_udf(lambda: process_batch, return_type)


def _compute_node_importance(unique_pages: DataFrame) -> DataFrame:
    """Compute importance statistics for nodes that occur on more than one page.

    Logarithms use base ``pages + 1`` to discount the evidence from nodes with few pages.
    """
    presentation = (
        unique_pages.selectExpr("inline(arrays_zip(nodes, styles)) AS (node, style)")
        .groupBy("node", "style")
        .count()
        .groupBy("node")
        .agg(
            *aliased_exprs(
                pages="sum(count)", styles="count(*)", order="sum(count * ln(count))"
            )
        )
        .where("pages > 1")
    )
    content = (
        unique_pages.selectExpr(
            "inline(transform(runs, r -> (nodes[r.branch] node, r.run, r.chars)))"
        )
        .groupBy("node", "run")
        .agg(*aliased_exprs(holders="count(*)", chars="sum(chars)"))
        .groupBy("node")
        .agg(*aliased_exprs(entropy="sum(chars * ln(holders)) / sum(chars)"))
    )
    return presentation.join(content, "node", "left").selectExpr(
        "node",
        "pages",
        "greatest(round(1 - nvl(entropy, 0) / ln(pages + 1), 9), 1e-9D) AS content",
        "round((ln(pages) - order / pages) / ln(pages + 1), 9) AS presentation",
        "styles",
    )


@dataclass(frozen=True)
class StyleTree:
    """The style trees of all hosts.

    ``nodes`` holds the ``pages``, ``content``, ``presentation`` and number of ``styles`` of each
    ``node`` that occurs on multiple pages. ``layouts`` collects the node statistics (``figures``)
    for each distinct page layout, or sequence of nodes, so its row size is bounded by page size.
    """

    nodes: DataFrame
    layouts: DataFrame

    def extract(self, pages: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Replace each page's ``html`` with its main ``text``; see ``extract_main_text``."""

        def build_keep_mask(
            branches: list[dict], node_stats: list[dict] | None
        ) -> list[bool]:
            stats_by_branch = {stats.pop("branch"): stats for stats in node_stats or ()}
            nodes = [
                Node(**branch, **stats_by_branch.get(i, {}))
                for i, branch in enumerate(branches)
            ]
            return compute_keep_mask(nodes, threshold)

        passthrough = struct("*").dropFields("html", "text").alias("row")
        parsed = pages.select(
            passthrough,
            _make_row_udf(_build_page_record, _PAGE_SCHEMA)(
                extract_host("url"), "html"
            ).alias("page"),
        )
        return (
            lookup(parsed.select("row", "page.*"), self.layouts, "layout")
            .withColumn(
                "kept",
                _make_row_udf(build_keep_mask, "array<boolean>")("branches", "figures"),
            )
            .selectExpr(
                "row.*",
                r"array_join(filter(blocks, b -> kept[b.branch]).text, '\n') text",
            )
        )


def build_style_tree(pages: DataFrame) -> StyleTree:
    """Build one style tree per ``url`` host from ``html``, counting duplicate pages once."""
    pages_with_host = pages.select(extract_host("url").alias("host"), "html").dropna()
    features = pages_with_host.select(
        _make_row_udf(_extract_page_features, _PAGE_FEATURES_SCHEMA)(
            "host", "html"
        ).alias("page")
    )
    features = materialize(features.select("page.*"))
    unique_pages = features.groupBy("edition").agg(
        *aliased_exprs(page="min(struct(nodes, styles, runs))")
    )
    nodes = materialize_table(_compute_node_importance(unique_pages.select("page.*")))
    layouts = features.select("layout", "nodes").distinct()
    branches = layouts.selectExpr("layout", "posexplode(nodes) AS (branch, node)")
    stats_exprs = aliased_exprs(
        figures="collect_list(struct(branch, content, presentation, styles))"
    )
    layout_stats = (
        lookup(branches, nodes, "node", "inner").groupBy("layout").agg(*stats_exprs)
    )
    return StyleTree(nodes, materialize_table(layout_stats))


def extract_main_text(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Replace each page's ``html`` with its article ``text``, one line per block in page order.

    Character references are decoded and whitespace is collapsed. A branch is pruned if its
    importance is below ``threshold`` times that of the page's main text.

    Null or empty markup and pages without an article yield empty text. Long, deeply nested or
    malformed markup is parsed in full. A page with no host, or the only page of its host, has no
    tree statistics and is scored on its markup and links alone. If branches tie in weight, the
    first is chosen as the article. Duplicate rows are preserved, empty input gives empty output,
    and other columns pass through, except an existing ``text``.
    """
    return build_style_tree(pages).extract(pages, threshold)
