"""Prune boilerplate nodes from a page based on their importance in the site's style tree."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from newsloom.llm.page_outline import ARTICLE, FURNITURE, MAIN, TABLE_PARTS

# The more styles a node has, the less weight its descendants get relative to its own style entropy.
ATTENUATION = 0.9
# Ads and comments vary across pages just like articles, and a site may have only one page,
# so entropy-based importance is scaled by a prior derived from the node's markup.
FURNITURE_PRIOR = 0.0
ARTICLE_PRIOR = 4.0
HEADLINE_PRIOR = 2.0
# Text below this importance is treated as site template, even if the page has no other content.
TEMPLATE_IMPORTANCE = 0.1
# Minimum share of page weight for an article lacking semantic markup, with and without a headline.
SHARE_WITH_HEADLINE, SHARE_WITHOUT = 1 / 3, 0.8


class Node(NamedTuple):
    """A page node's attributes, followed by the statistics of its style tree node."""

    parent: int
    tag: str
    role: int
    heading: int
    chars: int
    linked_chars: int
    repeats: bool
    content: float = 1.0
    presentation: float = 0.0
    styles: int = 1


def _sum_subtrees(nodes: Sequence[Node], values: Sequence[float]) -> list[float]:
    """Return each node's value plus the values of all its descendants."""
    totals = list(values)
    for index in range(len(nodes) - 1, 0, -1):
        totals[nodes[index].parent] += totals[index]
    return totals


def _compute_priors(nodes: Sequence[Node]) -> list[float]:
    """Compute each node's importance multiplier from its own role and its ancestors' roles.

    A form or "sidebar layout" that wraps the main content is not treated as boilerplate.
    """
    chars = _sum_subtrees(nodes, [node.chars - node.linked_chars for node in nodes])
    main_counts = _sum_subtrees(nodes, [node.role == MAIN for node in nodes])
    h1_counts = _sum_subtrees(nodes, [node.heading == 1 for node in nodes])
    priors = [1.0]
    for index, node in enumerate(nodes[1:], 1):
        is_page_form = node.tag == "form" and chars[index] == chars[0] > node.chars
        wraps_main = (
            main_counts[index]
            or is_page_form
            or (h1_counts[index] and 2 * chars[index] > chars[0])
        )
        is_boilerplate = node.role == FURNITURE and not wraps_main
        priors.append(priors[node.parent] * (FURNITURE_PRIOR if is_boilerplate else 1))
    return priors


def composite_importance(nodes: Sequence[Node], priors: Sequence[float]) -> list[float]:
    """Combine each node's presentation importance with the importance of its subtree's text."""
    chars = [prior * node.chars for node, prior in zip(nodes, priors)]
    sums = [
        p * node.content * (node.chars - node.linked_chars)
        for node, p in zip(nodes, priors)
    ]
    composite = [0.0] * len(nodes)
    for index in reversed(range(len(nodes))):
        if chars[index]:
            node, decay = nodes[index], ATTENUATION ** (nodes[index].styles - 1)
            mean = sums[index] / chars[index]
            composite[index] = decay * mean + (1 - decay) * max(node.presentation, mean)
            if index:
                chars[node.parent] += chars[index]
                sums[node.parent] += chars[index] * composite[index]
    return composite


def _find_main_content_path(
    nodes: Sequence[Node], weights: Sequence[float]
) -> list[int]:
    """Return the node indices from the highest-scoring text up to the root of its article."""
    in_article = [False]
    for node in nodes[1:]:
        in_article.append(node.role == ARTICLE or in_article[node.parent])
    scores = [
        weight * ARTICLE_PRIOR**inside * HEADLINE_PRIOR ** (node.heading == 1)
        for node, weight, inside in zip(nodes, weights, in_article)
    ]
    path = [index := scores.index(max(scores))]
    has_markup_hint = in_article[index] or nodes[index].heading == 1
    if not weights[index] or (
        nodes[index].content < TEMPLATE_IMPORTANCE and not has_markup_hint
    ):
        return []

    heading_levels = [
        n.heading * (w > 0 and n.content > 0.5) for n, w in zip(nodes, weights)
    ]
    top_level = 1 if 1 in heading_levels else 2
    headline_counts = _sum_subtrees(
        nodes, [level == top_level for level in heading_levels]
    )
    subtree_weights = _sum_subtrees(nodes, weights)

    def is_article_root(index: int) -> bool:
        node = nodes[index]
        if in_article[index] or node.role == MAIN:
            return node.role in (ARTICLE, MAIN)
        min_share = SHARE_WITH_HEADLINE if headline_counts[index] else SHARE_WITHOUT
        headline_ok = headline_counts[index] or not headline_counts[0] or top_level > 1
        return (
            headline_ok
            and not node.repeats
            and subtree_weights[index] >= min_share * subtree_weights[0]
        )

    while index and not is_article_root(index):
        path.append(index := nodes[index].parent)
    return path


def compute_keep_mask(nodes: Sequence[Node], threshold: float) -> list[bool]:
    """Return a mask indicating whether to keep each node's own text.

    The article is the subtree where importance-weighted text length is concentrated. Within it, a
    node is pruned if its importance is below ``threshold`` times that of the article's main text.
    Table cells are kept or dropped together, unless the table is used for page layout.
    """
    priors = _compute_priors(nodes)
    weights = [
        p * n.content * (n.chars - n.linked_chars) for n, p in zip(nodes, priors)
    ]
    keep_mask = [False] * len(nodes)
    if not (path := _find_main_content_path(nodes, weights)):
        return keep_mask
    min_importance = threshold * nodes[path[0]].content
    path_indices = set(path)
    for index, (node, importance) in enumerate(
        zip(nodes, composite_importance(nodes, priors))
    ):
        is_cell = (
            node.tag in TABLE_PARTS
            and node.parent not in path_indices
            and priors[index] > 0
        )
        parent_kept = index > 0 and keep_mask[node.parent]
        keep_mask[index] = index in path_indices or (
            parent_kept and (is_cell or importance >= min_importance)
        )
    for index in path[1:]:
        keep_mask[index] = (
            nodes[index].content >= min_importance or nodes[index].role == ARTICLE
        )
    return keep_mask
