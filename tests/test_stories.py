"""Check story clustering and source influence against brute-force reference implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

from newsloom.plans import news as news_plans
from newsloom.plans import sources as source_plans
from tests import brute_force
from tests.compare import assert_rows


def group_rows(rows, key_fn):
    groups = defaultdict(list)
    for row in rows:
        groups[key_fn(row)].append(row)
    return [members for key, members in groups.items() if key]


def group_by_headline(rows):
    return group_rows(rows, lambda row: brute_force.normalize_headline(row.item_title))


def test_story_clusters_match_brute_force(spark, odd):
    rows = {row.item_id: row for row in brute_force.read_rows(odd, "news")}
    edges = [
        (a.item_id, b.item_id)
        for group in group_by_headline(rows.values())
        + group_rows(rows.values(), lambda row: row.item_url)
        for a, b in combinations(group, 2)
        if abs(a.item_date - b.item_date) <= timedelta(hours=48)
    ]
    expected = []
    for item_id, cluster in brute_force.find_connected_components(
        list(rows), edges
    ).items():
        sources = {rows[member].source_id for member in cluster}
        first_date = min(rows[member].item_date for member in cluster)
        expected.append((item_id, min(cluster), len(cluster), len(sources), first_date))
    assert_rows(news_plans.story_clusters(spark, odd), expected)


def test_source_influence_matches_brute_force(spark, odd):
    rows = brute_force.read_rows(odd, "news")
    graph = {row.source_id: Counter() for row in rows}
    for group in group_by_headline(rows):
        first_source_id = min(
            group, key=lambda row: (row.item_date, row.item_id)
        ).source_id
        for source_id in {row.source_id for row in group} - {first_source_id}:
            graph[source_id][first_source_id] += 1
    uniform_prob = 1 / len(graph)
    transition_probs = {
        src: {
            dst: weights[dst] / weights.total() if weights else uniform_prob
            for dst in graph
        }
        for src, weights in graph.items()
    }
    ranks = dict.fromkeys(graph, uniform_prob)
    for _ in range(200):
        contribs = {
            n: sum(ranks[src] * transition_probs[src][n] for src in graph)
            for n in graph
        }
        ranks = {n: 0.15 * uniform_prob + 0.85 * contribs[n] for n in graph}
    in_weights = sum(graph.values(), Counter())
    expected = [(n, in_weights[n], graph[n].total(), ranks[n]) for n in graph]
    assert_rows(source_plans.source_influence(spark, odd), expected)
