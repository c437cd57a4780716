"""Tests for graph algorithms against Python references, covering a long chain, a hub, a cycle and duplicate edges."""

import random
from collections import Counter
from itertools import pairwise
from unittest import mock

import pytest

from tallyhouse.operators import graph
from tallyhouse.runtime import scratch
from tallyhouse.runtime.session import create_small_df
from tests.comparing import collect_sorted

CHAIN = list(pairwise(f"chain {n}" for n in random.Random(0).sample(range(300), 300)))
HUB = [("hub", f"spoke {n}") for n in range(40)] + [
    (f"spoke {n}", "hub") for n in range(5)
]
CYCLE = [
    ("🙂", "\uffee"),
    ("\uffee", "\uffee "),
    ("\uffee ", "🙂"),
    ("🙂", "\uffee"),
    ("🙂", "\uffee "),
]
LINKS = CHAIN + HUB + CYCLE


def create_links_df(spark, links):
    return create_small_df(spark, links, "source string, target string")


def test_components_are_labeled_by_minimum_node(spark):
    components = [
        {node for link in subgraph for node in link} for subgraph in (CHAIN, HUB, CYCLE)
    ]
    expected = sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )
    assert (
        collect_sorted(
            graph.connected_components(create_links_df(spark, LINKS)),
            "node",
            "component",
            "size",
        )
        == expected
    )


def test_page_rank_matches_reference_with_sharded_hub(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_SHARD", 7)
    out_degree = Counter(source for source, _ in LINKS)
    nodes = {node for link in LINKS for node in link}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(3):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in LINKS:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }

    actual = dict(
        graph.page_rank(create_links_df(spark, LINKS), iterations=3).collect()
    )
    assert actual == pytest.approx(scores, rel=1e-12)
    assert sum(actual.values()) == pytest.approx(1)


def test_reachability_prefers_fewest_hops_then_minimum_origin(spark):
    links = [
        *pairwise("acdefgh"),
        ("b", "c"),
        ("z", "e"),
        ("h", "a"),
        ("h", "d"),
        ("upstream", "a"),
        ("a", "b"),
    ]
    origins_df = create_small_df(spark, [["b"], ["a"], ["z"], ["alone"]], "node string")
    assert collect_sorted(
        graph.reachable_nodes(create_links_df(spark, links), origins_df)
    ) == [
        ("a", 0, "a"),
        ("alone", 0, "alone"),
        ("b", 0, "b"),
        ("c", 1, "a"),
        ("d", 2, "a"),
        ("e", 1, "z"),
        ("f", 2, "z"),
        ("g", 3, "z"),
        ("h", 4, "z"),
        ("z", 0, "z"),
    ]


def test_reachability_matches_bfs_with_sharded_nodes(spark, monkeypatch):
    monkeypatch.setattr(graph, "LINKS_PER_SHARD", 3)
    randrange = random.Random(1).randrange
    links = (
        [(str(randrange(150)), str(randrange(150))) for _ in range(260)]
        + CYCLE
        + [("0", "hub"), *HUB]
    )
    links += [*pairwise("pqrp"), ("r", "s"), ("s", "3")]
    visited = frontier = {origin: (0, origin) for origin in "012"}
    while frontier:
        candidates = sorted(
            (frontier[source], target) for source, target in links if source in frontier
        )[::-1]
        frontier = {
            target: (hops + 1, origin)
            for (hops, origin), target in candidates
            if target not in visited
        }
        visited = visited | frontier

    reachable_df = graph.reachable_nodes(
        create_links_df(spark, links), create_small_df(spark, "012", "node string")
    )

    assert collect_sorted(reachable_df) == sorted(
        (node, *best) for node, best in visited.items()
    )


def test_reachability_traverses_long_chain_in_few_iterations(spark, monkeypatch):
    materialize_spy = mock.Mock(wraps=scratch.materialize_measured)
    monkeypatch.setattr(scratch, "materialize_measured", materialize_spy)
    reachable_df = graph.reachable_nodes(
        create_links_df(spark, pairwise(map(str, range(1001)))),
        create_small_df(spark, "0", "node string"),
    )
    assert collect_sorted(reachable_df) == sorted((str(n), n, "0") for n in range(1001))
    assert 0 < materialize_spy.call_count < 15
