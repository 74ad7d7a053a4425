"""Tests for graph operators on worst-case topologies: long chains and high-degree hubs."""

import random
from collections import Counter

import pytest

from starsift import settings
from starsift.operators import graphs
from starsift.operators.graphs import connected_components, k_core
from tests import brute_force as brute
from tests.compare import assert_rows


def _chain_edges(nodes):
    return list(zip(nodes, nodes[1:]))


def test_connected_components_of_long_chain_hub_and_pairs(spark, set_limit):
    set_limit(settings.IN_MEMORY_ROWS, 100)
    set_limit(settings.HOT_KEY_ROWS, 100)
    chain = random.Random(1).sample(range(1000), 1000)
    hub = [(1000, leaf) for leaf in range(1001, 1500)]
    pairs = [(node, node + 1) for node in range(2000, 2020, 2)]
    edges_df = spark.createDataFrame(
        [*_chain_edges(chain), *hub, *pairs, *pairs, (3000, 3000)], ["a", "b"]
    )

    components = brute.group_by(
        connected_components(edges_df).collect(), lambda row: row.component
    )
    members = sorted(sorted(row.node for row in rows) for rows in components.values())
    assert members == [
        list(range(1000)),
        list(range(1000, 1500)),
        *map(list, pairs),
        [3000],
    ]


def test_k_core_prunes_long_tail_but_keeps_cycles_and_connecting_bridge(spark):
    triangle = _chain_edges([0, 1, 2, 0])
    bridge = _chain_edges([2, *range(10, 40)])
    tail = _chain_edges([0, *range(1000, 3000)])
    edges = [*((a, b, 1) for a, b in triangle + bridge + tail), (39, 40, 2)]
    core_df = k_core(spark.createDataFrame(edges, ["a", "b", "weight"]), 2)
    assert_rows(
        core_df,
        [(0, 2), (1, 2), (2, 3), *((n, 2) for n in range(10, 39)), (39, 3), (40, 2)],
    )


@pytest.mark.parametrize("k", [2, 3])
def test_k_core_of_random_graph_with_immediate_chain_peeling(spark, monkeypatch, k):
    monkeypatch.setattr(graphs, "_PLAIN_PEELING_PASSES", 0)
    rng = random.Random(k)
    edges = [
        (*rng.sample(range(200), 2), rng.choice([1, 1, 1, 2])) for _ in range(80 * k)
    ]
    remaining_nodes = set(range(200))
    for _ in range(200):
        degrees = Counter(
            n for a, b, w in edges if {a, b} <= remaining_nodes for n in (a, b) * w
        )
        remaining_nodes = {node for node in remaining_nodes if degrees[node] >= k}
    assert remaining_nodes
    assert_rows(
        k_core(spark.createDataFrame(edges, ["a", "b", "weight"]), k), degrees.items()
    )
