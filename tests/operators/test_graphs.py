"""Tests for graph algorithms on difficult topologies: chains, stars and isolated nodes."""

from collections import defaultdict

import numpy as np

from tests.support import assert_rows_equal, make_df
from tunemill.operators.graphs import connected_components, hop_distances, page_rank


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = [(n, n + 1) for n in range(200)]
    star = [(1000, n) for n in range(1001, 1300)]
    edges_df = make_df(
        spark, "source int, target int", [*chain, *star, *star, (5000, 5000)]
    )
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(edges_df).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        [*range(201)],
        [*range(1000, 1300)],
        [5000],
    ]


def test_hop_distances_traverse_cliques_and_pick_smallest_predecessor(spark):
    cliques = ["hzy", "zq", "yq", "qab", "bc", "uv"]
    rows = [
        (node, clique_id) for clique_id, clique in enumerate(cliques) for node in clique
    ]
    memberships_df = make_df(spark, "node string, clique int", rows)
    distances_df = hop_distances(memberships_df, make_df(spark, "node string", ["h"]))
    expected = [("h", 0, None), ("z", 1, "h"), ("y", 1, "h"), ("q", 2, "y")]
    assert_rows_equal(
        distances_df, [*expected, ("a", 3, "q"), ("b", 3, "q"), ("c", 4, "b")]
    )


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (2, 1, 5), (2, 3, 2)]
    adjacency = np.zeros((4, 4))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[3] = 1
    scores = np.full(4, 1 / 4)
    for _ in range(3):
        scores = 0.2 / 4 + 0.8 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    ranks_df = page_rank(
        make_df(spark, "source int, target int, weight int", edges), 3, 0.8
    )
    assert_rows_equal(
        ranks_df, zip(range(4), scores.tolist(), [0, 8, 2, 2], [4, 1, 7, 0])
    )
