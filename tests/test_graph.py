"""Check graph operators on multi-partition edge data against local reference implementations."""

from collections import defaultdict
from heapq import heapify, heappop, heappush
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from aerosift.operators.adjustment import adjust_network
from aerosift.operators.graph import connected_components, find_nearest_seeds
from tests.support import make_df, collect_rows


def multi_source_dijkstra(edges, seeds):
    """Run Dijkstra from all seeds and map each reachable node to its (cost, nearest seed)."""
    adjacency = defaultdict(list)
    labels = {}
    queue = [(0, seed, seed) for seed in seeds]
    for source, target, weight in edges:
        adjacency[source].append((target, weight))
    heapify(queue)
    while queue:
        cost, seed, node = heappop(queue)
        if node not in labels:
            labels[node] = cost, seed
            for target, weight in adjacency[node]:
                heappush(queue, (cost + weight, seed, target))
    return labels


def test_connected_components_on_long_chain_star_and_random_edges(
    spark, many_partitions
):
    rng = Random(1)
    nodes = rng.sample(
        [f"{prefix}{i}" for prefix in ("a", "Z", "é", "😀") for i in range(250)], 1000
    )
    edges = [
        *pairwise(nodes[:400]),
        *((nodes[400], leaf) for leaf in nodes[401:700]),
        *((rng.choice(nodes[700:]), rng.choice(nodes[700:])) for _ in range(150)),
        ("loop", "loop"),
    ]
    undirected = [(a, b, 0) for edge in edges for a, b in (edge, edge[::-1])]
    expected = sorted(
        (node, seed)
        for node, (_, seed) in multi_source_dijkstra(undirected, nodes).items()
        if node != seed
    )
    assert (
        collect_rows(
            connected_components(
                make_df(spark, "a string, b string", edges + edges[:50])
            )
        )
        == expected
    )


def test_connected_components_on_empty_graph(spark):
    assert (
        collect_rows(connected_components(make_df(spark, "a bigint, b bigint", [])))
        == []
    )


def test_nearest_seeds_across_zones(spark, many_partitions):
    rng = Random(2)
    chain = [
        (a, b, 1)
        for node in range(600)
        for a, b in ((node, node + 1), (node + 1, node))
    ]
    random_edges = [
        (rng.randrange(700, 790), rng.randrange(700, 790), rng.randint(0, 2))
        for _ in range(150)
    ]
    seeds = [600, 0, 705, 710, 999]
    expected = sorted(
        (node, *label)
        for node, label in multi_source_dijkstra(chain + random_edges, seeds).items()
    )

    edges = make_df(spark, "source int, target int, weight int", chain + random_edges)
    zoned_edges = edges.selectExpr("*", "target div 200 AS zone")
    result = find_nearest_seeds(
        zoned_edges,
        make_df(spark, "node int, seed int", [(seed, seed) for seed in seeds]),
    )
    assert collect_rows(result) == expected
    assert (300, 300, 0) in expected


def make_ill_conditioned_chain(spark, n_nodes=300):
    """Return a chain of links weighted thousands of times more than the prior, and its exact least-squares heights."""
    rng = Random(3)
    pairs = [
        (a, a + 1, rng.uniform(1000, 9000), rng.gauss(0, 1))
        for a in range(n_nodes - 1)
        if a != 280
    ]
    fixed_links = [(node, node, 5000.0, rng.gauss(0, 1), True) for node in (0, 17)]
    links = [
        (*link, False) for link in pairs + [(b, a, w, -d) for a, b, w, d in pairs]
    ] + fixed_links

    matrix, rhs = np.eye(n_nodes), np.zeros(n_nodes)
    for node, other, weight, difference, is_fixed in links:
        matrix[node, node] += weight
        matrix[node, other] -= 0 if is_fixed else weight
        rhs[node] += weight * difference
    df = make_df(
        spark,
        "node bigint, other bigint, weight double, height double, is_fixed boolean",
        links,
    )
    return df.selectExpr("*", "-2 * height AS depth", "0 AS zone"), np.linalg.solve(
        matrix, rhs
    )


@pytest.mark.parametrize("block_nodes", [1000, 80])
def test_adjust_network_matches_least_squares_for_any_block_size(
    spark, many_partitions, block_nodes
):
    links, heights = make_ill_conditioned_chain(spark)
    result = adjust_network(
        links, ["height", "depth"], prior_weight=1, block_nodes=block_nodes
    )
    np.testing.assert_allclose(
        [row[1:] for row in collect_rows(result)],
        np.outer(heights, [1, -2]),
        atol=1e-5,
        rtol=0,
    )


def test_adjust_network_raises_when_not_converged(spark):
    with pytest.raises(ArithmeticError, match="did not settle"):
        adjust_network(
            make_ill_conditioned_chain(spark)[0],
            ["height"],
            prior_weight=1,
            block_nodes=80,
            max_steps=2,
        )
