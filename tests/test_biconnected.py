"""Tests for biconnected components (blocks), bridges, cut vertices and per-block betweenness."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest

from reelmine.operators.graph import betweenness
from reelmine.operators.graph.biconnected import BlockCutTree
from reelmine.operators.graph.components import Graph
from reelmine.plans.chains import rank_list_nodes
from tests import brute_force
from tests.helpers import EDGES_SCHEMA, EXTREME_IDS, assert_rows, make_df


def make_connected_blocks(seed, n_blocks, ids):
    """Generate bridges, cycles and cliques of up to six edges, each attached to an existing vertex."""
    rng, blocks = random.Random(seed), []
    ids, n_used = rng.sample(ids, len(ids)), 1
    for _ in range(n_blocks):
        n_new = rng.choice([1, 1, 2, 3, 3, 5])
        vertices = [
            rng.choice([ids[0], *ids[max(0, n_used - 3) : n_used]]),
            *ids[n_used:][:n_new],
        ]
        pairs = (
            combinations(vertices, 2)
            if n_new + rng.random() < 3.5
            else pairwise([*vertices, vertices[0]])
        )
        blocks.append(frozenset(tuple(sorted(pair)) for pair in pairs))
        n_used += n_new
    return blocks


BLOCKS = [
    *make_connected_blocks(1, 18, [*EXTREME_IDS, *range(1, 95)]),
    *make_connected_blocks(2, 4, range(200, 230)),
    frozenset([(300, 301)]),
]
BLOCK_EDGES = sorted(frozenset.union(*BLOCKS))
VERTICES = sorted(brute_force.build_adjacency(BLOCK_EDGES))


@pytest.fixture(scope="module")
def graph(spark):
    return Graph.of(make_df(spark, BLOCK_EDGES, EDGES_SCHEMA))


def test_list_ranking_returns_distance_to_end(spark, any_size):
    nodes = random.Random(0).sample(range(-500, 500), 150)
    chains = [nodes[:140], nodes[140:149], nodes[149:]]
    links = [link for chain in chains for link in pairwise([*chain, None])]
    expected = [
        (node, len(chain) - i) for chain in chains for i, node in enumerate(chain)
    ]
    assert_rows(
        rank_list_nodes(make_df(spark, links, "node BIGINT, next BIGINT")), expected
    )


def test_blocks_bridges_and_cut_vertices(graph, any_size):
    tree = BlockCutTree.of(graph.edges)
    edges_by_block = defaultdict(set)
    for a, b, block in tree.edges.collect():
        edges_by_block[block].add((a, b))
    assert set(map(frozenset, edges_by_block.values())) == set(BLOCKS)

    bridges, cut_vertices = [], []
    for a, b in BLOCK_EDGES:
        labels = brute_force.components(set(BLOCK_EDGES) - {(a, b)}, VERTICES)
        sizes = Counter(labels.values())
        bridges += [(a, b, sizes[labels[a]], sizes[labels[b]])] * (
            labels[a] != labels[b]
        )
    for vertex, neighbors in brute_force.build_adjacency(BLOCK_EDGES).items():
        labels = brute_force.components(
            [edge for edge in BLOCK_EDGES if vertex not in edge], neighbors
        )
        component_sizes = [
            Counter(labels.values())[label] for label in set(map(labels.get, neighbors))
        ]
        cut_vertices += [
            (vertex, len(component_sizes), sum(component_sizes) - max(component_sizes))
        ] * (len(component_sizes) > 1)
    assert_rows(tree.bridges(), bridges)
    assert_rows(tree.cut_vertices(), cut_vertices)


def test_large_component_of_small_blocks_avoids_join_based_traversal(
    graph, monkeypatch
):
    monkeypatch.setattr("reelmine.operators.graph.paths.TASK_EDGES", 6)
    monkeypatch.delattr(betweenness, "_credit_with_joins")
    expected = [
        (*edge, float(score))
        for edge, score in brute_force.betweenness(BLOCK_EDGES).items()
    ]
    assert_rows(betweenness.edge_betweenness(graph), expected)


def test_sampled_betweenness_across_large_blocks_with_shared_vertices(
    graph, monkeypatch
):
    monkeypatch.setattr("reelmine.operators.graph.paths.TASK_EDGES", 3)
    credits = brute_force.edge_credits(
        BLOCK_EDGES, sorted(VERTICES, key=brute_force.priority)[:9]
    )
    expected = [
        (*edge, float(credit / 2 * len(VERTICES) / 9))
        for edge, credit in credits.items()
    ]
    assert_rows(betweenness.rooted_betweenness(graph, 9), expected)


def test_betweenness_of_long_path_graph_needs_no_traversal(spark):
    n = 50_000
    path_graph = Graph.of(spark.range(1, n).selectExpr("id - 1 AS a", "id AS b"))
    scores_df = betweenness.edge_betweenness(path_graph)
    assert scores_df.filter(f"betweenness = b * ({n} - b)").count() == n - 1
