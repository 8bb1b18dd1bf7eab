"""Betweenness from sampled roots in a component that is too large for a single task."""

from itertools import combinations

from reelmine.operators.graph import betweenness
from reelmine.operators.graph.components import Graph
from tests import brute_force
from tests.helpers import EDGES_SCHEMA, assert_rows, make_df

# A clique, a vertex adjacent to two of its members, and a leaf attached to that vertex.
KITE_EDGES = [*combinations(range(8), 2), (0, 8), (1, 8), (8, 9)]
ROOTS = sorted(range(10), key=brute_force.priority)[:3]


def assert_kite_betweenness(spark, monkeypatch):
    monkeypatch.setattr("reelmine.operators.graph.paths.TASK_EDGES", 3)
    credits = brute_force.edge_credits(KITE_EDGES, ROOTS)
    expected = [(*edge, float(credit / 2 * 10 / 3)) for edge, credit in credits.items()]
    assert_rows(
        betweenness.rooted_betweenness(
            Graph.of(make_df(spark, KITE_EDGES, EDGES_SCHEMA)), 3
        ),
        expected,
    )


def test_shallow_bfs_skips_block_decomposition_and_uses_only_shortest_paths(
    spark, monkeypatch
):
    original_with_values = betweenness._with_values
    traversed_edges = set()

    def spy_with_values(steps, *args):
        traversed_edges.update(
            (step.parent.vertex, step.child.vertex) for step in steps.collect()
        )
        return original_with_values(steps, *args)

    monkeypatch.setattr(betweenness, "_with_values", spy_with_values)
    monkeypatch.delattr(betweenness, "BlockCutTree")
    assert_kite_betweenness(spark, monkeypatch)
    path_groups = (
        paths
        for root in ROOTS
        for paths in brute_force.shortest_paths(KITE_EDGES, root).values()
    )
    assert traversed_edges == {
        tuple(path[-2:]) for paths in path_groups for path in paths if path[1:]
    }


def test_deep_bfs_falls_back_to_block_decomposition(spark, monkeypatch):
    original_credit_by_blocks = betweenness._credit_by_blocks
    calls = []

    def spy_credit_by_blocks(*args):
        calls.append(args)
        return original_credit_by_blocks(*args)

    monkeypatch.setattr(betweenness, "_credit_by_blocks", spy_credit_by_blocks)
    monkeypatch.setattr(betweenness, "UNDIVIDED_DEPTH", 1)
    assert_kite_betweenness(spark, monkeypatch)
    assert len(calls) == 1
