"""Tests for worker memory retained after reducing edges to a spanning forest."""

from reelmine.operators.graph import components
from tests.helpers import EDGES_SCHEMA, make_df
from tests.litter import GARBAGE_MB, patch_with_memory_probe


def test_worker_releases_freed_memory_after_connected_components(spark, monkeypatch):
    get_retained_mb = patch_with_memory_probe(
        spark, monkeypatch, components, "number_vertices"
    )
    graph = components.Graph.of(make_df(spark, [(1, 2), (2, 3), (4, 5)], EDGES_SCHEMA))
    assert (graph.n_vertices, graph.largest) == (5, 2)
    assert get_retained_mb() < GARBAGE_MB / 2
