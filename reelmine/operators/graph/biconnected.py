"""Biconnected components (blocks), cut vertices (articulation points) and bridges.

A block is a maximal set of edges in which any two share a cycle, or a single bridge. Blocks meet
at cut vertices and form a tree, so a shortest path enters and exits each block at most once.

Blocks are found without a depth-first search (Tarjan and Vishkin, 1985). Each vertex represents
the edge to its parent in a spanning tree. An auxiliary graph links two tree edges when a non-tree
edge puts them on a common cycle, and its connected components are the blocks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.graph.components import connected_components
from reelmine.operators.graph.forest import RootedForest
from reelmine.plans.skew import lookup_join
from reelmine.plans.staging import stage


@dataclass(frozen=True)
class BlockCutTree:
    """The decomposition of a graph into blocks.

    ``edges`` has columns ``a, b, block``, where a block is identified by one of its vertices.

    ``members`` has ``block, vertex, n_vertices, n_behind, marked_behind, member`` for every vertex
    of every block, where ``member`` is a unique row ID. ``n_behind`` counts the vertices that reach
    the block through this member, including itself, and ``marked_behind`` counts the marked ones.
    Over a block, ``n_behind`` sums to the component's ``n_vertices``.
    """

    edges: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, edges: DataFrame, marked: DataFrame | None = None) -> BlockCutTree:
        """Decompose whole components, given as edges of a `components.Graph`, into blocks.

        ``marked`` has one column of distinct vertices. If omitted, all vertices are marked.
        """
        forest = RootedForest.of(edges)
        spans = forest.vertices.selectExpr(
            "vertex", "struct(enter, leave, vertex, parent)"
        )
        endpoint_lookups = {end: spans.toDF(end, f"span_{end}") for end in "ab"}
        oriented_edges = stage(
            lookup_join(
                edges.select("a", "b", "component"), **endpoint_lookups
            ).selectExpr(
                *("a", "b", "component"),
                "least(span_a, span_b) AS early",
                "greatest(span_a, span_b) AS late",
                "greatest(span_a, span_b).vertex AS vertex",
            )
        )
        subtrees = stage(_compute_subtree_stats(forest, oriented_edges, marked))
        tree_edges = stage(
            oriented_edges.filter("late.parent = early.vertex").join(subtrees, "vertex")
        )

        cross_edges = oriented_edges.filter("late.enter > early.leave")
        parent_links = tree_edges.filter("low < early.enter OR high > early.leave")
        auxiliary_edges = cross_edges.union(
            parent_links[oriented_edges.columns]
        ).selectExpr("early.vertex AS a", "vertex AS b")
        block_labels = stage(
            connected_components(auxiliary_edges).toDF("vertex", "block")
        )

        def with_block(df: DataFrame) -> DataFrame:
            joined = lookup_join(df, "left", vertex=block_labels)
            return joined.withColumn("block", F.coalesce("block", "vertex"))

        # Only a root has entry time 0, and its subtree is the whole component.
        component_sizes = subtrees.filter("start = 0").selectExpr(
            "vertex AS component", "n_below AS n_vertices", "marked_below AS n_marked"
        )
        members = _get_block_members(
            lookup_join(with_block(tree_edges), component=component_sizes)
        )
        return cls(with_block(oriented_edges).select("a", "b", "block"), stage(members))

    def weighted_edges(self) -> DataFrame:
        """Return `edges` with ``n_vertices`` and the endpoints' `members` rows, ``end_a, end_b``.

        ``n_edges`` counts the block's edges, and ``n_marked`` counts its members with
        ``marked_behind > 0``.
        """
        edges = stage(self.edges)
        tagged_rows = edges.selectExpr("block", "true AS is_edge").union(
            self.members.filter("marked_behind > 0").selectExpr("block", "false")
        )
        block_sizes = tagged_rows.groupBy("block").agg(
            F.expr("count_if(is_edge) AS n_edges"),
            F.expr("count_if(NOT is_edge) AS n_marked"),
        )
        members = self.members.selectExpr("struct(block, vertex)", "struct(*)")
        join_keys = (f"struct(block, {end} AS vertex) AS key_{end}" for end in "ab")
        endpoint_lookups = {
            f"key_{end}": members.toDF(f"key_{end}", f"end_{end}") for end in "ab"
        }
        joined = lookup_join(
            edges.selectExpr("*", *join_keys),
            block=stage(block_sizes),
            **endpoint_lookups,
        )
        return joined.drop(*endpoint_lookups).withColumn(
            "n_vertices", F.col("end_a.n_vertices")
        )

    def bridges(self) -> DataFrame:
        """Return ``a < b, n_side_a, n_side_b`` for edges whose removal disconnects a component."""
        return (
            self.members.groupBy("block")
            .agg(
                F.expr("count(*) AS n_members"),
                F.expr("min(vertex) AS a"),
                F.expr("max(vertex) AS b"),
                F.expr("min_by(n_behind, vertex) AS n_side_a"),
                F.expr("max_by(n_behind, vertex) AS n_side_b"),
            )
            .filter("n_members = 2")
            .drop("block", "n_members")
        )

    def cut_vertices(self) -> DataFrame:
        """Return ``vertex, n_parts, n_cut_off`` for vertices whose removal disconnects a component.

        ``n_cut_off`` counts the vertices outside the largest remaining part.
        """
        parts = self.members.filter("n_behind > 1").selectExpr(
            "*", "n_vertices - n_behind AS size"
        )
        return parts.groupBy("vertex").agg(
            F.expr("count(*) AS n_parts"), F.expr("sum(size) - max(size) AS n_cut_off")
        )


def _compute_subtree_stats(
    forest: RootedForest, oriented_edges: DataFrame, marked: DataFrame | None
) -> DataFrame:
    """Compute each subtree's vertex counts and entry time (``start``).

    ``low`` and ``high`` are the minimum and maximum entry times among its neighbours.
    """
    arcs = oriented_edges.selectExpr(
        "stack(2, early, late.enter, late, early.enter) AS (own, time)"
    )
    vertex_stats = arcs.groupBy("own.vertex", F.expr("own.enter AS start")).agg(
        F.expr("min(time) AS low"), F.expr("max(time) AS high"), F.expr("1L AS n_below")
    )
    if marked is None:
        vertex_stats = vertex_stats.withColumn("marked_below", F.col("n_below"))
    else:
        marked_flags = marked.toDF("vertex").selectExpr("vertex", "1L AS marked_below")
        vertex_stats = vertex_stats.join(marked_flags, "vertex", "left").fillna(
            0, "marked_below"
        )
    return forest.over_subtrees(
        vertex_stats,
        start="min",
        low="min",
        high="max",
        n_below="sum",
        marked_below="sum",
    )


def _get_block_members(tree_edges: DataFrame) -> DataFrame:
    """Return each block member with the counts of vertices that reach the block through it.

    Each count is the component total minus the vertices on the far side of the member's tree edges
    within the block.
    """
    far_side_sql = """stack(2, early.vertex, n_below, marked_below,
                         vertex, n_vertices - n_below, n_marked - marked_below)
                AS (vertex, n_beyond, marked_beyond)"""
    return (
        tree_edges.selectExpr("block", "n_vertices", "n_marked", far_side_sql)
        .groupBy("block", "vertex", "n_vertices", "n_marked")
        .agg(
            F.expr("n_vertices - sum(n_beyond) AS n_behind"),
            F.expr("n_marked - sum(marked_beyond) AS marked_behind"),
        )
        .drop("n_marked")
        .withColumn("member", F.monotonically_increasing_id())
    )
