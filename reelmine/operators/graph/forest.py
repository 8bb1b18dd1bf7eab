"""Spanning forests and subtree aggregations, computed in few passes regardless of tree depth."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.graph import components
from reelmine.operators.graph.components import number_vertices, find_component_roots
from reelmine.operators.sets import symmetrise_pairs
from reelmine.plans.blocks import map_blocks
from reelmine.plans.chains import rank_list_nodes
from reelmine.plans.ordering import running_totals
from reelmine.plans.skew import lookup_join
from reelmine.plans.staging import stage, stage_with_count


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Return an acyclic subset of the ``a, b`` edges that preserves connectivity.

    In each iteration, every tree selects one edge to another tree (Boruvka, 1926), which at least
    halves the number of trees. This repeats until the edges between trees fit in a single task.
    """
    links, n_links = stage_with_count(edges.selectExpr("a", "b", "struct(*) AS edge"))
    selected_edges = []
    while n_links > components.BLOCK_EDGES:
        min_edge_expr = F.expr("min(struct(xxhash64(edge), edge, b)) AS first")
        min_edges = symmetrise_pairs(links).groupBy("a").agg(min_edge_expr)
        min_edges = stage(min_edges.select("a", "first.b", "first.edge"))
        selected_edges.append(min_edges.select("edge").distinct())
        trees = stage(components.connected_components(min_edges))
        links, n_links = stage_with_count(
            lookup_join(links, **{end: trees.toDF(end, f"tree_{end}") for end in "ab"})
            .filter("tree_a != tree_b")
            .groupBy(
                F.expr("least(tree_a, tree_b) AS a"),
                F.expr("greatest(tree_a, tree_b) AS b"),
            )
            .agg(F.expr("min(edge) AS edge"))
        )
    final_edges = map_blocks(
        links.selectExpr("*", "0 AS block"),
        _select_spanning_edges,
        links.select("edge").schema,
    )
    return reduce(DataFrame.union, selected_edges, final_edges).select("edge.*")


def _select_spanning_edges(links: pa.Table) -> list[pa.Table]:
    ids, a, b = number_vertices(links)
    is_selected = np.zeros(len(links), bool)
    root = np.arange(len(ids))
    while len(crossing := np.flatnonzero(root[a] != root[b])):
        min_edge = np.full(len(ids), len(links))
        np.minimum.at(
            min_edge, root[np.append(a[crossing], b[crossing])], np.tile(crossing, 2)
        )
        is_selected[min_edge[min_edge < len(links)]] = True
        root = find_component_roots(len(ids), a[is_selected], b[is_selected])
    return [links.select(["edge"]).filter(is_selected)]


@dataclass(frozen=True)
class RootedForest:
    """Staged ``component, n_vertices, vertex, parent, enter, leave``, one row per vertex.

    An Euler tour of a tree first visits a vertex at time ``enter`` and exits its subtree at
    ``leave``, so the subtree consists of the ``(leave - enter + 1) / 2`` vertices entered in that
    interval. The root is the vertex whose id is the component id; it has no parent and is entered
    at time 0.
    """

    vertices: DataFrame

    @classmethod
    def of(cls, edges: DataFrame) -> RootedForest:
        """Build a rooted spanning forest from the `components.Graph` edges of whole components."""
        spanning = spanning_forest(edges.select("a", "b", "component", "n_vertices"))
        tree_edges = stage(
            spanning.withColumn("branch", F.monotonically_increasing_id())
        )
        arcs = tree_edges.selectExpr(
            "component", "stack(2, a, 2 * branch, b, 2 * branch + 1) AS (vertex, arc)"
        )
        # The tour leaves a vertex by the edge after the one it arrived on, and ends at the root.
        out_arcs = stage(running_totals(arcs, "vertex", "arc", turn="1"))
        next_turn_sql = "if(vertex = component, turn, turn % turn_total) + 1 AS turn"
        euler_tour = out_arcs.selectExpr(
            "arc ^ 1 AS node", "vertex", next_turn_sql
        ).join(
            out_arcs.selectExpr("vertex", "turn", "arc AS next"),
            ["vertex", "turn"],
            "left",
        )
        # Ranks count from the end of the tour, so an edge's higher-ranked arc starts at the parent.
        intervals = (
            rank_list_nodes(euler_tour)
            .groupBy(F.expr("node >> 1 AS branch"))
            .agg(
                F.expr("min(steps) AS enter"),
                F.expr("max(steps) AS leave"),
                F.expr("max_by(node & 1, steps) = 0 AS a_is_parent"),
            )
            .join(tree_edges, "branch")
        )
        child_sql = "if(a_is_parent, b, a), if(a_is_parent, a, b), enter, leave"
        root_sql = "if(enter = 1, component, NULL), NULL, 0L, 2 * n_vertices - 1"
        stack_sql = (
            f"stack(2, {child_sql}, {root_sql}) AS (vertex, parent, enter, leave)"
        )
        rows = intervals.selectExpr("component", "n_vertices", stack_sql)
        return cls(stage(rows.filter("vertex IS NOT NULL")))

    def over_subtrees(self, values: DataFrame, **aggregates: str) -> DataFrame:
        """Aggregate ``values``, which has one row per ``vertex``, over each vertex's subtree.

        Each keyword maps a column to ``min``, ``max`` or ``sum``. As in a segment tree, the tour is
        split into aligned segments of 1, 2, 4 ... steps, and a subtree is covered by at most two
        segments of each length.
        """

        def explode_levels_sql(steps: str) -> str:
            return f"explode(sequence(0, length(bin({steps})) - 1)) AS level"

        agg_exprs = [
            F.expr(f"{agg_fn}({name}) AS {name}") for name, agg_fn in aggregates.items()
        ]
        segments = (
            self.vertices.join(values, "vertex")
            .selectExpr("*", explode_levels_sql("2 * n_vertices - 1"))
            .groupBy(
                F.expr(
                    "struct(component, level, shiftright(enter, level) AS place) AS cell"
                )
            )
            .agg(*agg_exprs)
        )
        boundaries_sql = (
            "if(first & 1 = 1, first, NULL), if(beyond & 1 = 1, beyond - 1, NULL)"
        )
        segment_keys = (
            self.vertices.selectExpr("*", explode_levels_sql("leave - enter"))
            .selectExpr("*", "-(-enter >> level) AS first", "leave >> level AS beyond")
            .filter("first < beyond")
            .selectExpr("*", f"stack(2, {boundaries_sql}) AS place")
            .filter("place IS NOT NULL")
            .selectExpr("vertex", "struct(component, level, place) AS cell")
        )
        return (
            lookup_join(segment_keys, cell=stage(segments))
            .groupBy("vertex")
            .agg(*agg_exprs)
        )
