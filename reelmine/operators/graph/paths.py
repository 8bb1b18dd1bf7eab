"""Batched breadth-first search (BFS) from multiple roots, with shortest-path counts.

Path counts are stored as doubles because they can overflow 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.graph.components import Graph, number_vertices, map_components
from reelmine.operators.sets import symmetrise_pairs
from reelmine.plans.blocks import run_starts
from reelmine.plans.skew import lookup_join, tiled_join
from reelmine.plans.staging import stage, stage_with_count

# Maximum edge count for searching a component in a single task. Larger components use joins.
TASK_EDGES = 1_000_000


class BreadthFirstSearch:
    """Vectorised BFS over one connected component within a single task.

    A *state* is a (root, vertex) pair, encoded as ``root_index * n_vertices + vertex``.
    """

    def __init__(self, edges: pa.Table):
        self.ids, a, b = number_vertices(edges)
        sources = np.concatenate([a, b])
        order = np.argsort(sources, kind="stable")
        self._heads = np.concatenate([b, a])[order]
        self._edges = order % len(edges)
        self._degrees = np.bincount(sources)
        self._ends = np.cumsum(self._degrees)
        is_root = np.concatenate(
            [edges["a_is_root"].to_numpy(), edges["b_is_root"].to_numpy()]
        )
        self.roots = np.unique(sources[is_root])

    def levels(
        self, roots: np.ndarray, n_paths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``parent state, child state, edge`` arrays for each depth.

        Updates ``n_paths``, indexed by state, in place. Each level is expanded from either the
        frontier or the unvisited states, whichever has fewer arcs (direction-optimising BFS;
        Beamer, Asanovic and Patterson, 2012).
        """
        frontier = np.arange(len(roots)) * len(self.ids) + roots
        n_paths[frontier] = 1
        unvisited_arcs = len(roots) * len(self._heads)
        while True:
            frontier_arcs = self._degrees[frontier % len(self.ids)].sum()
            unvisited_arcs -= frontier_arcs
            if not unvisited_arcs:
                return
            if frontier_arcs <= unvisited_arcs:
                parents, children, edges = self._step(
                    frontier, n_paths, to_reached=False
                )
            else:
                unvisited = np.flatnonzero(n_paths == 0)
                children, parents, edges = self._step(
                    unvisited, n_paths, to_reached=True
                )
            np.add.at(n_paths, children, n_paths[parents])
            yield parents, children, edges
            frontier = np.sort(children)
            frontier = frontier[run_starts(frontier)]

    def _step(self, states: np.ndarray, n_paths: np.ndarray, to_reached: bool) -> tuple:
        """Return ``state, neighbouring state, edge`` arrays for arcs leaving ``states``.

        Keeps arcs to visited states if ``to_reached`` is true, otherwise arcs to unvisited states.
        """
        vertices = states % len(self.ids)
        fan_out = self._degrees[vertices]
        arcs = np.repeat(self._ends[vertices] - np.cumsum(fan_out), fan_out)
        arcs += np.arange(len(arcs))
        neighbours = np.repeat(states - vertices, fan_out) + self._heads[arcs]
        matches = np.flatnonzero((n_paths[neighbours] > 0) == to_reached)
        return (
            np.repeat(states, fan_out)[matches],
            neighbours[matches],
            self._edges[arcs[matches]],
        )


def mark_roots(edges: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Add ``a_is_root`` and ``b_is_root`` flags. If ``roots`` is None, every vertex is a root."""
    if roots is None:
        return edges.selectExpr("*", "true AS a_is_root", "true AS b_is_root")
    flags = {
        end: roots.selectExpr(f"root AS {end}", f"true AS {end}_is_root")
        for end in "ab"
    }
    return lookup_join(edges, "left", **flags).fillna(False, ["a_is_root", "b_is_root"])


def resolve_roots(edges: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Return the ``root`` vertices present in ``edges``, or all vertices if ``roots`` is None."""
    vertices = edges.selectExpr("explode(array(a, b)) AS root").distinct()
    return vertices if roots is None else vertices.join(roots, "root", "left_semi")


def expand_to_neighbours(edges: DataFrame, states: DataFrame) -> DataFrame:
    """Expand each state into one row per ``neighbour`` of its ``vertex``."""
    arcs = symmetrise_pairs(edges.select("a", "b")).toDF("vertex", "neighbour")
    return tiled_join(arcs, states, "vertex")


def bfs_with_joins(edges: DataFrame, roots: DataFrame) -> list[DataFrame]:
    """Run a join-based BFS that scales to graphs of any size.

    Returns one staged ``root, vertex, n_paths`` DataFrame per depth.
    """
    levels = [stage(roots.selectExpr("root", "root AS vertex", "1D AS n_paths"))]
    while True:
        # In an undirected graph, any visited neighbour must be in one of the last two levels.
        visited = reduce(DataFrame.union, levels[-2:])
        frontier, n_states = stage_with_count(
            expand_to_neighbours(edges, levels[-1])
            .groupBy("root", F.expr("neighbour AS vertex"))
            .agg(F.expr("sum(n_paths) AS n_paths"))
            .join(visited, ["root", "vertex"], "left_anti")
        )
        if not n_states:
            return levels
        levels.append(frontier)


def highest_degree_roots(graph: Graph) -> DataFrame:
    """Select each component's highest-degree vertex as ``root``, breaking ties by lowest ID."""
    return stage(
        graph.vertices.groupBy("component")
        .agg(F.expr("min_by(vertex, struct(-degree, vertex)) AS root"))
        .select("root")
    )


def _search_component(edges: pa.Table) -> pa.Table:
    search = BreadthFirstSearch(edges)
    n_states = len(search.roots) * len(search.ids)
    n_paths = np.zeros(n_states)
    depths = np.zeros(n_states, dtype=np.int32)
    for depth, (_, children, _) in enumerate(
        search.levels(search.roots, n_paths), start=1
    ):
        depths[children] = depth
    return pa.table(
        {
            "root": np.repeat(search.ids[search.roots], len(search.ids)),
            "vertex": np.tile(search.ids, len(search.roots)),
            "depth": depths,
            "n_paths": n_paths,
        }
    )


def shortest_paths(graph: Graph, roots: DataFrame) -> DataFrame:
    """Return ``root, vertex, depth, n_paths, parents`` for every vertex reachable from each root.

    Intended for a small number of roots per component. ``parents`` lists the neighbours one hop
    closer to the root, in ascending order.
    """

    def solve_in_tasks(edges: DataFrame) -> DataFrame:
        schema = "root BIGINT, vertex BIGINT, depth INT, n_paths DOUBLE"
        return map_components(mark_roots(edges, roots), _search_component, schema)

    def solve_with_joins(edges: DataFrame) -> DataFrame:
        levels = enumerate(bfs_with_joins(edges, resolve_roots(edges, roots)))
        return reduce(
            DataFrame.union,
            (level.selectExpr("*", f"{depth} AS depth") for depth, level in levels),
        )

    states = stage(graph.solve(TASK_EDGES, solve_in_tasks, solve_with_joins))
    parents = (
        expand_to_neighbours(graph.edges, states)
        .selectExpr(
            "root", "neighbour AS vertex", "depth + 1 AS depth", "vertex AS parent"
        )
        .join(states, ["root", "vertex", "depth"], "right")
    )
    return parents.groupBy("root", "vertex", "depth", "n_paths").agg(
        F.expr("sort_array(collect_list(parent)) AS parents")
    )
