"""Louvain modularity optimisation (Blondel et al., 2008).

Each level `moves` vertices between communities until no move increases modularity, and the next
level repeats this with those communities as vertices. Gains are relative to the total weight of
the graph. Small components are distributed across tasks, and large ones are processed with joins
until they have been contracted enough to fit in a task. The partition is deterministic for a given
graph and seed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelmine.operators.graph.components import Graph, number_vertices
from reelmine.operators.graph.moves import (
    initial_random_state_sql,
    move_in_task,
    move_with_joins,
)
from reelmine.operators.graph.partitions import community_edges, modularities
from reelmine.plans.blocks import as_lists, block_count, map_blocks
from reelmine.plans.skew import lookup_join
from reelmine.plans.staging import stage, stage_with_metrics

# Components with up to this many edges are optimised in a single task, larger ones with joins. A
# join-based level takes dozens of Spark jobs, so it only pays off if a task would run out of memory.
TASK_EDGES = 500_000
# Target total edge count of the components that a task processes together.
BLOCK_EDGES = 200_000


def louvain_levels(graph: Graph, weight: str = "1L", seed: int = 0) -> DataFrame:
    """Return ``vertex, communities``: each vertex's community at every level, in level order.

    ``weight`` is a SQL expression for the edge weight, which must be a positive integer. Components
    may have different numbers of levels.
    """
    (total_degree,) = graph.edges.selectExpr(
        f"2 * coalesce(sum(bigint({weight})), 0)"
    ).first()
    return _levels(graph, weight, total_degree, seed)


def louvain(graph: Graph, weight: str = "1L", seed: int = 0) -> DataFrame:
    """Return the final partition, in which merging two communities cannot increase modularity."""
    levels = louvain_levels(graph, weight, seed)
    return levels.selectExpr("vertex", "element_at(communities, -1) AS community")


def hierarchy(graph: Graph, weight: str = "1L", seed: int = 0) -> DataFrame:
    """Return ``level, vertex, community, n_communities, modularity`` for each level (1-based).

    A component that converges early keeps its final communities at the later levels.
    """
    assignments, metrics = stage_with_metrics(
        louvain_levels(graph, weight, seed),
        n_levels="coalesce(max(size(communities)), 1)",
    )
    at_level = "level -> element_at(communities, least(level, size(communities)))"
    padded = assignments.selectExpr(
        "vertex",
        f"transform(sequence(1, {metrics['n_levels']}), {at_level}) AS communities",
    )
    members = padded.selectExpr(
        "vertex", "posexplode(communities) AS (index, community)"
    )
    return lookup_join(
        members, index=stage(modularities(graph.edges, padded, weight))
    ).selectExpr(
        "index + 1 AS level", "vertex", "community", "n_communities", "modularity"
    )


def _levels(graph: Graph, weight: str, total_degree: int, seed: int) -> DataFrame:
    edge_exprs = ("component", "a", "b", f"bigint({weight}) AS weight")

    def optimise_in_tasks(edges: DataFrame) -> DataFrame:
        n_blocks = block_count(edges.sparkSession, graph.n_edges, BLOCK_EDGES)
        rng_exprs = (
            f"{initial_random_state_sql(end, seed)} AS lot_{end}" for end in "ab"
        )
        blocked_edges = edges.selectExpr(
            *edge_exprs, *rng_exprs, f"pmod(hash(component), {n_blocks}) AS block"
        )
        schema = "vertex BIGINT, communities ARRAY<BIGINT>"
        return map_blocks(blocked_edges, partial(_levels_in_task, total_degree), schema)

    def optimise_with_joins(edges: DataFrame) -> DataFrame:
        edges = edges.selectExpr(*edge_exprs)
        partition, metrics = stage_with_metrics(
            move_with_joins(edges, total_degree, seed),
            merged="bool_or(vertex != community)",
        )
        if not metrics["merged"]:
            return partition.selectExpr(
                "vertex", "CAST(array() AS ARRAY<BIGINT>) AS communities"
            )
        contracted = graph.with_edges(community_edges(edges, partition, "weight"))
        later_levels = stage(_levels(contracted, "weight", total_degree, seed)).toDF(
            "community", "later"
        )
        return lookup_join(partition, community=later_levels).selectExpr(
            "vertex", "array_prepend(later, community) AS communities"
        )

    return graph.solve(TASK_EDGES, optimise_in_tasks, optimise_with_joins)


def _levels_in_task(total_degree: int, edges: pa.Table) -> list[pa.Table]:
    ids, a, b = number_vertices(edges)
    rng_states = np.empty(len(ids), np.int64)
    rng_states[a], rng_states[b] = edges["lot_a"].to_numpy(), edges["lot_b"].to_numpy()
    weights = edges["weight"].to_numpy()
    levels = [np.arange(len(ids))]
    while True:
        labels = move_in_task(a, b, weights, rng_states, total_degree)
        if (labels == levels[0]).all():
            break
        levels.append(labels[levels[-1]])
        edge_keys, inverse = np.unique(
            labels[a] * len(ids) + labels[b], return_inverse=True
        )
        (a, b), weights = np.divmod(edge_keys, len(ids)), np.bincount(inverse, weights)
    return [
        pa.table(
            {
                "vertex": ids,
                "communities": as_lists(ids[np.column_stack(levels)[:, 1:]]),
            }
        )
    ]
