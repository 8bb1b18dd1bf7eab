"""Edge betweenness by Brandes' algorithm (2001): BFS from each root, then backpropagate credit.

Each parent of a vertex receives ``(weight + credit from children) * paths(parent) /
paths(vertex)``. Roots are independent, so the work is partitioned by root.

An expensive component is first decomposed into blocks, its biconnected components (Puzis et al.,
2012). A path between two vertices enters and exits a block at the members that connect them to it.
Each block is therefore searched independently, with each member weighted by the number of targets
and roots that reach the block through it, and bridges need no search. The decomposition costs more
than one shallow BFS, however, so with few roots the whole component is tried first.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.functions.hashing import sampling_priority
from reelmine.functions.ratings import dot_product
from reelmine.operators.graph import paths
from reelmine.operators.graph.biconnected import BlockCutTree
from reelmine.operators.graph.components import Graph, map_components
from reelmine.operators.graph.paths import BreadthFirstSearch
from reelmine.operators.sets import symmetrise_pairs
from reelmine.plans.ordering import running_totals, top_per_group
from reelmine.plans.skew import (
    find_hot_keys,
    lookup_join,
    parallelism,
    repeated_joins,
    salted_join,
)
from reelmine.plans.staging import (
    IterationCheckpoints,
    scratch_scope,
    stage,
    stage_with_count,
    stage_with_metrics,
)

# Components above this cost (roots * edges), or too large for a task, are decomposed into blocks.
UNDIVIDED_WORK = 1_000_000_000
# Target cost (roots * edges) per task. A component above it, or larger than one core's share of the
# graph, is replicated to several tasks, each of which processes a shard of its roots.
TASK_WORK = 1_000_000
# Beyond this many replicas, replicating a component costs more than the search time it saves.
MAX_COPIES = 128
# Cost (roots * edges) per vectorised batch within a task; small enough to fit in the CPU caches.
BATCH_WORK = 250_000
# For the join-based BFS: the number of roots packed into a row (at most 64), and the batch size per
# shuffle partition (root groups * edges).
ROW_ROOTS = 32
JOIN_BATCH_WORK = 2_000_000
# Each BFS level takes several Spark jobs, so deeper whole-component searches fall back to blocks.
UNDIVIDED_DEPTH = 24

_EDGE = ["a", "b", "n_vertices"]
_SQUAD = "struct(component, state.team AS team) AS squad"
_Join = Callable[[DataFrame], DataFrame]


def edge_betweenness(graph: Graph) -> DataFrame:
    """Return ``a, b, betweenness``: each edge's share of shortest paths, summed over all pairs."""
    return _compute_edge_credits(graph, None, "n_vertices").selectExpr(
        "a", "b", "credit / 2 AS betweenness"
    )


def rooted_betweenness(graph: Graph, n_roots: int, seed: int = 0) -> DataFrame:
    """Estimate `edge_betweenness` from one uniform sample of roots across the whole graph."""
    sampled = graph.vertices.orderBy(sampling_priority("vertex", seed)).limit(n_roots)
    roots, n_sampled = stage_with_count(sampled.selectExpr("vertex AS root"))
    scale = graph.n_vertices / max(n_sampled, 1)
    credits = _compute_edge_credits(
        graph, roots, f"least(n_vertices, {n_roots})", are_few=n_sampled <= ROW_ROOTS
    )
    return credits.selectExpr("a", "b", f"credit / 2 * {scale}D AS betweenness")


def sampled_betweenness(
    graph: Graph, roots_per_component: int = 100, seed: int = 0
) -> DataFrame:
    """Estimate `edge_betweenness` from a uniform sample of roots in each component.

    The result is exact for components with at most ``roots_per_component`` vertices.
    """
    prioritised = graph.vertices.withColumn(
        "priority", sampling_priority("vertex", seed)
    )
    sampled = top_per_group(prioritised, "component", "priority", roots_per_component)
    n_roots_sql = f"least(n_vertices, {roots_per_component})"
    credits = _compute_edge_credits(
        graph, stage(sampled.selectExpr("vertex AS root")), n_roots_sql
    )
    return credits.selectExpr(
        "a", "b", f"credit / 2 * (n_vertices / {n_roots_sql}) AS betweenness"
    )


def _compute_edge_credits(
    graph: Graph, roots: DataFrame | None, max_roots_sql: str, are_few: bool = False
) -> DataFrame:
    """Return ``a, b, n_vertices, credit`` for every edge.

    ``max_roots_sql`` is an upper bound on the number of roots in a component.
    """
    is_expensive = f"n_edges > least({paths.TASK_EDGES}, {UNDIVIDED_WORK} / greatest({max_roots_sql}, 1))"

    def with_unit_weights(edges: DataFrame) -> DataFrame:
        return paths.mark_roots(edges, roots).selectExpr(
            *(
                "component",
                "a",
                "b",
                "n_vertices",
                "n_edges",
                f"{max_roots_sql} AS n_roots",
            ),
            *(f"1D AS weight_{end}" for end in "ab"),
            *(f"double({end}_is_root) AS roots_{end}" for end in "ab"),
        )

    cheap_edges = graph.edges.filter(f"NOT {is_expensive}")
    expensive_edges = graph.edges.filter(is_expensive)
    credits = _compute_credits_in_tasks(with_unit_weights(cheap_edges), graph.n_edges)
    expensive_credits = None
    guaranteed_cheap = graph.largest <= min(
        paths.TASK_EDGES, UNDIVIDED_WORK / (graph.largest + 1)
    )
    if not (guaranteed_cheap or expensive_edges.isEmpty()):
        if are_few:
            component_edges = stage(
                with_unit_weights(expensive_edges).selectExpr(
                    "*", "a AS member_a", "b AS member_b"
                )
            )
            expensive_credits = _credit_with_joins(
                component_edges, graph.n_edges, UNDIVIDED_DEPTH
            )
        if expensive_credits is None:
            expensive_credits = _credit_by_blocks(
                BlockCutTree.of(expensive_edges, roots), graph.n_edges
            )
        credits = credits.union(expensive_credits)
    return credits.groupBy(*_EDGE).agg(F.expr("sum(credit) AS credit"))


def _credit_by_blocks(tree: BlockCutTree, n_edges: int) -> DataFrame:
    is_large = f"n_edges > {paths.TASK_EDGES}"
    edges, metrics = stage_with_metrics(
        tree.weighted_edges().selectExpr(
            *(
                "block AS component",
                "a",
                "b",
                "n_vertices",
                "n_edges",
                "n_marked AS n_roots",
            ),
            *(f"double(end_{end}.n_behind) AS weight_{end}" for end in "ab"),
            *(f"double(end_{end}.marked_behind) AS roots_{end}" for end in "ab"),
            *(f"end_{end}.member AS member_{end}" for end in "ab"),
        ),
        n_large=f"count_if({is_large})",
    )
    bridges = edges.filter("n_edges = 1")
    credits = bridges.selectExpr(
        *_EDGE, "roots_a * weight_b + roots_b * weight_a AS credit"
    ).union(
        _compute_credits_in_tasks(
            edges.filter(f"n_edges > 1 AND NOT {is_large}"), n_edges
        )
    )
    if not metrics["n_large"]:
        return credits
    return credits.union(_credit_with_joins(edges.filter(is_large), metrics["n_large"]))


def _compute_credits_in_tasks(edges: DataFrame, total_edges: int) -> DataFrame:
    n_cores = edges.sparkSession.sparkContext.defaultParallelism
    target_shards_sql = (
        f"n_edges * greatest(n_roots / {TASK_WORK}, {n_cores / max(total_edges, 1)}D)"
    )
    n_shards_sql = f"least(ceil({target_shards_sql}), greatest(n_roots, 1), {n_cores}, {MAX_COPIES})"
    replicated = edges.selectExpr(
        "*",
        f"{n_shards_sql} AS n_shards",
        *(f"roots_{end} > 0 AS {end}_is_root" for end in "ab"),
    ).selectExpr("*", "explode(sequence(0L, n_shards - 1)) AS shard")
    schema = "a BIGINT, b BIGINT, n_vertices BIGINT, credit DOUBLE"
    return map_components(replicated, _compute_shard_credits, schema, shard="shard")


def _compute_shard_credits(edges: pa.Table) -> pa.Table:
    edges = edges.sort_by([("a", "ascending"), ("b", "ascending")])
    bfs = BreadthFirstSearch(edges)
    target_weights, root_weights = np.empty((2, len(bfs.ids)))
    for end in "ab":
        indices = np.searchsorted(bfs.ids, edges[end].to_numpy())
        target_weights[indices], root_weights[indices] = (
            edges[f"weight_{end}"],
            edges[f"roots_{end}"],
        )
    roots = bfs.roots[edges["shard"][0].as_py() :: edges["n_shards"][0].as_py()]
    batch_size = max(1, BATCH_WORK // len(edges))
    edge_credits = np.zeros(len(edges))
    for start in range(0, len(roots), batch_size):
        batch = roots[start : start + batch_size]
        vertex_credits = np.outer(root_weights[batch], target_weights).ravel()
        n_paths = np.zeros(len(vertex_credits))
        for parents, children, edge_indices in reversed(
            list(bfs.levels(batch, n_paths))
        ):
            contributions = vertex_credits[children] * (
                n_paths[parents] / n_paths[children]
            )
            np.add.at(vertex_credits, parents, contributions)
            np.add.at(edge_credits, edge_indices, contributions)
    return edges.select(_EDGE).append_column("credit", pa.array(edge_credits))


def _credit_with_joins(
    edges: DataFrame, n_edges: int, max_depth: float = math.inf
) -> DataFrame | None:
    """Compute edge credits for blocks of any size with a join-based BFS over their member IDs.

    Returns None if the search exceeds ``max_depth``.

    A block's roots are split into groups (``team``). A ``state`` pairs a vertex with a root group,
    and has one ``values`` element and one ``mask`` bit per root in the group. Only masks propagate
    along all arcs; values propagate only along shortest paths. Root groups are processed in
    batches, and only the latest totals are retained between batches.
    """
    spark = edges.sparkSession
    arcs = edges.selectExpr(
        "component",
        """stack(2, member_a, member_b, weight_b, roots_b, member_b, member_a, weight_a, roots_a)
           AS (vertex, neighbour, weight, roots)""",
    )
    roots = stage(arcs.filter("roots > 0").drop("vertex").distinct())
    slot_sql = f"int((n - 1) % {ROW_ROOTS})"
    initial_states, metrics = stage_with_metrics(
        running_totals(roots, "component", "neighbour", n="1").selectExpr(
            f"struct(neighbour AS vertex, (n - 1) DIV {ROW_ROOTS} AS team) AS state",
            *("component", "weight", "roots", f"shiftleft(1L, {slot_sql}) AS mask"),
            f"transform(sequence(0, {ROW_ROOTS - 1}), slot -> double(slot = {slot_sql})) AS values",
        ),
        n_teams="coalesce(max(state.team) + 1, 0)",
    )
    root_groups = stage(
        initial_states.groupBy(F.expr(_SQUAD)).agg(
            _slot_sums("roots * ").alias("n_roots")
        )
    )
    groups_per_batch = max(1, JOIN_BATCH_WORK * parallelism(spark) // n_edges)
    keyed_edges = edges.selectExpr(
        *_EDGE,
        "least(member_a, member_b) AS low",
        "greatest(member_a, member_b) AS high",
    )
    totals = keyed_edges.selectExpr("low", "high", "0D AS credit")
    checkpoints = IterationCheckpoints(spark)
    with repeated_joins(arcs.drop("roots"), "vertex") as join_arcs:
        for start in range(0, metrics["n_teams"], groups_per_batch):
            with scratch_scope(spark):
                batch = initial_states.filter(
                    f"state.team BETWEEN {start} AND {start + groups_per_batch - 1}"
                )
                levels, steps = _bfs_levels(join_arcs, batch, max_depth + 1)
                if len(steps) > max_depth:
                    return None
                credits_by_edge = totals.union(
                    _backpropagate_credits(levels, steps, root_groups)
                ).groupBy("low", "high")
                with checkpoints.next():
                    totals = stage(credits_by_edge.agg(F.expr("sum(credit) AS credit")))
    return keyed_edges.join(totals, ["low", "high"]).select(*_EDGE, "credit")


def _slot_sums(factor: str = "") -> Column:
    sums_sql = ", ".join(f"sum({factor}values[{slot}])" for slot in range(ROW_ROOTS))
    return F.expr(f"array({sums_sql})")


def _slot_array_sql(template: str) -> str:
    return (
        f"array({', '.join(template.format(slot=slot) for slot in range(ROW_ROOTS))})"
    )


def _with_values(steps: DataFrame, states: DataFrame, end: str) -> DataFrame:
    """Join ``states`` to ``steps`` on ``end`` with a salted sort-merge join.

    Broadcasting is unsafe: the values compress so well that stored size understates memory use.
    """
    hot_keys = find_hot_keys(steps.groupBy(end).agg(F.expr("count(*) AS _load")), end)
    return salted_join(steps, states, end, hot_keys, strategy="merge")


def _expand_frontier(join_arcs: _Join, levels: list[DataFrame]) -> DataFrame:
    """Return the arcs from the frontier to vertices not yet visited from the roots in ``mask``.

    In an undirected graph, any visited neighbour is in one of the last two levels.
    """
    visited = reduce(
        DataFrame.union, (level.select("state", "mask") for level in levels[-2:])
    )
    visited = visited.groupBy(F.expr("state AS child")).agg(
        F.expr("bit_or(mask) AS visited")
    )
    arcs = join_arcs(levels[-1].select("state.*", "mask")).selectExpr(
        "vertex",
        "component",
        "weight",
        "mask",
        "struct(neighbour AS vertex, team) AS child",
    )
    return (
        lookup_join(arcs, "left", child=visited)
        .withColumn("mask", F.expr("mask & ~coalesce(visited, 0)"))
        .filter("mask != 0")
        .selectExpr(
            "struct(vertex, child.team AS team) AS parent", "* EXCEPT (vertex, visited)"
        )
    )


def _bfs_levels(
    join_arcs: _Join, initial_states: DataFrame, max_depth: float
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Run a BFS and return the states at each level and the arcs between consecutive levels.

    ``values`` holds the shortest-path count from each root at that distance, or 0 for other roots.
    """
    levels, steps = [initial_states], []
    while len(steps) < max_depth:
        arcs, n_arcs = stage_with_count(_expand_frontier(join_arcs, levels))
        if not n_arcs:
            break
        parents = levels[-1].selectExpr("state AS parent", "values")
        frontier = (
            _with_values(arcs, parents, "parent")
            .groupBy(F.expr("child AS state"), "component", "weight")
            .agg(F.expr("bit_or(mask) AS mask"), _slot_sums().alias("sums"))
        )
        values_sql = _slot_array_sql("if(bit_get(mask, {slot}) = 1, sums[{slot}], 0)")
        levels.append(
            stage(frontier.selectExpr("* EXCEPT (sums)", f"{values_sql} AS values"))
        )
        steps.append(arcs)
    return levels, steps


def _backpropagate_credits(
    levels: list[DataFrame], steps: list[DataFrame], root_groups: DataFrame
) -> DataFrame:
    """Propagate per-path credit up from the deepest level and return ``low, high, credit`` rows."""
    per_path_sql = _slot_array_sql(
        "if(values[{slot}] > 0, weight / values[{slot}] + coalesce(below[{slot}], 0), 0)"
    )
    children = levels[-1].selectExpr("*", "CAST(NULL AS ARRAY<DOUBLE>) AS below")
    credits = []
    for level, arcs in reversed(list(zip(levels, steps))):
        child_credits = children.selectExpr(
            "state AS child", f"{per_path_sql} AS values"
        )
        arc_credits = stage(
            _with_values(arcs.select("parent", "child"), child_credits, "child")
        )
        weighted_paths = lookup_join(
            level.selectExpr("*", _SQUAD), squad=root_groups
        ).selectExpr(
            "state AS parent",
            _slot_array_sql("values[{slot}] * n_roots[{slot}]") + " AS flows",
        )
        credits.append(
            _with_values(arc_credits, weighted_paths, "parent").select(
                F.least("parent.vertex", "child.vertex"),
                F.greatest("parent.vertex", "child.vertex"),
                dot_product("values", "flows", ROW_ROOTS),
            )
        )
        child_totals = arc_credits.groupBy(F.expr("parent AS state")).agg(
            _slot_sums().alias("below")
        )
        children = level.join(child_totals.hint("merge"), "state", "left")
    return reduce(DataFrame.union, credits)
