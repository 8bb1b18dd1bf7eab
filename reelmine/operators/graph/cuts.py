"""Community detection by removing the highest-betweenness edges (one-pass Girvan-Newman).

Betweenness is computed once. Removing edges in descending level order is the reverse of adding
them in ascending order, so every cut can be derived from a single merge log. Running totals over
that log give the modularity of each cut without computing its community labels.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.graph.components import (
    Graph,
    connected_components,
    number_vertices,
    map_components,
    find_component_roots,
)
from reelmine.operators.graph.partitions import degrees
from reelmine.plans.ordering import running_totals
from reelmine.plans.skew import lookup_join
from reelmine.plans.staging import stage

# Components with up to this many edges are merged in a single task; larger ones are split first.
TASK_EDGES = 250_000

_EXACT_DECIMAL_TYPE = "DECIMAL(38, 0)"
_MERGE_SCHEMA = "level BIGINT, n_inner BIGINT, degree_a BIGINT, degree_b BIGINT"


def with_levels(graph: Graph, betweenness: DataFrame) -> Graph:
    """Add a ``level`` column to the edges: betweenness multiplied by 1000 and floored.

    The score is first rounded to six decimals, so that equal scores get equal levels regardless
    of floating-point summation order.
    """
    levels = betweenness.selectExpr(
        "a", "b", "bigint(floor(CAST(betweenness AS DECIMAL(30, 6)) * 1000)) AS level"
    )
    return replace(graph, edges=stage(graph.edges.join(levels, ["a", "b"])))


def cut_profile(graph: Graph) -> DataFrame:
    """Return ``step, level, n_communities, modularity`` for each cut that splits the graph.

    A cut removes every edge at or above its level. The uncut graph is included as step 0, with a
    null level.
    """
    return _cuts(graph).selectExpr(
        "step",
        "level",
        "n_communities",
        f"round(double(score) / {4 * graph.n_edges**2}D, 12) AS modularity",
    )


def best_cut(graph: Graph) -> DataFrame:
    """Return the partition of the highest-modularity cut, preferring the finer cut on a tie."""
    best = _cuts(graph).orderBy(F.desc("score"), F.desc("step")).first()
    if best is None or best.level is None:
        return graph.vertices.selectExpr("vertex", "component AS community")
    cut_level = best.level

    def split_in_task(edges: pa.Table) -> pa.Table:
        ids, a, b = number_vertices(edges)
        below_cut = edges["level"].to_numpy() < cut_level
        return pa.table(
            {
                "vertex": ids,
                "community": ids[
                    find_component_roots(len(ids), a[below_cut], b[below_cut])
                ],
            }
        )

    def split_with_joins(edges: DataFrame) -> DataFrame:
        remaining_edges = edges.filter(f"level < {cut_level}").select("a", "b")
        self_loops = degrees(edges).selectExpr("vertex AS a", "vertex AS b")
        return connected_components(remaining_edges.union(self_loops)).toDF(
            "vertex", "community"
        )

    return graph.solve(
        TASK_EDGES,
        lambda edges: map_components(
            edges, split_in_task, "vertex BIGINT, community BIGINT"
        ),
        split_with_joins,
    )


def _cuts(graph: Graph) -> DataFrame:
    """Return the `cut_profile` rows with an exact ``score``: modularity times ``4 m ** 2``."""
    clusters = graph.vertices.select("vertex", "degree")
    min_long, max_long = -(2**63), 2**63 - 1
    # Two sentinel levels bound the log: the first adds each vertex as a singleton community, and
    # the cut at the last removes no edges.
    sentinels = clusters.selectExpr(
        f"""stack(2, {min_long}L, 1L, -{_square_sql("degree")}, {max_long}L, 0L, CAST(0 AS {_EXACT_DECIMAL_TYPE}))
            AS (level, added, gain)"""
    )
    levels = (
        _build_merge_log(graph, clusters, graph.n_edges)
        .union(sentinels)
        .groupBy("level")
        .agg(F.expr("sum(added) AS added"), F.expr("sum(gain) AS gain"))
    )
    totals = running_totals(
        levels, None, "level", place="1", communities="added", score="gain"
    )
    return totals.filter("place > 1").selectExpr(
        "place_total - place AS step",
        f"nullif(level, {max_long}L) AS level",
        "communities - added AS n_communities",
        "score - gain AS score",
    )


def _square_sql(expr: str) -> str:
    return f"CAST({expr} AS {_EXACT_DECIMAL_TYPE}) * {expr}"


def _build_merge_log(graph: Graph, clusters: DataFrame, m: int) -> DataFrame:
    """Return ``level, added, gain``: the changes in community count and score caused by merges.

    The vertices of ``graph`` are clusters of the original graph, which has ``m`` edges.
    ``clusters`` holds each cluster's total ``degree`` in the original graph.
    """

    def merge_in_tasks(edges: DataFrame) -> DataFrame:
        lookups = {end: clusters.toDF(end, f"degree_{end}") for end in "ab"}
        return map_components(
            lookup_join(edges, **lookups), _merge_component, _MERGE_SCHEMA
        ).selectExpr(
            "level",
            "-1L AS added",
            f"{4 * m}BD * n_inner - 2 * CAST(degree_a AS {_EXACT_DECIMAL_TYPE}) * degree_b AS gain",
        )

    return graph.solve(
        TASK_EDGES,
        merge_in_tasks,
        lambda edges: _merge_by_median_split(edges, clusters, m),
    )


def _merge_component(edges: pa.Table) -> pa.Table:
    """Run Kruskal's algorithm, recording the edge count between the two clusters of each merge."""
    edges = edges.sort_by("level")
    a, b, levels = (edges[name].to_pylist() for name in ("a", "b", "level"))
    degree = dict(
        zip(a + b, edges["degree_a"].to_pylist() + edges["degree_b"].to_pylist())
    )
    adjacency = {vertex: Counter() for vertex in degree}
    for x, y in zip(a, b):
        adjacency[x][y] += 1
        adjacency[y][x] += 1
    parent = {vertex: vertex for vertex in degree}

    def find(vertex: int) -> int:
        while parent[vertex] != vertex:
            parent[vertex] = vertex = parent[parent[vertex]]
        return vertex

    merges = []
    for x, y, level in zip(map(find, a), map(find, b), levels):
        if x == y:
            continue
        if len(adjacency[x]) < len(adjacency[y]):
            x, y = y, x
        merges.append((level, adjacency[x].pop(y), degree[x], degree[y]))
        for neighbour, count in adjacency.pop(y).items():
            if neighbour != x:
                adjacency[x][neighbour] += count
                adjacency[neighbour][x] += adjacency[neighbour].pop(y)
        parent[y] = x
        degree[x] += degree[y]
    return pa.table(
        list(map(list, zip(*merges))), ["level", "n_inner", "degree_a", "degree_b"]
    )


def _merge_by_median_split(edges: DataFrame, clusters: DataFrame, m: int) -> DataFrame:
    """Build the merge log of components too large for a task by splitting at the median level.

    The edges up to that level form connected groups. This gives two smaller subproblems: merges
    within each group, and merges between groups, each contracted to a single vertex.
    """
    edges = edges.select("a", "b", "level")
    min_level, median_level, max_level = edges.selectExpr(
        "min(level)", "approx_percentile(level, 0.5)", "max(level)"
    ).first()
    pivot = max(min_level, min(median_level, max_level - 1))
    self_loops = degrees(edges).selectExpr("vertex AS a", "vertex AS b")
    groups = stage(
        connected_components(
            edges.filter(f"level <= {pivot}").drop("level").union(self_loops)
        )
    )
    merged = stage(
        groups.join(clusters, "vertex")
        .groupBy("component")
        .agg(
            F.expr("sum(degree) AS degree"),
            F.expr("1 - count(*) AS added"),
            F.expr(
                f"sum({_square_sql('degree')}) - {_square_sql('sum(degree)')} AS gain"
            ),
        )
    )
    if min_level == max_level:
        return merged.selectExpr(f"{min_level}L AS level", "added", "gain").union(
            edges.selectExpr("level", "0L", f"{4 * m}BD")
        )

    labelled = lookup_join(
        edges, **{end: groups.toDF(end, f"group_{end}") for end in "ab"}
    )
    # Endpoints in the same group are already merged by the pivot level, so capping the edge's
    # level does not change any merge.
    intra_edges = labelled.filter("group_a = group_b").selectExpr(
        "a", "b", f"least(level, {pivot}) AS level"
    )
    inter_edges = labelled.filter("group_a != group_b").selectExpr(
        "group_a AS a", "group_b AS b", "level"
    )
    return stage(
        _build_merge_log(Graph.of(intra_edges), clusters, m).union(
            _build_merge_log(
                Graph.of(inter_edges),
                merged.selectExpr("component AS vertex", "degree"),
                m,
            )
        )
    )
