"""Connected components, and a graph representation labelled by component."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.graph.partitions import degrees
from reelmine.plans.blocks import by_block
from reelmine.plans.memory import with_memory_release
from reelmine.plans.skew import lookup_join, parallelism
from reelmine.plans.staging import stage, stage_with_count, stage_with_metrics

# Maximum number of edges that a task processes in memory at a time.
BLOCK_EDGES = 1_000_000


def number_vertices(edges: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vertex ids and both endpoints of each edge as indices into those ids."""
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    ids, indices = np.unique(endpoints, return_inverse=True)
    return ids, indices[: len(edges)], indices[len(edges) :]


def find_component_roots(n_vertices: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest vertex index in each vertex's component, using pointer jumping."""
    root = np.arange(n_vertices)
    while (is_crossing := root[a] != root[b]).any():
        a, b = root[a[is_crossing]], root[b[is_crossing]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root


def _build_local_trees(edges: DataFrame) -> DataFrame:
    """Compute ``layer, vertex, root, degree`` within each block of ``layer, a, b`` rows."""
    block_edges = BLOCK_EDGES

    def build_trees(block: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(block)
        layers = table["layer"].to_numpy()
        for layer in np.unique(layers):
            ids, a, b = number_vertices(table.filter(layers == layer))
            roots = ids[find_component_roots(len(ids), a, b)]
            degree = np.bincount(np.concatenate([a, b]))
            yield pa.record_batch(
                {
                    "layer": np.full(len(ids), layer),
                    "vertex": ids,
                    "root": roots,
                    "degree": degree,
                }
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block, n_edges = [], 0
        for batch in batches:
            block.append(batch)
            n_edges += len(batch)
            if n_edges >= block_edges:
                yield from build_trees(block)
                block, n_edges = [], 0
        if block:
            yield from build_trees(block)

    return edges.mapInArrow(
        with_memory_release(process_partition),
        "layer INT, vertex BIGINT, root BIGINT, degree BIGINT",
    )


def _find_components(edges: DataFrame, depth: int) -> DataFrame:
    """Contract each block of edges into local trees, then find the components of the trees.

    Edges are range-partitioned by their lower endpoint hash, which colocates neighbourhoods while
    still splitting high-degree vertices. Two trees are linked if they share a vertex. The graph of
    trees shrinks geometrically with each pass, regardless of the original graph's diameter.
    """
    min_hash = F.expr(f"least(xxhash64({depth}, a), xxhash64({depth}, b))")
    partitioned = edges.repartitionByRange(
        parallelism(edges.sparkSession), "layer", min_hash, "a", "b"
    )
    vertex_window = "PARTITION BY vertex, layer ORDER BY root"
    full_window = (
        f"{vertex_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    trees, metrics = stage_with_metrics(
        _build_local_trees(partitioned.sortWithinPartitions(min_hash)).selectExpr(
            "layer",
            "vertex",
            "root",
            f"row_number() OVER ({vertex_window}) = 1 AS is_first",
            f"min(root) OVER ({full_window}) AS first_root",
            f"sum(degree) OVER ({full_window}) AS degree",
        ),
        n_links="count_if(root != first_root)",
    )
    links = trees.filter("root != first_root").selectExpr(
        "layer", "first_root AS a", "root AS b"
    )
    members = trees.filter("is_first").selectExpr(
        "vertex", "degree", "struct(layer, first_root AS vertex) AS tree"
    )
    lookup_exprs = ["struct(layer, vertex) AS tree", "root"]
    if metrics["n_links"] <= BLOCK_EDGES:
        tree_roots = _build_local_trees(links.repartition(1)).selectExpr(*lookup_exprs)
        labelled = members.join(F.broadcast(tree_roots), "tree", "left")
    else:
        tree_roots = _find_components(stage(links.distinct()), depth + 1).selectExpr(
            *lookup_exprs
        )
        labelled = lookup_join(members, "left", tree=stage(tree_roots))
    return labelled.selectExpr(
        "tree.layer", "vertex", "coalesce(root, tree.vertex) AS root", "degree"
    )


def _components_and_degrees(edges: DataFrame) -> DataFrame:
    layered = edges.selectExpr("0 AS layer", "bigint(a) AS a", "bigint(b) AS b")
    return _find_components(layered, 0).selectExpr(
        "vertex", "root AS component", "degree"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``vertex, component`` for every endpoint of the ``a, b`` edges.

    The component id is its smallest vertex id. Edges may be duplicated and in either direction.
    Pass an isolated vertex as a self-loop, ``a = b``.
    """
    return _components_and_degrees(edges).drop("degree")


def strong_link_components(links: DataFrame, min_weight: float) -> DataFrame:
    """Run `connected_components` on raw ``a, b, weight`` rows.

    Rows below ``min_weight`` contribute their vertices but no edge.
    """
    is_edge = f"a IS NOT NULL AND b IS NOT NULL AND weight >= {min_weight}D"
    edges = links.selectExpr(
        f"stack(2, a, if({is_edge}, b, a), if({is_edge}, NULL, b), b) AS (a, b)"
    ).filter("a IS NOT NULL")
    return connected_components(edges)


def with_component_sizes(components: DataFrame) -> DataFrame:
    """Add each component's vertex count, returning ``vertex, component, size``."""
    components = stage(components)
    sizes = components.groupBy("component").agg(F.expr("count(*) AS size"))
    return lookup_join(components, component=sizes).select(
        "vertex", "component", "size"
    )


def sweep_thresholds(
    edges: DataFrame, weight: str, thresholds: Sequence[int]
) -> DataFrame:
    """Return ``threshold, n_vertices, n_edges, n_components, largest_component`` per threshold.

    Each threshold keeps the edges whose ``weight`` is at least that value. All thresholds are
    computed together, as layers of one graph.
    """
    layered = edges.selectExpr(
        f"explode(array({', '.join(map(str, thresholds))})) AS layer", "*"
    )
    layered = layered.filter(f"{weight} >= layer").select("layer", "a", "b")
    sizes = (
        _find_components(layered, 0)
        .groupBy("layer", "root")
        .agg(F.expr("count(*) AS size"))
    )
    stats_sql = ", ".join(
        f"""struct({layer} AS threshold,
                   coalesce(sum(size) FILTER (WHERE layer = {layer}), 0) AS n_vertices,
                   count_if(layer = {layer} AND size IS NULL) AS n_edges,
                   count_if(layer = {layer} AND size IS NOT NULL) AS n_components,
                   coalesce(max(size) FILTER (WHERE layer = {layer}), 0) AS largest_component)"""
        for layer in thresholds
    )
    rows = sizes.drop("root").union(layered.selectExpr("layer", "NULL"))
    return rows.selectExpr(f"array({stats_sql}) AS tallies").selectExpr(
        "inline(tallies)"
    )


@dataclass(frozen=True)
class Graph:
    """Staged edges, labelled with their ``component`` and its ``n_vertices`` and ``n_edges``.

    ``vertices`` has ``vertex, component, degree``. ``largest`` is the maximum edge count of any
    component.

    Paths and communities never span components, so operators process each component within a size
    limit in a single task and use distributed joins only for the larger ones.
    """

    edges: DataFrame
    vertices: DataFrame
    n_vertices: int
    n_edges: int
    largest: int

    @classmethod
    def of(cls, edges: DataFrame) -> Graph:
        """Build a graph by staging the edges and finding their components."""
        edges = stage(edges)
        return cls._assemble(edges, _components_and_degrees(edges))

    def with_edges(self, edges: DataFrame) -> Graph:
        """Build a graph from new edges on a subset of the vertices, reusing component labels.

        The new edges must preserve the connectivity of those vertices.
        """
        edges = stage(edges)
        return self._assemble(
            edges, self.vertices.drop("degree").join(degrees(edges), "vertex")
        )

    @classmethod
    def _assemble(cls, edges: DataFrame, vertices: DataFrame) -> Graph:
        vertices, n_vertices = stage_with_count(vertices)
        sizes = vertices.groupBy("component").agg(
            F.expr("count(*) AS n_vertices"), F.expr("sum(degree) DIV 2 AS n_edges")
        )
        labelled = lookup_join(edges, a=vertices.selectExpr("vertex AS a", "component"))
        staged_edges, metrics = stage_with_metrics(
            lookup_join(labelled, component=sizes),
            n_edges="count(*)",
            largest="coalesce(max(n_edges), 0)",
        )
        return cls(staged_edges, vertices, n_vertices, **metrics)

    def solve(
        self,
        max_task_edges: int,
        small_fn: Callable[[DataFrame], DataFrame],
        large_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Apply ``small_fn`` to components within ``max_task_edges``, ``large_fn`` to the rest."""
        result = small_fn(self.edges.filter(f"n_edges <= {max_task_edges}"))
        if self.largest <= max_task_edges:
            return result
        return result.unionByName(
            large_fn(self.edges.filter(f"n_edges > {max_task_edges}"))
        )


def map_components(
    edges: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    shard: str = "0",
) -> DataFrame:
    """Apply ``func`` to the edges of each component, or of each ``shard`` of a component."""
    blocked_edges = edges.selectExpr(
        "*", f"int((hash(component) >> 1) + {shard}) AS block"
    )
    return (
        by_block(blocked_edges).groupBy("block", "component").applyInArrow(func, schema)
    )
