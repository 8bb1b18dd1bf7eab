"""Graph jobs: co-rating edge betweenness, community detection, articulation points and bridges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs.output import JobOutput, write_report
from reelmine.operators.graph.betweenness import edge_betweenness
from reelmine.operators.graph.biconnected import BlockCutTree
from reelmine.operators.graph.components import Graph
from reelmine.operators.graph.cuts import best_cut, with_levels
from reelmine.operators.graph.louvain import louvain
from reelmine.operators.graph.partitions import modularity
from reelmine.operators.set_table import SetTable
from reelmine.operators.sets import canonical_pairs
from reelmine.operators.similarity.overlap import MIN_COMMON, cooccurrence_graph
from reelmine.plans.concurrency import run_concurrently
from reelmine.plans.staging import write_table
from reelmine.sources.readers import read_interactions
from reelmine.sources.writers import write_communities, write_scored_pairs


def _build_user_graph(spark: SparkSession, ratings_path: str, min_common: int) -> Graph:
    baskets = SetTable.of(
        read_interactions(spark, ratings_path, False), "user_id", "movie_id"
    )
    return Graph.of(cooccurrence_graph(baskets, min_common).select("a", "b"))


def _write_communities(graph: Graph, assignments: DataFrame, output: str) -> JobOutput:
    result_df = write_table(assignments.toDF("user_id", "community"), f"{output}/table")
    assignments = result_df.toDF("vertex", "community")
    metrics = modularity(graph.edges, assignments).select("n_communities", "modularity")
    report, _ = run_concurrently(
        result_df.sparkSession,
        lambda: write_report(metrics, output),
        lambda: write_communities(assignments, f"{output}/text"),
    )
    return JobOutput(result_df, report)


def betweenness(
    spark: SparkSession, ratings_path: str, output: str, min_common: int = MIN_COMMON
) -> JobOutput:
    """Compute edge betweenness centrality for the user co-rating graph."""
    scores = edge_betweenness(_build_user_graph(spark, ratings_path, min_common))
    result_df = write_table(
        scores.toDF("user_a", "user_b", "betweenness"), f"{output}/table"
    )
    write_scored_pairs(result_df, f"{output}/text", parentheses=True)
    return JobOutput(result_df)


def weak_points(spark: SparkSession, links_path: str, output: str) -> JobOutput:
    """Find the movie graph's articulation points, and write its bridge edges to ``bridges``."""
    graph = Graph.of(
        canonical_pairs(spark.read.parquet(links_path), "movie_a", "movie_b")
    )
    tree = BlockCutTree.of(graph.edges)
    bridges = tree.bridges().withColumnsRenamed({"a": "movie_a", "b": "movie_b"})
    bridges.write.parquet(f"{output}/bridges")
    cut_vertices = tree.cut_vertices().withColumnRenamed("vertex", "movie_id")
    return JobOutput(write_table(cut_vertices, f"{output}/table"))


def cut_communities(
    spark: SparkSession, ratings_path: str, output: str, min_common: int = MIN_COMMON
) -> JobOutput:
    """Detect communities by removing high-betweenness edges and picking the max-modularity cut."""
    graph = _build_user_graph(spark, ratings_path, min_common)
    return _write_communities(
        graph, best_cut(with_levels(graph, edge_betweenness(graph))), output
    )


def louvain_communities(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    min_common: int = MIN_COMMON,
    seed: int = 0,
) -> JobOutput:
    """Detect user communities using Louvain modularity optimisation."""
    graph = _build_user_graph(spark, ratings_path, min_common)
    return _write_communities(graph, louvain(graph, seed=seed), output)
