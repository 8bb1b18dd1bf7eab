"""Vertex degrees, and modularity and contraction of graph partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelmine.plans.ordering import top_per_group
from reelmine.plans.skew import lookup_join
from reelmine.plans.staging import stage


def degrees(edges: DataFrame, weight: str = "1L") -> DataFrame:
    """Return ``vertex, degree``, weighting each edge by the SQL expression ``weight``."""
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS vertex", f"{weight} AS weight"
    )
    return endpoints.groupBy("vertex").agg(F.expr("sum(weight) AS degree"))


def _label_endpoints(edges: DataFrame, labels: DataFrame, weight: str) -> DataFrame:
    """Return ``label_a, label_b, weight`` per edge, given a two-column table of vertex labels."""
    lookups = {end: labels.toDF(end, f"label_{end}") for end in "ab"}
    return lookup_join(
        edges.selectExpr("a", "b", f"{weight} AS weight"), **lookups
    ).drop("a", "b")


def community_edges(
    edges: DataFrame, partition: DataFrame, weight: str = "1L"
) -> DataFrame:
    """Return the community graph as ``a <= b, weight`` rows, with internal edges as self-loops."""
    return (
        _label_endpoints(edges, partition.select("vertex", "community"), weight)
        .groupBy(
            F.expr("least(label_a, label_b) AS a"),
            F.expr("greatest(label_a, label_b) AS b"),
        )
        .agg(F.expr("sum(weight) AS weight"))
    )


def _community_totals(edges: DataFrame, labels: DataFrame, weight: str) -> DataFrame:
    return (
        _label_endpoints(edges, labels, weight)
        .selectExpr(
            "posexplode(arrays_zip(label_a, label_b)) AS (index, ends)", "weight"
        )
        .selectExpr(
            "index",
            "explode(array(ends.label_a, ends.label_b)) AS community",
            "weight",
            "if(ends.label_a = ends.label_b, weight, 0) AS inner_weight",
        )
        .groupBy("index", "community")
        .agg(
            F.expr("sum(weight) AS degree"), F.expr("sum(inner_weight) AS inner_degree")
        )
    )


def _aggregate_modularity(totals: GroupedData) -> DataFrame:
    expected_fraction = "sum(pow(degree, 2)) / pow(sum(degree), 2)"
    return totals.agg(
        F.expr("count(*) AS n_communities"),
        F.expr("coalesce(sum(degree), 0) / 2 AS total_weight"),
        F.expr("coalesce(sum(inner_degree), 0) / 2 AS inner_weight"),
        F.expr(f"sum(inner_degree) / sum(degree) - {expected_fraction} AS modularity"),
    )


def modularity(edges: DataFrame, partition: DataFrame, weight: str = "1L") -> DataFrame:
    """Return a single row of ``n_communities, total_weight, inner_weight, modularity``.

    Modularity (Newman and Girvan, 2004) is the fraction of edge weight inside communities, minus
    the fraction expected by chance given their degrees. It is null for a graph without edges.
    """
    labels = partition.selectExpr("vertex", "array(community)")
    return _aggregate_modularity(_community_totals(edges, labels, weight).groupBy())


def modularities(
    edges: DataFrame, partitions: DataFrame, weight: str = "1L"
) -> DataFrame:
    """Compute the `modularity` of several partitions in one pass over the edges.

    ``partitions`` has ``vertex`` and ``communities``, an array with one entry per partition. The
    result has one row per ``index`` into that array.
    """
    labels = partitions.select("vertex", "communities")
    return _aggregate_modularity(
        _community_totals(edges, labels, weight).groupBy("index")
    )


def partition_by_top_tag(edges: DataFrame, tags: DataFrame) -> DataFrame:
    """Group a graph's users by their most frequent tag; users without tags become singletons."""
    tag_counts = (
        tags.filter("tag != ''").groupBy(F.expr("user_id AS vertex"), "tag").count()
    )
    top_tags = top_per_group(tag_counts, "vertex", "count DESC, tag", 1)
    return stage(
        degrees(edges)
        .join(top_tags, "vertex", "left")
        .selectExpr(
            "vertex", "struct(tag, if(tag IS NULL, vertex, NULL) AS loner) AS community"
        )
    )


def most_rated_movies(
    partition: DataFrame, ratings: DataFrame, k: int = 5
) -> DataFrame:
    """Return the ``k`` most-rated movies in each community of users.

    The columns are ``community, rank, movie_id, n_members, rating_avg``.
    """
    movie_stats = (
        lookup_join(
            ratings, user_id=partition.selectExpr("vertex AS user_id", "community")
        )
        .groupBy("community", "movie_id")
        .agg(F.expr("count(*) AS n_members"), F.expr("avg(rating) AS rating_avg"))
    )
    top_movies = top_per_group(movie_stats, "community", "n_members DESC, movie_id", k)
    return top_movies.select("community", "rank", "movie_id", "n_members", "rating_avg")
