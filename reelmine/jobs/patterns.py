"""Frequent itemset, association rule and movie similarity jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from reelmine.functions.text import format_itemset
from reelmine.jobs.output import JobOutput
from reelmine.operators.itemsets.analysis import association_rules
from reelmine.operators.itemsets.mining import frequent_itemsets
from reelmine.operators.itemsets.rules import apply_rules
from reelmine.operators.itemsets.support import (
    build_item_table_with_count,
    to_absolute_support,
)
from reelmine.operators.set_table import SetTable
from reelmine.operators.similarity.minhash import similar_sets
from reelmine.operators.similarity.overlap import jaccard_pairs
from reelmine.plans.staging import stage, write_table
from reelmine.sources.readers import read_interactions
from reelmine.sources.writers import (
    write_itemsets,
    write_scored_pairs,
    write_sorted_csv,
)

# (item column, basket column) for each case: 1 mines movie itemsets, 2 mines user itemsets.
CASES = {1: ("movie_id", "user_id"), 2: ("user_id", "movie_id")}


def frequent_sets(
    spark: SparkSession,
    case: int,
    ratings_path: str,
    support: int,
    output: str,
    min_share: float = 0.0,
    method: str = "son",
    max_size: int | None = None,
) -> JobOutput:
    """Mine all frequent itemsets of movies (case 1) or users (case 2).

    An itemset must occur in at least ``support`` baskets and, if ``min_share`` is set, in at least
    that fraction of all baskets.
    """
    if case not in CASES:
        raise ValueError(
            "case must be 1, for sets of movies, or 2, for groups of users"
        )
    ratings = read_interactions(spark, ratings_path, with_rating=False)
    if min_share:
        items, n_baskets = build_item_table_with_count(ratings, *CASES[case])
        support = to_absolute_support(n_baskets, min_share, support)
    else:
        items = SetTable.of(ratings, *CASES[case])
    itemsets = write_table(
        frequent_itemsets(items, support, method, max_size), f"{output}/table"
    )
    write_itemsets(itemsets, f"{output}/text")
    return JobOutput(itemsets)


def rule_recommendations(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    support: int = 20,
    min_share: float = 0.005,
    min_confidence: float = 0.5,
) -> JobOutput:
    """Write association rules to ``rules`` and use them to recommend unrated movies to each user.

    Each recommendation includes the confidence and antecedent of its best matching rule.
    """
    ratings = read_interactions(spark, ratings_path, with_rating=False)
    movies, n_users = build_item_table_with_count(ratings, *CASES[1])
    itemsets = stage(
        frequent_itemsets(movies, to_absolute_support(n_users, min_share, support))
    )
    rules = write_table(
        association_rules(itemsets, n_users, min_confidence), f"{output}/rules"
    )
    recs_df = apply_rules(movies, rules).toDF(
        "user_id", "movie_id", "confidence", "antecedent"
    )
    formatted_df = recs_df.withColumn("antecedent", format_itemset("antecedent"))
    return JobOutput(write_table(formatted_df, f"{output}/table"))


def similar_movies(
    spark: SparkSession,
    ratings_path: str,
    output: str,
    threshold: float = 0.5,
    bands: int = 6,
    rows: int = 2,
) -> JobOutput:
    """Find movies with similar user sets using MinHash LSH and exact Jaccard verification."""
    user_sets = SetTable.of(
        read_interactions(spark, ratings_path, False), "movie_id", "user_id"
    )
    matches = similar_sets(user_sets, threshold, bands, rows).toDF(
        "movie_a", "movie_b", "similarity"
    )
    pairs = write_table(matches, f"{output}/table")
    write_scored_pairs(pairs, f"{output}/text")
    return JobOutput(pairs)


def all_similar_movies(
    spark: SparkSession, ratings_path: str, output: str, threshold: float = 0.5
) -> JobOutput:
    """Find all movie pairs with similar user sets by exact Jaccard, as ground truth for MinHash."""
    user_sets = SetTable.of(
        read_interactions(spark, ratings_path, False), "movie_id", "user_id"
    )
    matches = jaccard_pairs(user_sets, threshold).toDF(
        "movie_a", "movie_b", "n_common", "similarity"
    )
    pairs = write_table(matches, f"{output}/table")
    id_columns = ["movie_a", "movie_b"]
    write_sorted_csv(
        pairs.select(*id_columns), f"{output}/csv", *id_columns, header=False
    )
    return JobOutput(pairs)
