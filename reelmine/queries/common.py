"""Inputs shared by multiple queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.operators.set_table import SetTable
from reelmine.operators.sets import canonical_pairs, max_weight_links
from reelmine.sources.readers import read_table

# Common table expressions: the distinct pairs, their mean ratings, and the held-out split.
PAIRS_CTE = """pairs AS (
    SELECT DISTINCT user_id, movie_id FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL)"""
RATED_CTE = """rated AS (
    SELECT user_id, movie_id, avg(rating) AS rating FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY ALL)"""
TRAINING_CTE = f"""{RATED_CTE},
requested AS (
    SELECT DISTINCT user_id, movie_id FROM heldout_pairs
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL),
training AS (SELECT * FROM rated ANTI JOIN requested USING (user_id, movie_id))"""


def user_sets(spark: SparkSession, data_dir: str) -> SetTable:
    """Return the set of movies rated by each user."""
    return SetTable.of(read_table(spark, data_dir, "ratings"), "user_id", "movie_id")


def movie_sets(spark: SparkSession, data_dir: str) -> SetTable:
    """Return the set of users who rated each movie."""
    return SetTable.of(read_table(spark, data_dir, "ratings"), "movie_id", "user_id")


def linked_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``a < b`` movie pairs linked by editors, regardless of weight."""
    return canonical_pairs(
        read_table(spark, data_dir, "movie_links"), "movie_a", "movie_b"
    )


def link_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``a < b, weight`` with the maximum editor-assigned weight for each movie pair."""
    return max_weight_links(
        read_table(spark, data_dir, "movie_links"), "movie_a", "movie_b"
    )


def rename_pair_columns(pairs: DataFrame, prefix: str) -> DataFrame:
    """Add a prefix to columns ``a, b``, for example ``movie_a, movie_b``."""
    return pairs.withColumnsRenamed({"a": f"{prefix}_a", "b": f"{prefix}_b"})
