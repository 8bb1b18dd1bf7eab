"""Queries for rating aggregates, baskets and training tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs import averages
from reelmine.operators import ratings, sets
from reelmine.plans.staging import scratch_path, tidy, write_table
from reelmine.queries.common import PAIRS_CTE, RATED_CTE, TRAINING_CTE, movie_sets
from reelmine.sources.readers import read_table, table_path


@tidy
def movie_rating_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per movie, including duplicate rows, and write a sorted CSV."""
    output_path = scratch_path(spark, "movie-averages")
    return averages.movie_averages(
        spark, table_path(data_dir, "ratings"), output_path
    ).rows


MOVIE_RATING_AVERAGES_SQL = """
SELECT movie_id, avg(rating) AS rating_avg FROM ratings WHERE movie_id IS NOT NULL GROUP BY ALL"""


@tidy
def tag_rating_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean movie rating per tag and write a sorted CSV."""
    input_paths = table_path(data_dir, "ratings"), table_path(data_dir, "movie_tags")
    return averages.tag_averages(
        spark, *input_paths, scratch_path(spark, "tag-averages")
    ).rows


TAG_RATING_AVERAGES_SQL = """
SELECT tag, avg(rating) AS rating_avg FROM movie_tags JOIN ratings USING (movie_id)
WHERE tag <> '' GROUP BY ALL"""


@tidy
def tag_rating_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per (movie, tag, rating) in the join underlying the tag averages."""
    return ratings.tag_ratings(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "movie_tags"),
    )


TAG_RATING_PAIRINGS_SQL = """
SELECT movie_id, tag, rating, count(*) AS n FROM movie_tags JOIN ratings USING (movie_id)
WHERE tag <> '' GROUP BY ALL"""


@tidy
def tag_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating distribution per tag in half-star buckets."""
    return ratings.tag_distribution(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "movie_tags"),
    )


TAG_RATING_DISTRIBUTION_SQL = """
SELECT *, n / sum(n) OVER (PARTITION BY tag) AS share FROM (
    SELECT tag, (2 * rating)::INT AS half_stars, count(*) AS n
    FROM movie_tags JOIN ratings USING (movie_id)
    WHERE tag <> '' AND rating IS NOT NULL GROUP BY ALL)"""


@tidy
def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's distinct movie IDs into a sorted array."""
    baskets = sets.collect_sorted_sets(
        read_table(spark, data_dir, "ratings"), "user_id", "movie_id"
    )
    return baskets.toDF("user_id", "n_movies", "movie_ids")


USER_BASKETS_SQL = f"""
WITH {PAIRS_CTE}
SELECT user_id, count(*) AS n_movies, list(movie_id ORDER BY movie_id) AS movie_ids
FROM pairs GROUP BY ALL"""


@tidy
def movie_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each movie to its sorted user IDs, in blocks of 1,000."""
    blocks = sets.ordered_blocks(movie_sets(spark, data_dir))
    return blocks.toDF("movie_id", "block_no", "n_users", "user_ids")


MOVIE_AUDIENCES_SQL = f"""
WITH {PAIRS_CTE}
SELECT movie_id, block_no, n_users, list(user_id ORDER BY user_id) AS user_ids FROM (
    SELECT *, (row_number() OVER (PARTITION BY movie_id ORDER BY user_id) - 1) // 1000 AS block_no,
           count(*) OVER (PARTITION BY movie_id) AS n_users
    FROM pairs)
GROUP BY ALL"""


def _load_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.training_set(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "heldout_pairs"),
    )


@tidy
def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mean rating per (user, movie) pair, excluding held-out pairs."""
    return write_table(
        _load_training_set(spark, data_dir), scratch_path(spark, "training")
    )


TRAINING_SET_SQL = f"WITH {TRAINING_CTE} SELECT * FROM training"


@tidy
def user_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's movie count and mean rating in the training set."""
    return ratings.user_means(_load_training_set(spark, data_dir))


USER_MEAN_RATINGS_SQL = f"""
WITH {TRAINING_CTE}
SELECT user_id, count(*) AS n_movies, avg(rating) AS mean_rating FROM training GROUP BY ALL"""


@tidy
def leave_one_out_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with the user's mean rating over their other movies."""
    deduped_ratings = ratings.average_duplicate_ratings(
        read_table(spark, data_dir, "ratings")
    )
    return ratings.leave_one_out_means(deduped_ratings).drop("n_movies")


LEAVE_ONE_OUT_MEANS_SQL = f"""
WITH {RATED_CTE}
SELECT *, avg(rating) OVER (
    PARTITION BY user_id ORDER BY movie_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS others_mean
FROM rated"""
