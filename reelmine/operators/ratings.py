"""Rating aggregates by movie, tag and user, and training tables for recommenders.

``ratings`` has ``user_id, movie_id, rating`` and ``tags`` has ``movie_id, tag``. Both may contain
nulls and duplicates. ``deduped_ratings`` is the output of `average_duplicate_ratings`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.plans.skew import lookup_join
from reelmine.plans.staging import stage

PAIR_KEYS = ["user_id", "movie_id"]


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Aggregate all rows to ``movie_id, n_ratings, rating_sum, rating_avg``. Supports streaming."""
    return (
        ratings.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(
            F.expr("count(rating) AS n_ratings"),
            F.expr("sum(rating) AS rating_sum"),
            F.expr("try_divide(sum(rating), count(rating)) AS rating_avg"),
        )
    )


def movie_averages(ratings: DataFrame) -> DataFrame:
    """Return ``movie_id, rating_avg``. The mean is null if all of a movie's ratings are null."""
    return movie_totals(ratings).select("movie_id", "rating_avg")


def _tag_counts(tags: DataFrame) -> DataFrame:
    return (
        tags.filter("movie_id IS NOT NULL AND tag != ''")
        .groupBy("movie_id", "tag")
        .agg(F.expr("count(*) AS n_tagged"))
    )


def tag_ratings(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Join tags to ratings by movie, returning ``movie_id, tag, rating, n``.

    Identical pairs are counted in ``n`` rather than materialised, because for a popular movie
    their number is the product of two large counts.
    """
    rating_counts = ratings.groupBy("movie_id", "rating").agg(
        F.expr("count(*) AS n_rated")
    )
    joined = lookup_join(_tag_counts(tags), movie_id=rating_counts)
    return joined.selectExpr("movie_id", "tag", "rating", "n_tagged * n_rated AS n")


def tag_averages(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return ``tag, n_ratings, rating_avg`` over the tag-rating pairs of `tag_ratings`.

    A tag applied twice to a movie counts that movie's ratings twice. Tags are not normalised.
    """
    joined = lookup_join(
        _tag_counts(tags), movie_id=movie_totals(ratings).drop("rating_avg")
    )
    total_weight = "sum(double(n_tagged) * n_ratings)"
    return joined.groupBy("tag").agg(
        F.expr("sum(n_tagged * n_ratings) AS n_ratings"),
        F.expr(f"try_divide(sum(n_tagged * rating_sum), {total_weight}) AS rating_avg"),
    )


def tag_distribution(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return each tag's rating histogram as ``tag, half_stars, n, share``."""
    return (
        tag_ratings(ratings.filter("rating IS NOT NULL"), tags)
        .groupBy("tag", F.expr("int(2 * rating) AS half_stars"))
        .agg(F.expr("sum(n) AS n"))
        .selectExpr("*", "n / sum(n) OVER (PARTITION BY tag) AS share")
    )


def average_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Return the mean ``rating`` per user and movie, ignoring rows with a null key or rating."""
    non_null = ratings.filter(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
    )
    return non_null.groupBy(*PAIR_KEYS).agg(F.expr("avg(rating) AS rating"))


def _mark_heldout(ratings: DataFrame, heldout: DataFrame) -> DataFrame:
    """Compute ``rating`` and ``is_heldout`` for every pair in either table, in a single shuffle."""
    return (
        ratings.selectExpr(*PAIR_KEYS, "rating", "false AS is_heldout")
        .union(heldout.selectExpr(*PAIR_KEYS, "NULL", "true"))
        .filter(
            "user_id IS NOT NULL AND movie_id IS NOT NULL AND (rating IS NOT NULL OR is_heldout)"
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.expr("avg(rating) AS rating"), F.expr("bool_or(is_heldout) AS is_heldout")
        )
    )


def training_set(ratings: DataFrame, heldout: DataFrame) -> DataFrame:
    """Deduplicate ratings as in `average_duplicate_ratings`, excluding held-out pairs."""
    return _mark_heldout(ratings, heldout).filter("NOT is_heldout").drop("is_heldout")


@dataclass(frozen=True)
class HoldoutSplit:
    """Train/test split of the ratings, exposed as views of one staged table.

    ``training`` is the `training_set`, ``requested`` has the distinct held-out pairs, and
    ``actual`` has the mean rating of each held-out pair that was rated.
    """

    training: DataFrame
    requested: DataFrame
    actual: DataFrame

    @classmethod
    def of(cls, ratings: DataFrame, heldout: DataFrame) -> HoldoutSplit:
        flagged = stage(_mark_heldout(ratings, heldout))
        heldout_ratings = flagged.filter("is_heldout").drop("is_heldout")
        return cls(
            training=flagged.filter("NOT is_heldout").drop("is_heldout"),
            requested=heldout_ratings.drop("rating"),
            actual=heldout_ratings.filter("rating IS NOT NULL"),
        )


def user_means(deduped_ratings: DataFrame) -> DataFrame:
    """Return ``user_id, n_movies, mean_rating`` for each user."""
    return deduped_ratings.groupBy("user_id").agg(
        F.expr("count(*) AS n_movies"), F.expr("avg(rating) AS mean_rating")
    )


def leave_one_out_means(deduped_ratings: DataFrame) -> DataFrame:
    """Add the user's ``n_movies`` and ``others_mean``, their mean rating over all other movies."""
    user_totals = deduped_ratings.groupBy("user_id").agg(
        F.expr("count(*) AS n_movies"), F.expr("sum(rating) AS rating_sum")
    )
    return lookup_join(deduped_ratings, user_id=user_totals).selectExpr(
        *deduped_ratings.columns,
        "n_movies",
        "try_divide(rating_sum - rating, n_movies - 1) AS others_mean",
    )
