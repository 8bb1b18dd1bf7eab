"""Popularity-based top-k recommendations and ranking metrics on held-out movies."""

from __future__ import annotations

import math
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.ratings import PAIR_KEYS, HoldoutSplit
from reelmine.operators.recommend.item_based import AudienceModel
from reelmine.plans.concurrency import run_concurrently
from reelmine.plans.ordering import running_totals, top_rows
from reelmine.plans.skew import lookup_join
from reelmine.plans.staging import stage, stage_with_count, stage_with_metrics

# Number of top-ranked movies tracked in each user's bitmask, one bit per movie.
HEAD_PLACES = 64


def recommend_popular(ratings: DataFrame, users: DataFrame, k: int = 10) -> DataFrame:
    """Return ``user_id, rank, movie_id`` for the most-rated movies each given user has not rated.

    Only users with ratings are included. The top `HEAD_PLACES` movies are enough for nearly all
    of them, so only the remaining users' ratings are joined to the full ranking and sorted.
    """
    sort_key = F.expr("struct(-count(*), movie_id) AS standing")
    popularity = stage(ratings.groupBy("movie_id").agg(sort_key))
    top_movies = stage(
        top_rows(popularity, ["standing"], HEAD_PLACES, "place").drop("standing")
    )
    seen_masks = (
        ratings.select(*PAIR_KEYS)
        .join(F.broadcast(top_movies), "movie_id", "left")
        .groupBy("user_id")
        .agg(F.expr("bit_or(coalesce(shiftleft(1L, place - 1), 0)) AS seen"))
    )
    needs_fallback = f"bit_count(seen) > {HEAD_PLACES - k}"
    seen_masks, metrics = stage_with_metrics(
        seen_masks.join(users, "user_id", "left_semi"),
        n_deeper=f"count_if({needs_fallback})",
    )
    unseen = f"filter(sequence(1, {k} + bit_count(seen)), place -> bit_get(seen, place - 1) = 0)"
    recs = (
        seen_masks.filter(f"NOT {needs_fallback}")
        .selectExpr("user_id", f"posexplode(slice({unseen}, 1, {k})) AS (index, place)")
        .join(F.broadcast(top_movies), "place")
        .selectExpr("user_id", "index + 1 AS rank", "movie_id")
    )
    if not metrics["n_deeper"]:
        return recs
    fallback_users = stage(seen_masks.filter(needs_fallback).select("user_id"))
    return recs.union(
        _recommend_from_full_ranking(ratings, popularity, fallback_users, k)
    )


def _recommend_from_full_ranking(
    ratings: DataFrame, popularity: DataFrame, users: DataFrame, k: int
) -> DataFrame:
    """Compute `recommend_popular` results for users with any number of rated movies.

    The rank of a user's ``j``-th unseen movie is ``j`` plus the number of their rated movies with
    fewer than ``j`` unseen movies ranked higher. This avoids a cross join with the full ranking.
    """
    ranking = running_totals(popularity, None, "standing", place="1")
    ranking = stage(ranking.select("movie_id", "place"))
    seen = stage(
        lookup_join(ratings.select(*PAIR_KEYS), user_id=users, movie_id=ranking)
    )
    ranks_sql = ", ".join(f"{j} + count_if(place - nth < {j})" for j in range(1, k + 1))
    unseen_ranks = (
        running_totals(seen, "user_id", "place", nth="1")
        .groupBy("user_id")
        .agg(F.expr(f"array({ranks_sql}) AS places"))
        .selectExpr("user_id", "posexplode(places) AS (index, place)")
    )
    recs = lookup_join(stage(unseen_ranks), place=ranking)
    return recs.selectExpr("user_id", "index + 1 AS rank", "movie_id")


def compute_ranking_metrics(
    lists: DataFrame, relevant: DataFrame, n_users: int, k: int = 10
) -> DataFrame:
    """Return ``n_users, n_hits, n_movies, precision, recall, ndcg`` for top-k recommendations.

    ``lists`` has ``user_id, rank, movie_id`` and ``relevant`` has
    ``user_id, movie_id, n_relevant``. Precision, recall and NDCG are averaged over ``n_users``
    users, including those with no recommendations.
    """
    ideal_dcgs = list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    ideal_dcg = F.element_at(F.lit(ideal_dcgs), F.expr(f"int(least(n_relevant, {k}))"))
    hit_scores = {
        "precision": F.lit(1 / k),
        "recall": 1 / F.col("n_relevant"),
        "ndcg": 1 / F.log2(F.col("rank") + 1) / ideal_dcg,
    }
    is_hit = F.col("n_relevant").isNotNull()
    user_count = F.lit(n_users).cast("long")
    return lists.join(relevant, PAIR_KEYS, "left").agg(
        user_count.alias("n_users"),
        F.count_if(is_hit).alias("n_hits"),
        F.count_distinct("movie_id").alias("n_movies"),
        *(
            F.try_divide(
                F.coalesce(F.sum(F.when(is_hit, score)), F.lit(0)), user_count
            ).alias(name)
            for name, score in hit_scores.items()
        ),
    )


def compare_rankings(split: HoldoutSplit, k: int = 10) -> DataFrame:
    """Run `compute_ranking_metrics` for each ``method``: ``item_based`` and ``popular``.

    Only users with both training data and a rated held-out movie are evaluated.
    """
    relevant_counts = split.actual.groupBy("user_id").agg(
        F.expr("count(*) AS n_relevant")
    )
    training_users = split.training.select("user_id").distinct()
    eval_users, n_users = stage_with_count(
        relevant_counts.join(training_users, "user_id")
    )
    users = eval_users.select("user_id")
    relevant = lookup_join(split.actual, user_id=eval_users)
    recs_by_method = run_concurrently(
        eval_users.sparkSession,
        lambda: AudienceModel.of(split.training, exact=True).recommend(k, users),
        lambda: recommend_popular(split.training, users, k),
    )
    metrics = (
        compute_ranking_metrics(recs, relevant, n_users, k).select(
            F.lit(method).alias("method"), "*"
        )
        for method, recs in zip(("item_based", "popular"), recs_by_method)
    )
    return reduce(DataFrame.union, metrics)
