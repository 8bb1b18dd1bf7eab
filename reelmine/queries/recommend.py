"""Rating predictions, recommendations and their evaluation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.ratings import DECIMALS
from reelmine.jobs import ingest, recommenders
from reelmine.jobs.output import JobOutput
from reelmine.operators.ratings import (
    PAIR_KEYS,
    HoldoutSplit,
    average_duplicate_ratings,
)
from reelmine.operators.recommend import als, evaluation, item_based, user_based
from reelmine.operators.recommend.evaluation import (
    FACTOR_MODEL_BASELINE,
    NEIGHBOURHOOD_BASELINE,
)
from reelmine.operators.recommend.taste_buckets import recommend_from_buckets
from reelmine.plans.concurrency import run_concurrently
from reelmine.plans.settings import SHUFFLE_CLEANUP_CONF, held_settings
from reelmine.plans.staging import scratch_path, scratch_scope, stage, tidy, write_table
from reelmine.queries.common import (
    RATED_CTE,
    TRAINING_CTE,
    link_weights,
    rename_pair_columns,
)
from reelmine.queries.files import MOVIE_WEIGHTS_FILE_SQL
from reelmine.queries.similarity import audiences_cte
from reelmine.sources.readers import read_table, table_path

# ALS hyperparameter grid: rank, iterations and regularisation.
SWEEP_GRID = (
    als.Settings(10, 10, 0.1),
    als.Settings(10, 8, 0.35),
    als.Settings(5, 10, 0.1),
    als.Settings(5, 10, 0.01),
    als.Settings(12, 10, 0.1),
    als.Settings(12, 6, 0.1),
)

_PEARSON = """CASE WHEN min(x.rating) < max(x.rating) AND min(y.rating) < max(y.rating)
                   THEN corr(x.rating, y.rating) ELSE 0 END"""
FALLBACK_CTE = """fallback AS (
    SELECT user_id, movie_id, coalesce(mean, (SELECT avg(rating) FROM training)) AS mean
    FROM requested
    LEFT JOIN (SELECT user_id, avg(rating) AS mean FROM training GROUP BY ALL) USING (user_id))"""


def _weighted_means_cte(
    weights_table: str, weight: str, ratings: str = "training"
) -> str:
    return f"""weighted AS (
    SELECT user_id, asked AS movie_id, sum(w * rating) / nullif(sum(abs(w)), 0) AS value
    FROM (SELECT unnest([movie_a, movie_b]) AS asked, unnest([movie_b, movie_a]) AS movie_id,
                 {weight} AS w FROM {weights_table})
    JOIN {ratings} USING (movie_id) GROUP BY user_id, asked)"""


def _user_based_sql(weight: str, min_common: int) -> str:
    return f"""
WITH {TRAINING_CTE}, {FALLBACK_CTE},
deviations AS (
    SELECT user_id AS rater, movie_id,
           rating - (sum(rating) OVER own - rating) / nullif(count(*) OVER own - 1, 0) AS d
    FROM training WINDOW own AS (PARTITION BY user_id)),
votes AS (SELECT * FROM requested JOIN deviations USING (movie_id) WHERE d IS NOT NULL),
weights AS (
    SELECT met.user_id, rater, {weight} AS w
    FROM (SELECT DISTINCT user_id, rater FROM votes) met
    JOIN training x ON x.user_id = met.user_id
    JOIN training y ON y.user_id = rater AND y.movie_id = x.movie_id
    GROUP BY 1, 2 HAVING count(*) >= {min_common}),
shifts AS (
    SELECT user_id, movie_id, sum(w * d) / sum(abs(w)) AS shift
    FROM votes JOIN weights USING (user_id, rater) WHERE abs(w) >= 1e-9 GROUP BY ALL)
SELECT user_id, movie_id, round(least(greatest(mean + coalesce(shift, 0), 0), 5), 9) AS prediction
FROM fallback LEFT JOIN shifts USING (user_id, movie_id)"""


def _error_report_sql(predictions_sql: str) -> str:
    baselines = ", ".join(
        f"('{name}', {x}::DOUBLE)" for name, x in NEIGHBOURHOOD_BASELINE.items()
    )
    return f"""
WITH {RATED_CTE}, predictions AS ({predictions_sql}),
errors AS (
    SELECT abs(round(rating - prediction, 9)) AS error
    FROM predictions JOIN rated USING (user_id, movie_id)),
measured AS (
    SELECT 'error_' || least(floor(error), 4)::INT AS metric, count(*) AS value
    FROM errors GROUP BY 1
    UNION ALL SELECT 'rmse', sqrt(avg(error * error)) FROM errors)
SELECT *, if(value < baseline, 'less', 'more') AS status,
       (SELECT count(*) FROM predictions) AS n_requested, (SELECT count(*) FROM errors) AS n_scored
FROM (SELECT metric, if(metric = 'rmse', value, coalesce(value, 0)) AS value, baseline
      FROM (VALUES {baselines}) baselines(metric, baseline) LEFT JOIN measured USING (metric))"""


def _load_holdout_split(spark: SparkSession, data_dir: str) -> HoldoutSplit:
    return HoldoutSplit.of(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "heldout_pairs"),
    )


def _load_deduplicated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(average_duplicate_ratings(read_table(spark, data_dir, "ratings")))


def _run_prediction_job(
    job: Callable[..., JobOutput], spark: SparkSession, data_dir: str
) -> DataFrame:
    input_paths = table_path(data_dir, "ratings"), table_path(data_dir, "heldout_pairs")
    return job(spark, *input_paths, scratch_path(spark, "predictions")).rows


def _by_users(split: HoldoutSplit) -> DataFrame:
    return user_based.predict_user_based(split.training, split.requested)


def _by_movies(split: HoldoutSplit) -> DataFrame:
    return item_based.AudienceModel.of(split.training).predict(split.requested)


def _by_factors(split: HoldoutSplit) -> DataFrame:
    model = als.train(
        split.training, scratch_path(split.training.sparkSession, "model")
    )
    return model.predict(split.requested)


def _report(
    split: HoldoutSplit, predict: Callable[[HoldoutSplit], DataFrame], baseline: dict
) -> DataFrame:
    errors = evaluation.prediction_errors(predict(split), split.actual)
    return evaluation.error_report(split.requested, errors, baseline)


@tidy
def heldout_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the held-out pairs a model can score and those with a cold-start user or movie."""
    split = _load_holdout_split(spark, data_dir)
    return evaluation.coverage_by_status(split.requested, split.training, split.actual)


HELDOUT_COVERAGE_SQL = f"""
WITH {TRAINING_CTE},
marked AS (
    SELECT user_id, rating, user_id IN (SELECT user_id FROM training) AS has_user,
           movie_id IN (SELECT movie_id FROM training) AS has_movie
    FROM requested LEFT JOIN rated USING (user_id, movie_id))
SELECT status, count(user_id) AS n_requested, count(rating) AS n_rated
FROM (VALUES ('known', true, true), ('new_user', false, true), ('new_movie', true, false),
             ('new_both', false, false)) statuses(status, has_user, has_movie)
LEFT JOIN marked USING (has_user, has_movie) GROUP BY status"""


@tidy
def user_pearson_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Pearson correlation of each user pair with at least nine co-rated movies."""
    weights = rename_pair_columns(
        user_based.pearson_similarity(_load_deduplicated_ratings(spark, data_dir)),
        "user",
    )
    return write_table(weights, scratch_path(spark, "user-weights"))


USER_PEARSON_SIMILARITY_SQL = f"""
WITH {RATED_CTE}
SELECT x.user_id AS user_a, y.user_id AS user_b, count(*) AS n_common,
       round({_PEARSON}, 9) AS similarity
FROM rated x JOIN rated y USING (movie_id) WHERE x.user_id < y.user_id
GROUP BY 1, 2 HAVING count(*) >= 9"""


@tidy
def user_based_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings from correlated users; write them as text with an error report."""
    return _run_prediction_job(recommenders.user_based, spark, data_dir)


USER_BASED_PREDICTIONS_SQL = _user_based_sql(_PEARSON, min_common=1)


@tidy
def user_based_stored_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save weights for users sharing at least nine training movies and predict from those only."""
    split = _load_holdout_split(spark, data_dir)
    weights = user_based.pearson_similarity(split.training)
    stored_weights = write_table(weights, scratch_path(spark, "user-weights"))
    return user_based.predict_user_based(
        split.training, split.requested, stored_weights
    )


USER_BASED_STORED_WEIGHTS_SQL = _user_based_sql(f"round({_PEARSON}, 9)", min_common=9)


@tidy
def user_based_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report error buckets, RMSE and coverage of `user_based_predictions` against the baseline."""
    return _report(
        _load_holdout_split(spark, data_dir), _by_users, NEIGHBOURHOOD_BASELINE
    )


USER_BASED_ERROR_REPORT_SQL = _error_report_sql(USER_BASED_PREDICTIONS_SQL)


@tidy
def item_based_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings from saved item weights; write them as text with an error report."""
    return _run_prediction_job(recommenders.item_based, spark, data_dir)


ITEM_BASED_PREDICTIONS_SQL = f"""
WITH {TRAINING_CTE}, {audiences_cte("training")},
{_weighted_means_cte("training_found", "similarity")}
SELECT user_id, movie_id, least(coalesce(value, 0), 5) AS prediction
FROM requested LEFT JOIN weighted USING (user_id, movie_id)"""


@tidy
def item_based_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report error buckets, RMSE and coverage of `item_based_predictions` against the baseline."""
    return _report(
        _load_holdout_split(spark, data_dir), _by_movies, NEIGHBOURHOOD_BASELINE
    )


ITEM_BASED_ERROR_REPORT_SQL = _error_report_sql(ITEM_BASED_PREDICTIONS_SQL)


@tidy
def item_based_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-rating prediction errors using exact item weights with a user-mean fallback."""
    split = _load_holdout_split(spark, data_dir)
    model = item_based.AudienceModel.of(split.training, exact=True)
    predictions = model.predict(split.requested, fallback="user_mean")
    errors = evaluation.prediction_errors(predictions, split.actual)
    return errors.select(*PAIR_KEYS, "rating", "prediction", "error")


ITEM_BASED_PREDICTION_ERRORS_SQL = f"""
WITH {TRAINING_CTE}, {FALLBACK_CTE}, {audiences_cte("training")},
{_weighted_means_cte("training_similar", "similarity")}
SELECT user_id, movie_id, rating, least(coalesce(value, mean), 5) AS prediction,
       round(rating - prediction, 9) AS error
FROM fallback JOIN rated USING (user_id, movie_id) LEFT JOIN weighted USING (user_id, movie_id)"""


@tidy
def item_based_given_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings from editor-curated weights, returning raw and clamped values."""
    split = _load_holdout_split(spark, data_dir)
    weights = stage(link_weights(spark, data_dir))
    return item_based.predict_item_based(
        split.training, split.requested, weights
    ).withColumns(
        {name: F.round(name, DECIMALS) for name in ("raw_prediction", "prediction")}
    )


ITEM_BASED_GIVEN_WEIGHTS_SQL = f"""
WITH {TRAINING_CTE}, given AS ({MOVIE_WEIGHTS_FILE_SQL}), {_weighted_means_cte("given", "weight")}
SELECT user_id, movie_id, round(value, 9) AS raw_prediction,
       least(greatest(coalesce(raw_prediction, 0), 0), 5) AS prediction
FROM requested LEFT JOIN weighted USING (user_id, movie_id)"""


@tidy
def item_based_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's top ten unseen movies using item-based collaborative filtering."""
    recommendations = item_based.AudienceModel.of(
        _load_deduplicated_ratings(spark, data_dir), exact=True
    ).recommend()
    return write_table(recommendations, scratch_path(spark, "recommendations"))


ITEM_BASED_TOP_MOVIES_SQL = f"""
WITH {RATED_CTE}, {audiences_cte("rated")},
{_weighted_means_cte("rated_similar", "similarity", "rated")}
SELECT user_id, row_number() OVER (
           PARTITION BY user_id ORDER BY round(value, 9) DESC, movie_id)::INT AS rank,
       movie_id, round(value, 9) AS prediction
FROM weighted ANTI JOIN rated USING (user_id, movie_id) QUALIFY rank <= 10"""


@tidy
def recommendation_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out precision, recall and NDCG at 10 for item-based and popularity rankings."""
    return _run_prediction_job(recommenders.ranking_quality, spark, data_dir)


RECOMMENDATION_RANKING_QUALITY_SQL = f"""
WITH {TRAINING_CTE}, {audiences_cte("training")},
{_weighted_means_cte("training_similar", "similarity")},
relevant AS (
    SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id) AS r
    FROM requested JOIN rated USING (user_id, movie_id)
    WHERE user_id IN (SELECT user_id FROM training)),
judged AS (SELECT DISTINCT user_id FROM relevant),
chart AS (SELECT movie_id, count(*) AS value FROM training GROUP BY ALL),
lists AS (
    SELECT *, row_number() OVER (
               PARTITION BY method, user_id ORDER BY round(value, 9) DESC, movie_id) AS rank
    FROM (SELECT 'item_based' AS method, * FROM weighted SEMI JOIN judged USING (user_id)
          UNION ALL SELECT 'popular', * FROM judged, chart)
    ANTI JOIN training USING (user_id, movie_id) QUALIFY rank <= 10)
SELECT method, n_users, count(r) AS n_hits,
       count(DISTINCT movie_id) AS n_movies, n_hits / 10 / nullif(n_users, 0) AS precision,
       coalesce(sum(1 / r), 0) / nullif(n_users, 0) AS recall,
       coalesce(sum(1 / log2(rank + 1) / list_sum([1 / log2(n + 2) FOR n IN range(least(r, 10))]))
                FILTER (WHERE r > 0), 0) / nullif(n_users, 0) AS ndcg
FROM (VALUES ('item_based'), ('popular')) methods(method)
CROSS JOIN (SELECT count(*) AS n_users FROM judged)
LEFT JOIN lists USING (method) LEFT JOIN relevant USING (user_id, movie_id)
GROUP BY method, n_users"""


@tidy
def als_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out ratings with ALS; write them as text with an error report."""
    return _run_prediction_job(recommenders.factor_model, spark, data_dir)


@tidy
def als_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report error buckets, RMSE and coverage of `als_predictions` against the baseline."""
    return _report(
        _load_holdout_split(spark, data_dir), _by_factors, FACTOR_MODEL_BASELINE
    )


@tidy
def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the ALS model, then return the reloaded factor vectors."""
    return (
        als.fit(_load_holdout_split(spark, data_dir).training)
        .save(scratch_path(spark, "model"))
        .vectors
    )


@tidy
def als_user_fold_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the ALS model, then fold in newly ingested ratings."""
    base_dir = scratch_path(spark, "fold-in")
    heldout_path = table_path(data_dir, "heldout_pairs")
    training = write_table(
        _load_holdout_split(spark, data_dir).training, f"{base_dir}/training"
    )
    als.train(training, f"{base_dir}/model")
    ingest.load_ratings(
        spark, table_path(data_dir, "rating_lines"), f"{base_dir}/delivered"
    )
    paths = (
        f"{base_dir}/{name}"
        for name in ("model", "training", "delivered/table", "updated")
    )
    return recommenders.fold_in(spark, *paths, heldout_path).rows


@tidy
def als_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the held-out error of six ALS hyperparameter settings and flag the best one."""
    split = _load_holdout_split(spark, data_dir)
    return als.sweep(split.training, split.actual, SWEEP_GRID)


@tidy
def als_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an ALS model trained on all ratings and write each user's top ten unseen movies.

    The search is approximate: about 97% of the rows are in their user's exact top ten.
    """
    ratings = _load_deduplicated_ratings(spark, data_dir)
    output_path = scratch_path(spark, "recommendations")
    model = als.train(ratings, f"{output_path}/model")
    return write_table(recommend_from_buckets(model, ratings), f"{output_path}/table")


@tidy
def recommender_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the RMSE of the three recommenders and a constant baseline on one holdout split."""
    split = _load_holdout_split(spark, data_dir)

    def write_predictions(predict: Callable[[HoldoutSplit], DataFrame]) -> DataFrame:
        path = scratch_path(spark, "predictions")
        with scratch_scope(spark):
            return write_table(predict(split), path)

    # Run the two neighbourhood methods sequentially so their intermediate tables never coexist.
    with held_settings(spark, SHUFFLE_CLEANUP_CONF):
        (user_preds, item_preds), als_preds = run_concurrently(
            spark,
            lambda: (write_predictions(_by_users), write_predictions(_by_movies)),
            lambda: write_predictions(_by_factors),
        )
    return evaluation.compare_predictors(
        split.actual,
        split.training,
        user_based=user_preds,
        item_based=item_preds,
        als=als_preds,
    )
