"""Tests for cleanup of staged tables during the recommender comparison."""

from reelmine.plans.staging import stage
from reelmine.queries import recommend
from tests.helpers import (
    PAIRS_SCHEMA,
    RATINGS_SCHEMA,
    SAMPLE_RATINGS,
    assert_rows,
    make_df,
    read_table_columns,
)


def test_finished_recommender_keeps_only_predictions_on_disk(
    spark, tmp_path, monkeypatch
):
    original_compare = recommend.evaluation.compare_predictors
    last_columns = []

    def stub_recommender(split):
        staged_df = stage(split.requested.selectExpr("*", "3D AS working"))
        return staged_df.withColumnRenamed("working", "prediction")

    def spy_compare(*tables, **predictions):
        last_columns.extend(
            columns[-1] for columns in read_table_columns(tmp_path / "shared")
        )
        return original_compare(*tables, **predictions)

    for name in ("_by_users", "_by_movies", "_by_factors"):
        monkeypatch.setattr(recommend, name, stub_recommender)
    monkeypatch.setattr(recommend.evaluation, "compare_predictors", spy_compare)
    monkeypatch.setattr(
        "reelmine.plans.staging._shared_folder", lambda _: f"{tmp_path}/shared"
    )
    make_df(spark, SAMPLE_RATINGS, RATINGS_SCHEMA).write.parquet(
        f"{tmp_path}/ratings.parquet"
    )
    make_df(spark, [(1, 200)], PAIRS_SCHEMA).write.parquet(
        f"{tmp_path}/heldout_pairs.parquet"
    )
    comparison_df = recommend.recommender_comparison(spark, str(tmp_path))
    assert_rows(comparison_df.drop("rmse_mean"), [(1, 1.0, 1.0, 1.0)])
    assert sorted(last_columns) == ["is_heldout", *["prediction"] * 3]
