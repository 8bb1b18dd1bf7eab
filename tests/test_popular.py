"""Popularity-based recommendations sort a user's ratings only when necessary."""

from reelmine.operators.recommend import ranking
from reelmine.plans.ordering import running_totals
from tests.helpers import RATINGS_SCHEMA, assert_rows, make_df


def test_sorts_ratings_only_for_users_with_too_few_unrated_top_movies(
    spark, monkeypatch
):
    seen = {1: range(80), 2: range(62), 3: range(61), 4: range(2)}
    sorted_users = set()

    def spy_running_totals(df, key, *args, **kwargs):
        if key == "user_id":
            sorted_users.update(row.user_id for row in df.collect())
        return running_totals(df, key, *args, **kwargs)

    monkeypatch.setattr(ranking, "running_totals", spy_running_totals)
    ratings_df = make_df(
        spark,
        [(user, movie, 3.0) for user in seen for movie in seen[user]],
        RATINGS_SCHEMA,
    )
    recs_df = ranking.recommend_popular(ratings_df, spark.range(6).toDF("user_id"), 3)
    assert_rows(
        recs_df,
        [(user, n + 1, len(seen[user]) + n) for user in (2, 3, 4) for n in range(3)],
    )
    assert sorted_users == {1, 2}
