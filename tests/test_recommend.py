import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest

from reelmine.operators.ratings import HoldoutSplit
from reelmine.operators.recommend import (
    ranking,
)
from reelmine.operators.set_table import SetTable
from reelmine.plans.skew import tiled_join
from reelmine.plans.staging import stage
from tests import brute_force
from tests.helpers import (
    EXTREME_IDS,
    PAIRS_SCHEMA,
    RATINGS_SCHEMA,
    assert_rows,
    make_df,
    make_skewed_sets,
)

VECTORS_SCHEMA = "kind STRING, id BIGINT, factors ARRAY<DOUBLE>"
RNG = random.Random(8)
TRAINING_RATINGS = [
    (user, movie, 3.0 if user == 2 else RNG.choice([0.5, 2.0, 10 / 3, 4.5, 5.0]))
    for user, movies in make_skewed_sets(8).items()
    for movie in sorted(movies)
]
RATINGS_BY_USER = brute_force.group_by_user(TRAINING_RATINGS)
QUERY_PAIRS = [
    (user, movie)
    for user in [*RATINGS_BY_USER, 5555]
    for movie in (0, -1, 3, 11, 77, 5555)
    if movie not in RATINGS_BY_USER.get(user, ())
]
WEIGHTS = {
    (a, b): RNG.choice([-1.0, 0.0, 0.25, 0.9])
    for a in (-1, 0, 3)
    for b in range(4, 19, a + 2)
}


@pytest.fixture
def training(spark):
    return make_df(spark, TRAINING_RATINGS, RATINGS_SCHEMA)


@pytest.fixture
def weights(spark):
    rows = [(*pair, weight) for pair, weight in WEIGHTS.items()]
    return make_df(spark, rows, "a BIGINT, b BIGINT, weight DOUBLE")


def test_recommend_popular_excludes_already_rated_movies(spark, training, any_size):
    rating_counts = Counter(movie for _, movie, _ in TRAINING_RATINGS)
    ranked_movies = sorted(
        rating_counts, key=lambda movie: (-rating_counts[movie], movie)
    )
    expected = [
        (user, rank, movie)
        for user in list(RATINGS_BY_USER)[1:]
        for rank, movie in enumerate(
            [movie for movie in ranked_movies if movie not in RATINGS_BY_USER[user]][
                :4
            ],
            1,
        )
    ]
    users = stage(
        make_df(
            spark, [(user,) for user in list(RATINGS_BY_USER)[1:]], "user_id BIGINT"
        )
    )
    assert_rows(ranking.recommend_popular(training, users, 4), expected)


def test_ranking_metrics_match_hand_computed_values(spark):
    recs_df = make_df(
        spark, [(1, 10, 1), (1, 20, 2), (2, 10, 1)], f"{PAIRS_SCHEMA}, rank INT"
    )
    relevant = [(1, 20, 3), (1, 30, 3), (1, 40, 3), (2, 10, 1), (3, 10, 1)]
    relevant = make_df(spark, relevant, f"{PAIRS_SCHEMA}, n_relevant BIGINT")
    rank2_discount = 1 / math.log2(3)
    expected = (
        3,
        2,
        2,
        (1 / 2 + 1 / 2) / 3,
        (1 / 3 + 1) / 3,
        (rank2_discount / (1 + rank2_discount) + 1) / 3,
    )
    assert_rows(
        ranking.compute_ranking_metrics(recs_df, relevant, n_users=3, k=2), [expected]
    )
    assert_rows(
        ranking.compute_ranking_metrics(recs_df.limit(0), relevant, 0),
        [(0, 0, 0, None, None, None)],
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Generate synthetic ratings from two latent factors, split into training and validation."""
    rng = np.random.default_rng(9)
    ids = EXTREME_IDS + [2**33 + n for n in range(35)]
    rating_matrix = rng.uniform(0.2, 1.6, (40, 2)) @ rng.uniform(0.2, 1.6, (2, 40))
    rows = [
        (ids[u], ids[m], float(value))
        for (u, m), value in np.ndenumerate(rating_matrix)
    ]
    random.Random(9).shuffle(rows)
    return make_df(spark, rows[:900], RATINGS_SCHEMA), make_df(
        spark, rows[900:], RATINGS_SCHEMA
    )
