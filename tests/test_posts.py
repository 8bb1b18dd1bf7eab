from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmine.operators import posts
from reelmine.sources import schemas
from tests import brute_force
from tests.helpers import assert_rows, make_df, make_edge_case_posts

POSTS = make_edge_case_posts(1)
FLAT_POSTS = [brute_force.flatten_post(post) for post in POSTS]
TERMS = ["Games", "games", "100%", "a_b", "a.b", "вабора", "🎮", "#", "s c", "", None]
MATCHES = {
    term.lower(): matching
    for term in TERMS
    if term
    and (matching := [post for post in FLAT_POSTS if term.lower() in post[1].lower()])
}


@pytest.fixture
def flat(spark):
    return posts.flatten_posts(make_df(spark, POSTS, schemas.POSTS))


@pytest.fixture
def terms(spark):
    return make_df(spark, [(term,) for term in TERMS], "term STRING")


def test_flattening_keeps_every_post(spark, flat):
    expected = [
        (post_id, body, len(body), len(body.encode()), tags)
        for post_id, body, tags in FLAT_POSTS
    ]
    assert_rows(flat, expected)
    posts_with_nulls = [
        (1, "x", {"full_text": None}, {"hashtags": None}),
        (2, None, None, {"hashtags": [None]}),
    ]
    assert_rows(
        posts.flatten_posts(make_df(spark, posts_with_nulls, schemas.POSTS)),
        [(1, "x", 1, 1, []), (2, "", 0, 0, [])],
    )


def test_term_matching_is_literal_and_case_insensitive(flat, terms, any_size):
    post_terms = {
        post[0]: sorted(term for term in MATCHES if post in MATCHES[term])
        for post in FLAT_POSTS
    }
    assert_rows(
        posts.terms_by_post(flat, terms),
        [entry for entry in post_terms.items() if entry[1]],
    )


def test_empty_terms_match_no_posts(flat, terms):
    assert posts.terms_by_post(flat, terms.limit(0)).count() == 0
    assert posts.filter_by_terms(flat, [""]).count() == 0


def test_filter_by_terms_does_not_duplicate_rows(flat):
    expected = [
        (post_id,)
        for post_id, body, _ in FLAT_POSTS
        if "games" in body.lower() or "#" in body
    ]
    assert_rows(posts.filter_by_terms(flat, ["GAMES", "#"]).select("post_id"), expected)


def test_top_hashtags(flat):
    assert_rows(
        posts.get_top_hashtags(posts.hashtag_counts(flat)),
        brute_force.top_hashtags(FLAT_POSTS),
    )


def test_samples_are_uniform_and_differ_by_seed(spark):
    samples = [
        {
            row.id
            for row in posts.uniform_sample(
                spark.range(10_000), "id", 2000, seed
            ).collect()
        }
        for seed in (0, 1)
    ]
    assert 300 < len(samples[0] & samples[1]) < 500
    assert all(
        150 < n < 250 for n in Counter(key // 1000 for key in samples[0]).values()
    )


def test_sample_report_measures_length_in_characters(flat):
    report = posts.sample_report(flat, F.lit(7), k=2, in_characters=True)
    mean_length = sum(len(body) for _, body, _ in FLAT_POSTS) / len(FLAT_POSTS)
    assert_rows(report, [(7, mean_length, brute_force.top_hashtags(FLAT_POSTS, 2))])


def test_reports_by_term(flat, terms, any_size):
    expected = []
    for term, matching in MATCHES.items():
        sample = brute_force.sample(matching, 4)
        top_tags = [tag for _, tag, _ in brute_force.top_hashtags(sample, 2)]
        expected.append((term, len(matching), brute_force.mean_bytes(sample), top_tags))
    assert_rows(posts.sample_reports_by_term(flat, terms, k=4, top=2), expected)


@pytest.mark.parametrize("k", [20, 1000])
def test_hashtag_shares(flat, k):
    sample = brute_force.sample(FLAT_POSTS, k)
    counts = Counter(tag for *_, tags in sample for tag in set(tags))
    expected = [
        (tag, n / len(sample)) for tag, n in counts.items() if n / len(sample) >= 0.25
    ]
    assert_rows(posts.estimate_hashtag_shares(flat, k, min_share=0.25), expected)


def test_uniform_sample_ignores_duplicates(spark):
    duplicated_df = spark.range(400).selectExpr("id % 8 AS post_id")
    expected_ids = sorted(range(8), key=brute_force.priority)[:5]
    assert_rows(
        posts.uniform_sample(duplicated_df, "post_id", 5),
        [(post_id,) for post_id in expected_ids],
    )
