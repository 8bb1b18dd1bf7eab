from itertools import batched

from reelmine.operators import ratings, sets
from reelmine.operators.set_table import SetTable
from tests.helpers import (
    PAIRS_SCHEMA,
    RATINGS_SCHEMA,
    SAMPLE_RATINGS,
    assert_rows,
    make_df,
    make_members_df,
    make_skewed_sets,
)

EDGE_CASE_RATINGS = [
    (1, 10, 4.0),
    (1, 10, 4.0),
    (1, 10, 1.0),
    (1, 20, 5.0),
    (None, 10, 2.0),
    (2, None, 3.0),
    (2, 30, None),
    (-3, 20, 0.5),
]


def test_movie_averages_count_every_row(spark):
    averages = ratings.movie_averages(make_df(spark, EDGE_CASE_RATINGS, RATINGS_SCHEMA))
    assert_rows(averages, [(10, 2.75), (20, 2.75), (30, None)])


def test_tag_averages_count_ratings_for_each_duplicate_tag(spark, any_size):
    tags = [
        (100, "a"),
        (100, "a"),
        (400, "a"),
        (200, "A"),
        (999, "c"),
        (100, ""),
        (100, None),
    ]
    averages = ratings.tag_averages(
        make_df(spark, [*SAMPLE_RATINGS, (1, 500, None)], RATINGS_SCHEMA),
        make_df(spark, [*tags, (None, "d"), (500, "e")], "movie_id BIGINT, tag STRING"),
    )
    assert_rows(averages, [("a", 13, 48 / 13), ("A", 4, 2.75), ("e", 0, None)])


def test_tag_distribution(spark):
    tags = make_df(
        spark, [(10, "a"), (10, "a"), (30, "b")], "movie_id BIGINT, tag STRING"
    )
    distribution = ratings.tag_distribution(
        make_df(spark, EDGE_CASE_RATINGS, RATINGS_SCHEMA), tags
    )
    assert_rows(distribution, [("a", 8, 4, 0.5), ("a", 2, 2, 0.25), ("a", 4, 2, 0.25)])


def test_holdout_split(spark):
    heldout = make_df(
        spark, [(1, 20), (1, 20), (None, 10), (2, 30), (9, 9)], PAIRS_SCHEMA
    )
    split = ratings.HoldoutSplit.of(
        make_df(spark, EDGE_CASE_RATINGS, RATINGS_SCHEMA), heldout
    )
    assert_rows(split.training, [(1, 10, 3.0), (-3, 20, 0.5)])
    assert_rows(split.requested, [(1, 20), (2, 30), (9, 9)])
    assert_rows(split.actual, [(1, 20, 5.0)])


def test_leave_one_out_means(spark, any_size):
    ratings_df = ratings.average_duplicate_ratings(
        make_df(spark, EDGE_CASE_RATINGS, RATINGS_SCHEMA)
    )
    expected = [(1, 10, 3.0, 2, 5.0), (1, 20, 5.0, 2, 3.0), (-3, 20, 0.5, 1, None)]
    assert_rows(ratings.leave_one_out_means(ratings_df), expected)


def test_collected_sets_and_blocks_list_each_element_once_in_order(spark, any_size):
    input_sets = {
        set_id: sorted(elements) for set_id, elements in make_skewed_sets(1).items()
    }
    table = SetTable.of(make_members_df(spark, input_sets), "set_id", "element")
    sets_df = sets.collect_sorted_sets(
        make_members_df(spark, input_sets), "set_id", "element"
    )
    assert_rows(
        sets_df, [(set_id, len(ids), ids) for set_id, ids in input_sets.items()]
    )
    expected_blocks = [
        (set_id, block_no, len(ids), block)
        for set_id, ids in input_sets.items()
        for block_no, block in enumerate(batched(ids, 4))
    ]
    assert_rows(sets.ordered_blocks(table, block_size=4), expected_blocks)


def test_links_are_normalized_to_unordered_pairs(spark):
    rows = [
        (2, 1, 0.5),
        (1, 2, -1.0),
        (3, 3, 1.0),
        (None, 4, 1.0),
        (5, 4, None),
        (7, 6, 0.0),
    ]
    links = make_df(spark, rows, "x BIGINT, y BIGINT, weight DOUBLE")
    assert_rows(sets.canonical_pairs(links, "x", "y"), [(1, 2), (4, 5), (6, 7)])
    assert_rows(sets.max_weight_links(links, "x", "y"), [(1, 2, 0.5), (6, 7, 0.0)])
