import random
import statistics

import pytest
from reelmine.operators.set_table import SetTable
from reelmine.operators.similarity import jaccard, nearest, overlap
from reelmine.operators.similarity.nearest import nearest_sets
from reelmine.plans import skew
from tests import brute_force
from tests.helpers import (
    EDGES_SCHEMA,
    assert_rows,
    make_df,
    make_members_df,
    make_skewed_sets,
)

SETS = make_skewed_sets(1)
OVERLAPS = brute_force.overlaps(SETS)
SIGNATURES = {
    set_id: brute_force.minhash_signature(elements) for set_id, elements in SETS.items()
}


def make_set_table(spark, sets):
    """Build a SetTable from the sets, adding duplicate rows and nulls to the input."""
    members_df = make_members_df(
        spark,
        {set_id: [*sets[set_id]] * (1 + set_id % 3) + [None] for set_id in sets}
        | {None: [1]},
    )
    return SetTable.of(members_df, "set_id", "element")


@pytest.fixture
def table(spark, any_size):
    return make_set_table(spark, SETS)


@pytest.fixture
def members(spark):
    return make_members_df(spark, SETS)


def count_similar_pairs(table, duplicates):
    return duplicates.count_pairs(
        overlap.jaccard_pairs(duplicates.representatives(table)), table
    )


def agreeing(a, b, bands=6):
    return brute_force.count_matching_bands(SIGNATURES[a], SIGNATURES[b], bands)


@pytest.mark.parametrize("min_common", [1, 3, 6])
def test_overlap_join_matches_brute_force(table, min_common):
    expected = [row for row in OVERLAPS if row[2] >= min_common]
    assert any(row[2] == min_common for row in expected)
    assert_rows(overlap.overlapping_pairs(table, min_common), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_jaccard_join_matches_brute_force(table, threshold):
    expected = [row for row in OVERLAPS if row[3] >= threshold]
    assert any(row[3] == threshold for row in expected)
    assert_rows(overlap.jaccard_pairs(table, threshold), expected)


def test_element_in_every_set_does_not_cause_join_explosion(spark):
    """A self-join on the element shared by all 200,000 sets would produce twenty billion pairs."""
    members_df = spark.range(200_000).selectExpr(
        "id AS set_id", "explode(array(-1L, id DIV 2)) AS element"
    )
    table = SetTable.of(members_df, "set_id", "element")
    assert overlap.overlapping_pairs(table, 2).count() == 100_000
    assert overlap.jaccard_pairs(table).count() == 100_000


def test_zero_thresholds_are_rejected(table):
    with pytest.raises(ValueError):
        overlap.jaccard_pairs(table, 0)
    with pytest.raises(ValueError):
        overlap.overlapping_pairs(table, 0)


def test_score_pairs_includes_pairs_with_missing_sets(spark, table):
    pairs = [(1, 900), (1, 901), (903, 905), (2, 7777), (7777, 8888)]
    expected = []
    for a, b in pairs:
        x, y = SETS.get(a, set()), SETS.get(b, set())
        expected.append(
            (a, b, len(x), len(y), len(x & y), brute_force.jaccard(x, y) if x else None)
        )
    assert_rows(
        jaccard.score_pairs(make_df(spark, pairs, EDGES_SCHEMA), table), expected
    )


@pytest.mark.parametrize("n_elements", [4, 24])
def test_nearest_sets_are_exact(spark, any_size, n_elements):
    sets = make_skewed_sets(2, n_elements=n_elements)
    sets.update(
        {
            set_id: {0, *range(set_id * 10, set_id * 10 + set_id % 4)}
            for set_id in range(100, 120)
        }
    )
    expected = []
    for a, elements in sets.items():
        neighbors = [
            (-brute_force.jaccard(elements, sets[b]), b)
            for b in sets
            if b != a and elements & sets[b]
        ]
        expected += [
            (a, rank, b, -score)
            for rank, (score, b) in enumerate(sorted(neighbors)[:3], 1)
        ]
    assert_rows(nearest_sets(make_set_table(spark, sets), k=3), expected)


@pytest.mark.parametrize("n_sets", [600, 1_200])
def test_candidate_count_stays_linear_when_sets_share_two_elements(
    spark, monkeypatch, n_sets
):
    candidate_counts = []
    original_meetings = nearest.meetings

    def spy_tiled_join(left, right, *keys):
        candidate_counts.append(left.join(right, list(keys)).count())
        return skew.tiled_join(left, right, *keys)

    def spy_meetings(entries, keys, *args):
        candidate_counts.extend(
            n * n for *_, n in entries.groupBy(*keys).count().collect()
        )
        return original_meetings(entries, keys, *args)

    monkeypatch.setattr(nearest, "tiled_join", spy_tiled_join)
    monkeypatch.setattr(nearest, "meetings", spy_meetings)
    # The initial candidates are singleton sets, so their similarity lower bound prunes nothing.
    sets = {set_id: {-1, -2, set_id // 2} for set_id in range(n_sets)}
    sets |= {-set_id: {-1 - set_id % 2} for set_id in range(1, 7)}
    neighbors_df = nearest_sets(make_set_table(spark, sets), k=2).filter("a >= 0")
    exact_matches = [(a, 1, a ^ 1, 1.0) for a in range(n_sets)]
    assert_rows(
        neighbors_df,
        [*exact_matches, *((a, 2, 0 if a > 1 else 2, 0.5) for a in range(n_sets))],
    )
    assert sum(candidate_counts) <= 20 * n_sets


def test_intersect_spreads_hot_key_across_partitions(spark, beyond_limits):
    table = make_set_table(
        spark, {0: {1, 2, 3}} | {set_id: {1} for set_id in range(1, 200)}
    )
    pairs = spark.range(1, 200).selectExpr("id AS x", "0L AS y", "3 AS size_y")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = (
            table.intersect(pairs)
            .selectExpr("shared", "spark_partition_id()")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert [shared for shared, _ in rows] == [[1]] * 199
    assert len({partition_id for _, partition_id in rows}) > 4


def test_precision_and_recall(spark):
    predicted_df = make_df(spark, [(1, 2), (1, 3), (1, 3)], EDGES_SCHEMA)
    truth_df = make_df(spark, [(1, 2)], EDGES_SCHEMA)
    assert_rows(
        jaccard.pair_precision_recall(predicted_df, truth_df), [(1, 1, 0, 0.5, 1.0)]
    )
    assert_rows(
        jaccard.pair_precision_recall(predicted_df.limit(0), truth_df),
        [(0, 0, 1, None, 0.0)],
    )
