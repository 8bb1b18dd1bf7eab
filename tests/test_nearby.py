"""Tests for block-local nearest-neighbour search over sets."""

import random

from reelmine.operators.set_table import SetTable
from reelmine.operators.similarity import nearest
from tests import brute_force
from tests.helpers import assert_rows, make_members_df


def nearest_by_brute_force(sets, k):
    for a, elements in sets.items():
        candidates = [
            (-brute_force.jaccard(elements, sets[b]), b)
            for b in sets
            if b != a and elements & sets[b]
        ]
        yield from (
            (a, rank, b, -score)
            for rank, (score, b) in enumerate(sorted(candidates)[:k], 1)
        )


def test_sets_without_frequent_elements_skip_pairwise_join(spark, monkeypatch):
    rng = random.Random(5)
    pair_counts = []
    original_count_shared = SetTable.count_shared
    sets = {
        n: set(rng.sample(range(n // 30 * 20, n // 30 * 20 + 20), 8)) for n in range(90)
    }

    def spy_count_shared(table, pairs, *args):
        pair_counts.append(pairs.count())
        return original_count_shared(table, pairs, *args)

    monkeypatch.setattr(SetTable, "count_shared", spy_count_shared)
    table = SetTable.of(make_members_df(spark, sets), "set_id", "element")
    assert_rows(nearest.nearest_sets(table, 2), nearest_by_brute_force(sets, 2))
    assert sum(pair_counts) == 0


def test_nearest_sets_with_mixed_set_sizes_and_skewed_elements(spark, monkeypatch):
    rng = random.Random(6)
    weights = [1 / (3 + element) for element in range(120)]
    sets = {
        n: set(rng.choices(range(120), weights, k=rng.choice([1, 3, 6, 14])))
        for n in range(120)
    }
    # Two large sets that share one rare element and have no other neighbours.
    sets |= {-1: set(range(200, 210)), -2: set(range(209, 220))}
    monkeypatch.setattr("reelmine.operators.set_table.CENSUS_SHARE", 1)
    monkeypatch.setattr("reelmine.operators.set_table.POPULAR_ABOVE", 18)
    monkeypatch.setattr("reelmine.operators.similarity.nearby.BATCH_MEETINGS", 50)
    monkeypatch.setattr(nearest, "SMALL_SIZE", 6)
    table = SetTable.of(make_members_df(spark, sets), "set_id", "element")
    assert_rows(nearest.nearest_sets(table, 4), nearest_by_brute_force(sets, 4))
