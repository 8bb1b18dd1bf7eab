import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reelmine.operators.itemsets import analysis, chunks, mining, support
from reelmine.operators.itemsets.rules import apply_rules
from reelmine.operators.itemsets.search import SearchCriteria, mine_depth_first
from reelmine.operators.itemsets.trie import PrefixTrie, BasketBitmaps
from reelmine.operators.set_table import SetTable
from reelmine.plans.blocks import by_block
from reelmine.plans.staging import stage
from reelmine.queries.itemsets import frequent_movies
from tests import brute_force
from tests.helpers import (
    RATINGS_SCHEMA,
    SAMPLE_RATINGS,
    assert_rows,
    make_df,
    make_members_df,
    make_skewed_sets,
)

BASKETS = make_skewed_sets(5, n_sets=90, n_elements=9) | {
    n: {-1, 0, 1, 2, 3} for n in range(100, 118)
}
MIN_SUPPORT = 20
FREQUENT_ITEMSETS = brute_force.frequent_itemsets(BASKETS.values(), MIN_SUPPORT)
METHODS = ["son", "apriori", "fpgrowth"]


@pytest.fixture
def baskets(spark, any_size):
    return SetTable.of(
        make_members_df(spark, BASKETS).toDF("basket", "item"), "item", "basket"
    )


@pytest.fixture
def itemsets(spark):
    return make_df(
        spark, FREQUENT_ITEMSETS.items(), "items ARRAY<BIGINT>, support BIGINT"
    )


def holders(items):
    return [basket_id for basket_id, basket in BASKETS.items() if basket >= set(items)]


def generate_candidates(size):
    previous_level = sorted(
        items for items in FREQUENT_ITEMSETS if len(items) == size - 1
    )
    return [(*x, y[-1]) for x, y in combinations(previous_level, 2) if x[:-1] == y[:-1]]


@pytest.mark.parametrize("method", METHODS)
def test_each_method_finds_all_frequent_itemsets(baskets, method):
    assert (
        max(map(len, FREQUENT_ITEMSETS)) >= 4
        and MIN_SUPPORT in FREQUENT_ITEMSETS.values()
    )
    assert_rows(
        mining.frequent_itemsets(baskets, MIN_SUPPORT, method),
        FREQUENT_ITEMSETS.items(),
    )


def test_son_falls_back_when_candidate_limit_is_exceeded(baskets, monkeypatch):
    monkeypatch.setattr(mining, "SON_MAX_CANDIDATES", 5)
    assert_rows(
        mining.frequent_itemsets(baskets, MIN_SUPPORT, "son"), FREQUENT_ITEMSETS.items()
    )


def test_frequent_movies_relative_support(spark, tmp_path):
    """Of 200 users, 150 rated movie 1 twice, 120 rated movie 2 and 119 rated movie 3."""
    users_by_movie = {
        1: [*range(150)] * 2,
        2: range(80, 200),
        3: [*range(119), None],
        None: [999],
    }
    rows = [
        (user, movie, None) for movie, users in users_by_movie.items() for user in users
    ]
    make_df(spark, rows, RATINGS_SCHEMA).write.parquet(f"{tmp_path}/ratings.parquet")
    assert_rows(frequent_movies(spark, str(tmp_path)), [(1, 150, 0.75), (2, 120, 0.6)])


def test_frequent_user_itemsets_match_hand_computed_values(spark):
    ratings_df = make_df(
        spark, SAMPLE_RATINGS * 2 + [(None, 100, 1.0), (4, None, 1.0)], RATINGS_SCHEMA
    )
    itemsets_df = mining.frequent_itemsets(
        SetTable.of(ratings_df, "user_id", "movie_id"), 3
    )
    expected = [
        [1],
        [2],
        [3],
        [5],
        [1, 2],
        [1, 3],
        [1, 5],
        [2, 5],
        [3, 5],
        [1, 2, 5],
        [1, 3, 5],
    ]
    assert sorted(row["items"] for row in itemsets_df.collect()) == sorted(expected)


@pytest.mark.parametrize("method", METHODS)
def test_string_items_are_sorted_by_utf8_bytes(spark, method):
    words = ["a", "B", "～", "🎮"]
    baskets_df = make_df(
        spark,
        [(n, word) for n in range(40) for word in words],
        "basket INT, item STRING",
    )
    expected = brute_force.frequent_itemsets([words] * 40, 20)
    assert_rows(
        mining.frequent_itemsets(SetTable.of(baskets_df, "item", "basket"), 20, method),
        expected.items(),
    )


def test_min_support_above_basket_count_returns_no_itemsets(baskets):
    assert mining.frequent_itemsets(baskets, len(BASKETS) + 1).count() == 0


def test_to_absolute_support_rounds_up_exactly():
    supports = [
        support.to_absolute_support(n, 0.005, 20)
        for n in (0, 4000, 4001, 5800, 7 * 10**12)
    ]
    assert supports == [20, 20, 21, 29, 35 * 10**9]


def test_support_of_requested_itemsets(spark, baskets):
    rng = random.Random(6)
    items = sorted(set().union(*BASKETS.values()))
    requested = {n: set(rng.sample(items, rng.randint(1, 4))) for n in range(40)}
    requested.update(
        {40: requested[0], 41: {0, 12345}, 42: set(items), 43: {0}, 44: {0}, 45: {77}}
    )
    support_df = support.itemset_support(
        baskets, make_members_df(spark, requested).toDF("set_id", "item")
    )
    assert_rows(
        support_df,
        [(n, len(items), len(holders(items))) for n, items in requested.items()],
    )


def test_itemsets_with_common_prefix_share_intersections():
    candidates = ["abc", "abd", "ab", "abc", "az", "cd", "cda", "d"]
    trie = PrefixTrie(pa.array(map(list, candidates), pa.list_(pa.string())))
    assert trie.n_nodes == len(
        {itemset[:n] for itemset in candidates for n in range(1, 4)}
    )
    bitmaps = BasketBitmaps(
        pa.array("dcba"), np.array([[1, 0], [2, 4], [7, 6], [3, 5]], np.uint64)
    )
    actual = {
        n: bitmap.tolist()
        for batch in trie.holders(bitmaps)
        for n, bitmap in zip(*batch)
    }
    assert actual == {0: [2, 4], 1: [1, 0], 2: [3, 4], 3: [2, 4], 7: [1, 0]}


def test_apply_rules_selects_best_rule_per_missing_item(spark, baskets):
    rng = random.Random(4)
    rules = [
        (antecedent, item, rng.choice([0.5, 0.75]))
        for antecedent in FREQUENT_ITEMSETS
        for item in (-1, 3, 555)
    ]
    rules = [rule for rule in rules[::2] if rule[1] not in rule[0]] + [((555,), 0, 1.0)]
    best_rules = {}
    for antecedent, item, confidence in sorted(
        rules, key=lambda rule: (-rule[2], len(rule[0]), rule[0])
    ):
        for basket_id in set(holders(antecedent)) - set(holders([item])):
            best_rules.setdefault((basket_id, item), (confidence, antecedent))
    rules_df = make_df(
        spark, rules, "antecedent ARRAY<BIGINT>, consequent BIGINT, confidence DOUBLE"
    )
    assert_rows(
        apply_rules(baskets, rules_df),
        [(*key, *rule) for key, rule in best_rules.items()],
    )
    assert_rows(apply_rules(baskets, rules_df.limit(0)), [])


def test_candidates_are_not_replicated_to_every_chunk(spark, itemsets, monkeypatch):
    candidate_row_counts = []

    def spy_by_block(df):
        candidate_row_counts.append(df.filter("items IS NOT NULL").count())
        return by_block(df)

    monkeypatch.setattr(chunks, "by_block", spy_by_block)
    baskets_df = make_members_df(spark, BASKETS).toDF("basket", "item")
    support_df = chunks.count_in_chunks(
        baskets_df, 50 * chunks.CHUNK_ROWS, itemsets.select("items"), 100
    )
    assert_rows(support_df, FREQUENT_ITEMSETS.items())
    assert candidate_row_counts == [
        len(FREQUENT_ITEMSETS) * spark.sparkContext.defaultParallelism
    ]


@pytest.mark.parametrize(
    "method, max_size", [("son", 2), ("apriori", 3), ("fpgrowth", 1)]
)
def test_max_size_limits_itemset_length(baskets, method, max_size):
    expected = [
        (items, n) for items, n in FREQUENT_ITEMSETS.items() if len(items) <= max_size
    ]
    assert_rows(
        mining.frequent_itemsets(baskets, MIN_SUPPORT, method, max_size), expected
    )


def test_mining_avoids_enumerating_subsets_of_items_with_identical_baskets(spark):
    baskets_by_item = {item: range(20) for item in range(40)}
    members_df = make_members_df(
        spark, baskets_by_item | {50: range(5, 25), 51: range(25)}
    )
    items = SetTable.of(members_df, "set_id", "element")
    assert_rows(
        mining.maximal_frequent_itemsets(items, 20),
        [([*baskets_by_item, 51], 20), ([50, 51], 20)],
    )
    assert (
        mining.frequent_itemsets(items, 20, max_size=2).count() == 42 + 41 * 40 // 2 + 1
    )


def test_depth_first_search_returns_unexplored_branches_when_over_budget():
    rows = list(
        mine_depth_first(
            [], [(item, 0b111) for item in range(40)], SearchCriteria(3), budget=100
        )
    )
    n_unexplored = sum(
        2 ** len(row["extensions"]) - 1 for row in rows if "extensions" in row
    )
    assert (
        len(rows) < 2_000
        and sum("support" in row for row in rows) + n_unexplored == 2**40 - 1
    )


def test_maximal_itemsets_and_supporting_baskets(baskets):
    maximal = [
        x
        for x in FREQUENT_ITEMSETS
        if not any(set(x) < set(y) for y in FREQUENT_ITEMSETS)
    ]
    maximal_df = stage(mining.maximal_frequent_itemsets(baskets, MIN_SUPPORT))
    assert_rows(maximal_df, [(items, FREQUENT_ITEMSETS[items]) for items in maximal])
    supporting_baskets_df = support.itemset_baskets(baskets, maximal_df)
    assert_rows(
        supporting_baskets_df,
        [(items, basket) for items in maximal for basket in holders(items)],
    )


def test_association_rules(itemsets, any_size):
    expected = []
    for items, n in FREQUENT_ITEMSETS.items():
        for item in items:
            antecedent = tuple(other for other in items if other != item)
            if antecedent and (confidence := n / FREQUENT_ITEMSETS[antecedent]) >= 0.5:
                expected.append(
                    (
                        antecedent,
                        item,
                        n,
                        confidence,
                        confidence * len(BASKETS) / FREQUENT_ITEMSETS[item,],
                    )
                )
    assert_rows(analysis.association_rules(itemsets, len(BASKETS), 0.5), expected)


def test_level_counts(baskets, itemsets):
    n_frequent = Counter(map(len, FREQUENT_ITEMSETS))
    n_candidates = {size: len(generate_candidates(size)) for size in range(2, 10)}
    n_candidates[1] = len(set().union(*BASKETS.values()))
    expected = [(size, n, n_frequent[size]) for size, n in n_candidates.items() if n]
    assert_rows(analysis.level_counts(itemsets, baskets), expected)


def test_candidate_support_includes_infrequent_candidates(baskets, itemsets):
    expected = [
        (
            items,
            all(pair in FREQUENT_ITEMSETS for pair in combinations(items, 2)),
            len(holders(items)),
        )
        for items in generate_candidates(3)
    ]
    assert_rows(analysis.candidates_with_support(itemsets, baskets, 3), expected)


def test_sampled_itemsets_approximate_exact_support(spark):
    all_baskets = make_skewed_sets(7, n_sets=12_000, n_elements=7)
    exact = brute_force.frequent_itemsets(all_baskets.values(), 1)
    baskets_df = make_members_df(spark, all_baskets).toDF("basket", "item")
    sampled_df = mining.sampled_itemsets(
        baskets_df, len(all_baskets), 2000, sample_size=4000
    )
    estimates = {tuple(items): estimate for items, estimate in sampled_df.collect()}
    assert {items for items, n in exact.items() if n >= 2500} <= estimates.keys()
    assert all(exact[items] >= 1500 for items in estimates)
    assert all(
        abs(estimate / exact[items] - 1) < 0.25 for items, estimate in estimates.items()
    )
    assert any(estimate != exact[items] for items, estimate in estimates.items())


def test_apriori_skips_per_basket_lookup_for_dense_items(spark, monkeypatch):
    monkeypatch.delattr(mining, "baskets_holding")
    monkeypatch.setattr("reelmine.operators.itemsets.chunks.CHUNK_ROWS", 1_000)
    # A basket contains item i if bit i of its ID is set.
    df = spark.range(1_280).selectExpr("id", "explode(sequence(0L, 4L)) AS item")
    items = SetTable.of(df.filter("getbit(id, int(item)) = 1"), "item", "id")
    subsets = ([item for item in range(5) if mask >> item & 1] for mask in range(1, 32))
    expected = [(subset, 1_280 >> len(subset)) for subset in subsets]
    assert_rows(mining.frequent_itemsets(items, 40, "apriori"), expected)
