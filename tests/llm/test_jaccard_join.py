import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmine.llm import jaccard_join
from reelmine.llm.jaccard_join import (
    find_duplicate_classes,
    drop_near_duplicates,
    find_similar_class_pairs,
    find_similarity_groups,
)
from reelmine.llm.segments import SizeBands, PostingListLengths, Subsets
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_text


def make_shingles(text, n):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def compare_all_pairs(rows, n, threshold):
    sets = {doc_id: make_shingles(text, n) for doc_id, text in rows}
    classes = {
        doc_id: (
            min(other_id for other_id in sets if sets[other_id] == shingles)
            if shingles
            else doc_id
        )
        for doc_id, shingles in sets.items()
    }
    similar_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(set(classes.values())), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(sets[a] | sets[b])
    ]
    components = dict(classes)
    for a, b, _ in similar_pairs:
        new_root, old_root = sorted([components[a], components[b]])
        components = {
            doc_id: new_root if root == old_root else root
            for doc_id, root in components.items()
        }
    return [
        (doc_id, len(sets[doc_id]), components[doc_id], classes[doc_id])
        for doc_id, _ in rows
    ], similar_pairs


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"edit{rng.random()}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_corpus(seed):
    """Build near duplicates of varied length, a similarity chain, a dense cluster, shared headers and edge cases."""
    rng = random.Random(seed)
    texts = [*EDGE_CASE_TEXTS * 2, "ONE", "ärger", "Ärger"]
    for cluster_id, n_words in enumerate([3, 6, 9, 12, 20, 35, 60, 150, 400, 3_000]):
        base = make_text(cluster_id, n_words)
        texts += [
            apply_random_edits(base, rng, rng.randrange(2 + n_words // 25))
            for _ in range(5)
        ]
        texts += [base.upper(), f"{base} more", f"{base} and more"]
    chain = make_text(50, 300).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 200, 7)]
    texts += [
        apply_random_edits(make_text(60, 120), rng, rng.randrange(5)) for _ in range(60)
    ]
    texts += [f"{make_text(70, 40)} {make_text(100 + n, n)}" for n in range(25)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20)]
)
def test_similar_sets_share_a_signature_regardless_of_probe_costs(threshold):
    rng = np.random.default_rng(0)
    bands = SizeBands(threshold)
    for union_size in [*range(7, 200), 1_000, 5_000]:
        elements = rng.integers(0, 2**64, union_size, np.uint64)
        n_differing = int(union_size * (1 - threshold))
        n_exclusive = rng.integers(n_differing // 2 + 1)
        smaller = np.sort(elements[: union_size - n_differing + n_exclusive])
        larger = np.sort(elements[n_exclusive:])
        probe_side = Subsets(
            bands, smaller, np.array([0, len(smaller)]), both_bands=True
        )
        index_side = Subsets(
            bands, larger, np.array([0, len(larger)]), both_bands=False
        )
        # Give every shared subset a long posting list to force the use of deletion probes.
        signatures = np.sort(index_side.index_entries()[0])
        probes = probe_side.probes(
            PostingListLengths(signatures, rng.integers(100, 1_000, len(signatures)))
        )[0]
        assert np.isin(probes, signatures).any()


@pytest.mark.parametrize("n, threshold", [(4, 0.85), (5, 0.8)])
def test_groups_match_all_pairs_comparison(spark, any_corpus_size, n, threshold):
    rows = make_corpus(n)
    rows += rows[::20]
    groups = find_similarity_groups(make_documents_df(spark, rows), n, threshold)
    assert_rows(groups, compare_all_pairs(rows, n, threshold)[0])


def test_finds_all_similar_class_pairs(spark, any_corpus_size):
    rows = make_corpus(1)
    groups, similar_pairs = compare_all_pairs(rows, 2, 0.6)
    assert_rows(
        find_similar_class_pairs(make_documents_df(spark, rows), 2, 0.6), similar_pairs
    )
    assert_rows(
        find_duplicate_classes(make_documents_df(spark, rows), 2),
        [(a, n, label) for a, n, _, label in groups],
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = make_text(1, 100)
    long_text = make_text(2, 200_000)
    expected = [
        (1, text),
        (5, None),
        (6, None),
        (7, long_text),
        (None, text),
        (None, text),
    ]
    duplicates = [
        (1, text),
        (2, f"{text} again"),
        (3, text.upper()),
        (8, f"Read this: {long_text}"),
    ]
    deduplicated = drop_near_duplicates(make_documents_df(spark, duplicates + expected))
    assert_rows(deduplicated, make_documents_df(spark, expected).collect())


@pytest.mark.parametrize("own_words", [40, 20])
def test_shared_boilerplate_alone_produces_no_candidate_pairs(spark, own_words):
    def count_comparisons(n_docs, n_near_duplicates):
        texts = [
            " ".join(
                [
                    make_text(0, 160),
                    *(f"d{n}x{position}" for position in range(own_words)),
                ]
            )
            for n in range(n_docs)
        ]
        docs = make_documents_df(
            spark,
            enumerate(texts + [f"{text} too" for text in texts[:n_near_duplicates]]),
        )
        candidate_groups = jaccard_join._candidates(docs, 4, Fraction(17, 20))[
            1
        ].groupBy("team")
        pair_counts = candidate_groups.agg(
            F.expr("count_if(probes) * count_if(indexed)")
        )
        return sum(n for _, n in pair_counts.collect())

    assert count_comparisons(2_000, 0) == 0
    assert 0 < count_comparisons(4_000, 1) <= 2.2 * count_comparisons(2_000, 1)


def test_keeps_pairs_exactly_at_threshold(spark):
    def make_words(prefix, n_words):
        return " ".join(f"{prefix}x{position}" for position in range(n_words))

    rows = [
        (
            100 * pair_id + n_unique,
            f"{make_words(pair_id, 28)} {make_words(f'{pair_id}own{n_unique}', n_unique)}",
        )
        for pair_id, pair in enumerate([(3, 4), (0, 7), (0, 8), (4, 5), (1, 6), (2, 6)])
        for n_unique in pair
    ]
    groups, similar_pairs = compare_all_pairs(rows, 1, 0.8)
    assert [similarity for _, _, similarity in similar_pairs] == [0.8] * 3
    assert_rows(find_similarity_groups(make_documents_df(spark, rows), 1, 0.8), groups)


def test_keeps_greatest_row_when_id_and_text_tie(spark):
    rows = [
        (1, "same", "b"),
        (1, "same", "c"),
        (1, "same", "a"),
        (1, "less", "z"),
        (2, "x", None),
    ]
    for input_rows in (rows, rows[::-1]):
        docs = make_df(spark, input_rows, "doc_id BIGINT, text STRING, source STRING")
        assert_rows(drop_near_duplicates(docs), [rows[1], rows[4]])


def test_empty_input(spark):
    assert_rows(find_similarity_groups(make_documents_df(spark, [])), [])
