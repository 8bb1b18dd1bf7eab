import math
import random

import numpy as np
import pytest

from reelmine.llm import bit_slices
from reelmine.llm.vector_search import BitSlicedIndex
from tests.helpers import assert_rows, make_df

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, block STRING, score STRING"


def search_brute_force(rows, queries, k):
    def quantize_valid_vectors(vector_rows):
        return {
            vec_id: [math.floor(64 * x) for x in vector]
            for vec_id, vector in vector_rows
            if None not in (vec_id, vector)
            and all(x is not None and abs(x) < 2**56 for x in vector)
        }

    expected = []
    for query_id, query in quantize_valid_vectors(queries).items():
        scores = [
            (
                -max(
                    -(2**63), min(2**63 - 1, sum(a * b for a, b in zip(query, vector)))
                ),
                vec_id,
            )
            for vec_id, vector in quantize_valid_vectors(rows).items()
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], 1)
        expected += [
            (query_id, rank, vec_id, -neg_score) for rank, (neg_score, vec_id) in top_k
        ]
    return expected


def search(spark, rows, queries, k):
    index = BitSlicedIndex.build(make_df(spark, rows, VECTORS_SCHEMA))
    return index.search(make_df(spark, queries, VECTORS_SCHEMA), k)


def test_bit_sliced_arithmetic_matches_integer_arithmetic():
    rng = np.random.default_rng(0)
    values = rng.integers(0, 1000, (5, 130))
    factors = np.array([0, 1, 6, 255, 1000])
    products = bit_slices.multiply_slices(bit_slices.to_bit_slices(values), factors)
    total = bit_slices.sum_slices(products[:, :, None])
    actual = bit_slices.read_rows(total, np.zeros(130, int), np.arange(130), np.int64)
    assert actual.tolist() == (factors @ values).tolist()


@pytest.mark.parametrize("k", [1, 20, 1_000])
def test_search_matches_brute_force(spark, any_corpus_size, k):
    rng = random.Random(k)
    rows = [(3 * n - 90, [rng.gauss(0, 0.2) for _ in range(13)]) for n in range(200)]
    rows += [(1_000 + n, rows[0][1]) for n in range(100)]
    edge_cases = [
        None,
        [],
        [0.0] * 13,
        [0.5],
        [0.1] * 15,
        [1.0, None],
        [math.nan],
        [math.inf],
        [1e30],
    ]
    rows += [*enumerate(edge_cases, 2_000), (None, [1.0]), rows[5], rows[5]]
    queries = rows[::10] + rows[-12:]
    assert_rows(search(spark, rows, queries, k), search_brute_force(rows, queries, k))


def test_search_is_exact_for_large_vector_components(spark):
    rows = [(0, [1e7, -3.0]), (1, [1e7 + 1, 2.0]), (2, [-1e15, 0.25]), (3, [0.5, 1e12])]
    assert_rows(search(spark, rows, rows, 3), search_brute_force(rows, rows, 3))


@pytest.mark.parametrize(
    "rows, queries", [([], [(1, [1.0])]), ([(1, [1.0])], []), ([(1, [])], [(1, [])])]
)
def test_empty_inputs_return_no_results(spark, rows, queries):
    assert_rows(search(spark, rows, queries, 5), [])
