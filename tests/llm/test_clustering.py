import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmine.llm.clustering import Block, k_means, quantise
from tests.helpers import assert_rows, make_df

EMBEDDINGS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def reference_k_means(rows, k, rounds, seed):
    def sampling_key(row):
        digest = hashlib.sha256(f"{seed}:{row[0]}".encode()).hexdigest()
        return row[0] is None, digest, row[1]

    def find_nearest_centroid(vector):
        sq_dists = [
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        ]
        return sq_dists.index(min(sq_dists)), min(sq_dists)

    centroids = [vector for _, vector in sorted(rows, key=sampling_key)[:k]]
    for _ in range(rounds):
        labels = [find_nearest_centroid(vector)[0] for _, vector in rows]
        for cluster in set(labels):
            vectors = [
                vector for (_, vector), label in zip(rows, labels) if label == cluster
            ]
            centroids[cluster] = [
                sum(column) // len(vectors) for column in zip(*vectors)
            ]
    members = [(vec_id, *find_nearest_centroid(vector)) for vec_id, vector in rows]
    sq_dists = [
        [dist for _, label, dist in members if label == i]
        for i in range(len(centroids))
    ]
    return members, [
        (i, centroids[i], len(dists), sum(dists)) for i, dists in enumerate(sq_dists)
    ]


def assert_clustering(spark, rows, invalid_rows, k, width=2):
    conflicting_cols = (
        F.lit("x").alias(name) for name in ("vector", "cluster", "lot", "a.b c")
    )
    df = make_df(spark, [*rows, *invalid_rows], EMBEDDINGS_SCHEMA).select(
        "*", *conflicting_cols
    )
    result = k_means(quantise(df, 5, scale=4), k, rounds=3, seed=7, width=width)
    quantised = [
        (vec_id, [math.floor(4 * x) for x in vector]) for vec_id, vector in rows
    ]
    expected_members, expected_clusters = reference_k_means(quantised, k, 3, 7)
    assert_rows(result.members, expected_members)
    assert_rows(result.clusters, expected_clusters)
    return expected_clusters


@pytest.mark.parametrize("width", [1, 3, 9])
def test_block_encoding_is_lossless_and_distances_are_exact(width):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-1, 1, (200, 7)) * 10**8
    centroids = rng.integers(-9, 9, (4, 7))
    block = Block(Block.encode(pa.array(range(200)), vectors, width))
    assert all(len(entries) <= 2**width for entries in block.dictionaries)
    assert np.array_equal(block.vectors(7), vectors)
    assert np.array_equal(
        block.distances(centroids), ((vectors[:, None] - centroids) ** 2).sum(2)
    )


def test_k_means_matches_reference_with_ties_and_invalid_rows(spark, any_corpus_size):
    vectors = np.random.default_rng(1).uniform(-0.7, 0.4, (150, 5)).tolist()
    rows = [
        *zip(range(-20, 130), vectors),
        (0, vectors[20]),
        (1, vectors[0]),
        (None, vectors[9]),
    ]
    invalid = [None, [], [1.0] * 4, [1.0] * 6]
    invalid += [
        [0.0, 0.0, value, 0.0, 0.0] for value in (None, math.nan, math.inf, -math.inf)
    ]
    assert_clustering(spark, rows, enumerate(invalid, 500), k=6)


def test_handles_fewer_vectors_than_k_and_empty_clusters(spark):
    rows = [(1, [0.5] * 5), (2, [0.5] * 5), (None, [-0.3] * 5), (2, [9.0] * 5)]
    clusters = assert_clustering(spark, rows, [], k=10, width=5)
    assert sorted(cluster[2] for cluster in clusters) == [0, 1, 1, 2]


def test_returns_no_clusters_without_valid_vectors(spark):
    assert assert_clustering(spark, [], [(1, None)], k=3) == []


def test_raises_if_distances_would_overflow(spark):
    with pytest.raises(Exception, match="too long"):
        k_means(quantise(make_df(spark, [(1, [1e30])], EMBEDDINGS_SCHEMA), 1, 4), 1, 1)
