import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelmine.llm.sharding import (
    jump_hash,
    build_shard_manifest,
    find_shard_moves,
    assign_shard,
    write_shards,
)
from tests.helpers import EXTREME_IDS, assert_rows, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df


def sequential_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2.0**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("n_shards", [1, 2, 3, 24, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, n_shards):
    rng = random.Random(n_shards)
    keys = EXTREME_IDS + [rng.randrange(-(2**63), 2**63) for _ in range(500)]
    keys_df = make_df(spark, [(key,) for key in [None, *keys]], "key BIGINT")
    expected = [
        (None, 0),
        *((key, sequential_jump_hash(key, n_shards)) for key in keys),
    ]
    assert_rows(keys_df.select("key", jump_hash(F.col("key"), n_shards)), expected)


def test_resharding_moves_proportional_share_to_new_shards_only(spark):
    moves = find_shard_moves(spark.range(30_000).toDF("doc_id"), 24, 30).collect()
    moves_per_shard = Counter(move.new_shard for move in moves)
    assert set(moves_per_shard) == set(range(24, 30))
    assert all(850 < count < 1150 for count in moves_per_shard.values())


def test_manifest_assigns_slot_and_offset_to_every_row(spark, any_size):
    rows = [
        (None, "no id"),
        *[(-1, "again")] * 3,
        *enumerate([*EDGE_CASE_TEXTS * 5, "x" * 1_000_000]),
    ]
    docs_df = make_documents_df(spark, rows[::-1])
    shards = dict(docs_df.select("doc_id", assign_shard("doc_id", 3)).collect())
    expected = []
    slots = Counter()
    offsets = Counter()
    for doc_id, text in rows:
        content = (text or "").encode()
        shard = shards[doc_id]
        size = len(content) + 8
        expected.append(
            (doc_id, size, zlib.crc32(content), shard, slots[shard], offsets[shard])
        )
        slots[shard] += 1
        offsets[shard] += size
    assert_rows(build_shard_manifest(docs_df, 3), expected)
    assert_rows(build_shard_manifest(make_documents_df(spark, []), 3), [])


def test_writes_rows_to_assigned_shards(spark, tmp_path):
    docs_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    write_shards(docs_df, f"{tmp_path}/shards", 4)
    written_df = spark.read.parquet(f"{tmp_path}/shards").select(
        "doc_id", "text", "shard"
    )
    assert_rows(
        written_df,
        docs_df.select("doc_id", "text", assign_shard("doc_id", 4)).collect(),
    )
