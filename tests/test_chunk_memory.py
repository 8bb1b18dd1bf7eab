"""Test that a worker releases memory after scanning basket chunks."""

from reelmine.operators.itemsets import chunks
from tests.helpers import make_df
from tests.litter import GARBAGE_MB, patch_with_memory_probe


def test_worker_releases_memory_after_chunk_scan(spark, monkeypatch):
    get_retained_mb = patch_with_memory_probe(
        spark, monkeypatch, chunks, "_unpack_slab"
    )
    baskets_df = make_df(spark, [(7, 1), (7, 2), (8, 1)], "basket BIGINT, item BIGINT")
    candidates_df = make_df(spark, [([1, 2],)], "items ARRAY<BIGINT>")
    matches_df = chunks.locate_in_chunks(baskets_df, 3, candidates_df, 1)
    assert [row.basket for row in matches_df.collect()] == [7]
    assert get_retained_mb() < GARBAGE_MB / 2
