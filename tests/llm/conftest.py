"""Fixture that forces a small test corpus through the large-corpus code paths."""

import pytest

TINY_LIMITS = {
    "texts.CHUNK_BYTES": 2_000,
    "steps.BATCH_BYTES": 3_800,
    "workers.MEMO_WORDS": 20,
    "merges.MEMO_PAIRS": 50,
    "merges.BATCH_MEMO_BITS": 4,
    "prefix_counts.MEMO_PIECES": 10,
    "language.LATTICE_CELLS": 600,
    "vector_search.BLOCK_COMPONENTS": 1_200,
    "vector_search.BATCH_COMPONENTS": 200,
    "vector_search.STEP_WORDS": 16,
    "verification.TILE_SHINGLES": 12_000,
    "verification.CROWDED_TILES": 2,
    "verification.PIVOTS": 2,
    "jaccard_join.MIN_COSTED_LENGTH": 2,
    "jaccard_join.BUCKET_SHINGLES": 5_000,
    "ngram_layout.SHARD_TOKENS": 150,
    "ngram_words.BUCKET_BYTES": 700,
    "ngram_trie.UNSUMMED_KEYS": 60,
    "packets.PORTION_KEYS": 40,
    "packets.COMPRESSED_FROM": 8,
    "terms.LISTED_TERMS": 5,
    "hash_filter.MAX_BITS": 1 << 10,
    "decontamination.ALIGNED_PAIRS": 3,
    "seeds.LISTED_PARTS": 2,
    "packing.BLOCK_ITEMS": 64,
    "packing.FAN_IN": 8,
    "divergence.SEGMENT_LEVELS": 3,
    "divergence.TEAM_SOURCES": 3,
    "divergence.BATCH_LEAVES": 20,
    "clustering.BLOCK_ROWS": 17,
    "clustering.DISTANCE_CELLS": 40,
}


@pytest.fixture(params=["within_limits", "beyond_limits"])
def any_corpus_size(request, monkeypatch):
    """Run a test with the default limits, then with tiny chunks, shards and tiles and no broadcasts."""
    if request.param == "beyond_limits":
        request.getfixturevalue("beyond_limits")
        for name, value in TINY_LIMITS.items():
            monkeypatch.setattr(f"reelmine.llm.{name}", value)
