"""Word ids and n-gram shard assignment for a trigram model.

Every training word has a unique id. Ids are assigned in descending order of count, so the short
list of distinct counts is enough to derive any id's probability and shard.

N-grams are sharded by their previous word. A word too frequent for one shard is a skewed key and is
*spread* over several by salting: its trigrams are salted with the word before it, and its bigrams
with the word after it.

Shards are built and queried in a few *waves*: ranges of previous words with equal shares of the
tokens. Each shard belongs to a single wave, so only one wave's n-grams are shuffled at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.hashing import splitmix64_hash
from reelmine.llm.arrays import lengths_to_offsets
from reelmine.llm.ngram_trie import ANY_WORD, FIRST_FREE_ID

# Ids below this limit get their frequency tier from a lookup table. The rest use binary search.
TABLED_IDS = 1 << 20
# Target training tokens per shard. A shard without spread words has at most twice as many.
SHARD_TOKENS = 1_000_000
# Maximum number of waves, and the minimum number of shards that justifies a separate wave.
WAVES = 2
SHARDS_PER_WAVE = 8

UNKNOWN_ID, _BEGIN_ID, FIRST_WORD_ID = range(FIRST_FREE_ID, FIRST_FREE_ID + 3)


class ShardLayout:
    """Maps word ids to unigram probabilities and shards, using the row from `describe_layout`."""

    def __init__(self, metadata: pa.Table):
        n_texts, self.n_buckets, self._shard_tokens, self._wave_tokens = (
            metadata[name][0].as_py()
            for name in ("n_texts", "n_buckets", "shard_tokens", "wave_tokens")
        )
        tiers = pa.Table.from_struct_array(metadata["tiers"][0].values)

        # A tier is a range of ids with the same count. The first two tiers hold the reserved ids.
        tiers = tiers.sort_by([("n", "descending")])
        counts = tiers["n"].to_numpy()
        sizes = tiers["n_words"].to_numpy()
        self.n_tokens = int(counts @ sizes)
        denominator = self.n_tokens + 0.5 * (int(sizes.sum()) + 1)
        self._counts = np.r_[0, n_texts, counts]
        sizes = np.r_[_BEGIN_ID, 1, sizes]
        self._first_ids, self._tokens_before = lengths_to_offsets(
            sizes
        ), lengths_to_offsets(self._counts * sizes)
        self._unigrams = (self._counts + 0.5) / denominator
        self._n_shards = np.maximum(1, -(-self._counts // self._shard_tokens))
        self.n_ids = int(self._first_ids[-1])
        lookup_sizes = np.diff(np.minimum(self._first_ids, TABLED_IDS))
        self._low_tiers = np.arange(len(lookup_sizes), dtype=np.int32).repeat(
            lookup_sizes
        )

    def _search_tiers(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._first_ids, ids, "right") - 1

    def _tiers(self, ids: np.ndarray) -> np.ndarray:
        tiers = self._low_tiers.take(ids, mode="clip")
        misses = np.flatnonzero(ids >= len(self._low_tiers))
        tiers[misses] = self._search_tiers(ids[misses])
        return tiers

    def unigrams(self, ids: np.ndarray) -> np.ndarray:
        return self._unigrams.take(self._tiers(ids))

    def log_unigrams(self, ids: np.ndarray) -> np.ndarray:
        return np.log10(self._unigrams).take(self._tiers(ids))

    def is_spread(self, ids: np.ndarray) -> np.ndarray:
        return (self._n_shards > 1).take(self._tiers(ids))

    def any_spread(self, wave: range) -> bool:
        first_tier, last_tier = self._search_tiers(np.array([wave[0], wave[-1]]))
        return bool(self._n_shards[first_tier : last_tier + 1].max() > 1)

    def _tokens_below(self, ids: np.ndarray, tiers: np.ndarray) -> np.ndarray:
        offsets_in_tier = (ids - self._first_ids.take(tiers)) * self._counts.take(tiers)
        return self._tokens_before.take(tiers) + offsets_in_tier

    def waves(self) -> list[range]:
        """Return the range of previous-word ids for each wave. An empty model has no waves."""

        def get_wave(word_id: int) -> int:
            return (
                self._tokens_below(word_id, self._search_tiers(word_id))
                // self._wave_tokens
            )

        ids = range(self.n_ids)
        n_waves = -(-self._tokens_before[-1] // self._wave_tokens)
        start_ids = {
            bisect_left(ids, wave, _BEGIN_ID, key=get_wave) for wave in range(n_waves)
        }
        return list(starmap(range, pairwise(sorted({*start_ids, self.n_ids}))))

    def spans(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard and the shard count for each previous word."""
        tiers = self._tiers(ids)
        offsets = self._tokens_below(ids, tiers)
        return (
            offsets // self._shard_tokens + offsets // self._wave_tokens,
            self._n_shards.take(tiers),
        )

    def shards(self, keys: np.ndarray) -> np.ndarray:
        shards, n_shards = self.spans(keys[0])
        skewed = np.flatnonzero(n_shards > 1)
        prev_word, prev2_word, word = keys.take(skewed, 1)
        pairs = (prev_word << 32) + np.where(prev2_word == ANY_WORD, word, prev2_word)
        shards[skewed] += (
            splitmix64_hash(pairs.view(np.uint64)).view(np.int64) % n_shards[skewed]
        )
        return shards


def build_trigram_keys(
    ids: np.ndarray, offsets: np.ndarray, wave: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return trigram keys for tokens whose previous word is in ``wave``, and per-text offsets."""
    prev_ids = np.roll(ids, 1)
    prev_ids[offsets[:-1]] = _BEGIN_ID
    positions = np.flatnonzero((prev_ids >= wave.start) & (prev_ids < wave.stop))
    keys = np.stack([prev_ids[positions], prev_ids[positions - 1], ids[positions]])
    keys[1, keys[0] == _BEGIN_ID] = _BEGIN_ID
    return keys, np.searchsorted(positions, offsets)


def describe_layout(words_df: DataFrame, n_texts: int, n_buckets: int) -> DataFrame:
    """Return the layout metadata as one row, with fewer than ``sqrt(2 * n_tokens)`` tiers."""
    wave_size_sql = f"(coalesce(sum(n * n_words), 0) + {n_texts}) DIV {WAVES} + 1"
    return (
        words_df.groupBy("n")
        .agg(F.sum("n_keys").alias("n_words"))
        .selectExpr(
            "collect_list(struct(n, n_words)) AS tiers",
            f"{n_texts}L AS n_texts",
            f"{n_buckets}L AS n_buckets",
            f"{SHARD_TOKENS}L AS shard_tokens",
            f"greatest({wave_size_sql}, {SHARDS_PER_WAVE * SHARD_TOKENS}) AS wave_tokens",
        )
    )
