"""A Bloom filter of 64-bit hashes, built with Spark and queried in tasks with NumPy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_HASH = 256
# The filter is broadcast, so it is capped at 32 MB. Beyond that the false positive rate increases.
MAX_BITS = 1 << 28

_PROBE_SHIFTS = (0, 18, 36)


class HashFilter:
    """A Bloom filter over a materialised single-column DataFrame of hashes."""

    def __init__(self, hashes: DataFrame):
        n_bits = min(
            MAX_BITS, 64 << (hashes.count() * BITS_PER_HASH // 64).bit_length()
        )
        probes = (
            F.shiftright(hashes[0], shift).bitwiseAND(n_bits - 1)
            for shift in _PROBE_SHIFTS
        )
        nonzero_words = (
            hashes.select(F.explode(F.array(*probes)).alias("bit"))
            .groupBy(F.expr("bit >> 6 AS place"))
            .agg(F.expr("bit_or(1L << int(bit & 63)) AS word"))
            .toArrow()
        )
        words = np.zeros(n_bits // 64, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
        self._words = hashes.sparkSession.sparkContext.broadcast(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the sorted indices of matching hashes, which may include false positives."""
        words = self._words.value
        indices = np.arange(len(hashes))
        for shift in _PROBE_SHIFTS:
            bits = hashes.view(np.int64)[indices] >> shift & (64 * len(words) - 1)
            indices = indices[words[bits >> 6] >> (bits & 63) & 1 == 1]
        return indices
