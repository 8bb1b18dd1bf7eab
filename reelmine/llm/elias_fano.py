"""Compressed integer sequences that support vectorised lookups without decompression.

Each sequence is encoded as a single array of 64-bit words and read through a view of that array,
which may be backed by a memory-mapped file.
"""

from __future__ import annotations

import numpy as np

_BYTE_LOW_BITS = np.uint64(0x0101010101010101)
_BYTE_HIGH_BITS = np.uint64(0x8080808080808080)


def _build_select_table() -> np.ndarray:
    """Build a lookup table from ``8 * byte + rank`` to the position of that set bit in the byte."""
    bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    return np.argsort(1 - bits, axis=1, kind="stable").astype(np.uint8).ravel()


_SELECT_IN_BYTE = _build_select_table()


class PackedInts:
    """Bit-packed non-negative integers with a fixed width of at most 56 bits."""

    def __init__(self, words: np.ndarray):
        self.width = int(words[0])
        self._from_any_byte = np.ndarray(words.nbytes - 15, "<i8", words, 8, strides=1)

    @staticmethod
    def encode(values: np.ndarray, width: int) -> np.ndarray:
        bit_offsets = 64 + width * np.arange(len(values))
        words = np.zeros(len(values) * width // 64 + 3, "<i8")
        np.add.at(words, bit_offsets >> 6, values << (bit_offsets & 63))
        np.add.at(words, (bit_offsets >> 6) + 1, values >> 1 >> (~bit_offsets & 63))
        words[0] = width
        return words

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        return self._from_any_byte[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self.width) - 1
        )

    def search(
        self, starts: np.ndarray, ends: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the first index with a value >= the target in each sorted range, or the range end.

        All ranges are binary searched together, longest first, so the active ones form one slice.
        """
        n_steps = np.frexp(ends - starts)[1].astype(np.int8)
        order = np.argsort(-n_steps, kind="stable")
        lower = starts[order] - 1
        upper = ends[order] - 1
        targets = targets[order]
        for step in reversed(range(n_steps.max(initial=0))):
            n = np.count_nonzero(n_steps > step)
            probes = np.minimum(lower[:n] + (1 << step), upper[:n])
            lower[:n] += (probes - lower[:n]) * (self[probes] < targets[:n])
        indices = np.empty_like(lower)
        indices[order] = lower + 1
        return indices


class _SelectIndex:
    """Finds the n-th one or n-th zero of a bit vector using cumulative popcounts per word.

    Falls back to a single full scan when a query has more ranks than the vector has words.
    """

    def __init__(self, words: np.ndarray, bit: int):
        self._words = words
        self._flip = np.uint64(0 if bit else 2**64 - 1)
        counts = np.bitwise_count(words ^ self._flip)
        self._before = np.cumsum(counts, dtype=np.int64) - counts

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        if ranks.size > len(self._words):
            bits = np.unpackbits(
                (self._words ^ self._flip).view(np.uint8), bitorder="little"
            )
            return np.flatnonzero(bits.view(bool))[ranks]
        word_indices = np.searchsorted(self._before, ranks, "right") - 1
        words = self._words[word_indices] ^ self._flip
        ranks = (ranks - self._before[word_indices]).view(np.uint64)
        # Byte i of ``prefix_sums`` is the popcount of bytes 0 to i; all eight are compared at once.
        prefix_sums = (
            np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LOW_BITS
        )
        skip_mask = (
            (ranks * _BYTE_LOW_BITS | _BYTE_HIGH_BITS) - prefix_sums
        ) & _BYTE_HIGH_BITS
        shifts = np.bitwise_count(skip_mask).astype(np.uint64) << 3
        entries = (words >> shifts & 0xFF) << 3 | ranks - (
            prefix_sums << 8 >> shifts & 0xFF
        )
        return (
            (word_indices << 6)
            + shifts.view(np.int64)
            + _SELECT_IN_BYTE[entries.view(np.int64)]
        )


class EliasFano:
    """A non-decreasing sequence stored in about ``2 + log2(max_value / length)`` bits per value.

    The low bits of each value are bit-packed. The high bits are unary coded: value ``i`` sets the
    bit at ``high + i``, so zeros delimit buckets of values with the same high bits.
    """

    def __init__(self, words: np.ndarray):
        self._largest, n_high_words = map(int, words[:2])
        high = words[2 : 2 + n_high_words].view(np.uint64)
        self._nth_one = _SelectIndex(high, 1)
        self._nth_zero = _SelectIndex(high, 0)
        self._low = PackedInts(words[2 + n_high_words :])

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        max_value = int(values.max(initial=0))
        width = max(0, (max_value // max(1, len(values))).bit_length() - 1)
        bits = np.zeros((len(values) + (max_value >> width) + 65) // 64 * 64, bool)
        bits[(values >> width) + np.arange(len(values))] = True
        high = np.packbits(bits, bitorder="little").view("<i8")
        low = PackedInts.encode(values & ((1 << width) - 1), width)
        return np.concatenate([[max_value, len(high)], high, low])

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._nth_one(indices) - indices) << self._low.width | self._low[
            indices
        ]

    def successor(
        self,
        targets: np.ndarray,
        starts: np.ndarray | int = 0,
        ends: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        The search is limited to the index range ``[starts, ends)``.
        """
        targets = np.minimum(targets, self._largest + 1)
        high = targets >> self._low.width
        low = targets & ((1 << self._low.width) - 1)
        prev_last, bucket_end = (
            self._nth_zero(np.stack([np.maximum(high - 1, 0), high])) - high
        )
        bucket_start, bucket_end = np.clip(
            [np.where(high > 0, prev_last + 1, 0), bucket_end], starts, ends
        )
        indices = self._low.search(bucket_start, bucket_end, low)
        return indices, (indices < bucket_end) & (self._low[indices] == low)
