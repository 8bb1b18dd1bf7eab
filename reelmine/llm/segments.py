"""Pigeonhole signatures for Jaccard joins (Deng, Li, Wen and Feng, 2015).

Sets are grouped into size bands, and each band hash-partitions the universe into its own number of
segments. Two similar sets differ in at most ``d`` elements and are compared in the larger set's
band. If each segment gets an allowance of 0, 1 or 2, summing to ``d + 1``, then in some segment the
sets differ by less than its allowance: their subsets are either equal or one deletion apart.

A set is indexed in its own band by its subsets and their 1-deletion variants (the subset with one
element removed). It probes that band, and the next if a match can be that large, using the
lowest-cost allocation of allowances.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from reelmine.functions.hashing import splitmix64_hash
from reelmine.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

# Minimum ratio between the upper size bounds of consecutive bands.
BAND_RATIO = Fraction(7, 5)
# Segments per unit of allowance. The extra segments let a set skip its most frequent subsets.
SEGMENT_SURPLUS = 1.25
# Salt that separates the posting lists of 1-deletion variants from those of full subsets.
_SHORTENED = np.uint64(0x9E3779B97F4A7C15)


class SizeBands:
    """Set-size bands for a given Jaccard threshold."""

    def __init__(self, threshold: Fraction):
        self._shared, self._all = threshold.as_integer_ratio()
        upper_bounds = [4]
        while upper_bounds[-1] < 2**32:
            upper_bounds.append(
                int(upper_bounds[-1] * max(BAND_RATIO, 1 / threshold)) + 1
            )
        self._tops = np.array(upper_bounds)
        max_allowances = self._allowance(self._tops, self._tops)
        self.n_segments = (SEGMENT_SURPLUS * max_allowances).astype(np.int64) + 2

    def _allowance(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance of similar sets plus 1, or 0 if they must be equal."""
        max_distance = (
            (self._all - self._shared)
            * (sizes + other_sizes)
            // (self._all + self._shared)
        )
        return max_distance + (max_distance > 0)

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._tops, sizes)

    def allowances(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's total allowance in its own band and in the next band."""
        bounds = self._tops[self.of(sizes)]
        max_sizes = sizes * self._all // self._shared
        own_allowance = self._allowance(sizes, np.minimum(bounds, max_sizes))
        return np.column_stack(
            [
                own_allowance,
                np.where(max_sizes > bounds, self._allowance(sizes, max_sizes), 0),
            ]
        )


@dataclass(frozen=True)
class PostingListLengths:
    """Lengths of the long posting lists, sorted by signature. Other lists are treated as empty."""

    signatures: np.ndarray
    lengths: np.ndarray

    def of(self, signatures: np.ndarray) -> np.ndarray:
        if not len(self.signatures):
            return np.zeros(len(signatures))
        keys = signatures.view(np.int64)
        indices = np.minimum(
            np.searchsorted(self.signatures, keys), len(self.signatures) - 1
        )
        return np.where(self.signatures[indices] == keys, self.lengths[indices], 0.0)


class Subsets:
    """A batch of sets of sorted hashes, segmented for their own band and optionally the next.

    A subset's signature is the sum of its hashes plus a hash of its segment, so deleting an element
    is a subtraction. Methods return signatures along with the index of their source set.
    """

    def __init__(
        self,
        bands: SizeBands,
        hashes: np.ndarray,
        offsets: np.ndarray,
        both_bands: bool,
    ):
        sizes = np.diff(offsets)
        allowances = bands.allowances(sizes)[:, : 1 + both_bands]
        set_ids, band_offsets = np.nonzero(allowances)
        band = bands.of(sizes)[set_ids] + band_offsets
        self._allowances = allowances[set_ids, band_offsets]
        self._cuts = lengths_to_offsets(bands.n_segments[band])
        self._cut_of = offsets_to_row_indices(self._cuts)
        self._sets, self._above = set_ids[self._cut_of], band_offsets[self._cut_of]

        self._elements = hashes[concat_ranges(offsets[set_ids], sizes[set_ids])]
        high_bits = (self._elements >> 33).view(np.int64)
        segments = high_bits * np.repeat(bands.n_segments[band], sizes[set_ids]) >> 31
        self._subset_of = np.repeat(self._cuts[:-1], sizes[set_ids]) + segments
        self._sizes = np.bincount(self._subset_of, minlength=self._cuts[-1])
        prefix_sums = np.append(np.uint64(0), np.cumsum(self._elements))[
            lengths_to_offsets(self._sizes)
        ]
        segment_keys = concat_ranges((band + 1) << 40, np.diff(self._cuts))
        self._signatures = np.diff(prefix_sums) + splitmix64_hash(
            segment_keys.view(np.uint64)
        )

    def _shortened(self) -> np.ndarray:
        return self._signatures[self._subset_of] - self._elements

    def occupied(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-empty subsets. The third array is 1 for subsets in the next band."""
        non_empty = self._sizes > 0
        return (
            self._signatures[non_empty].view(np.int64),
            self._sets[non_empty],
            self._above[non_empty],
        )

    def index_entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return index entries for every subset and its 1-deletion variants."""
        signatures = np.append(self._signatures, self._shortened() ^ _SHORTENED)
        return signatures.view(np.int64), np.append(
            self._sets, self._sets[self._subset_of]
        )

    def probes(self, lengths: PostingListLengths) -> tuple[np.ndarray, np.ndarray]:
        """Return the signatures to probe, allocating allowances to scan the fewest postings.

        A segment's first unit of allowance probes one posting list. Its second probes the lists
        at distance one and is never assigned a lower cost, so greedily selecting the cheapest
        units gives a valid allocation.
        """
        deletions = self._shortened()
        n_subsets = len(self._sizes)
        first_cost = lengths.of(self._signatures) + 1 / (1 + self._sizes)
        deletion_cost = np.bincount(
            self._subset_of, 1 + lengths.of(deletions), n_subsets
        )
        second_cost = 1 + np.maximum(
            first_cost, deletion_cost + lengths.of(self._signatures ^ _SHORTENED)
        )
        cost_order = np.lexsort(
            (np.append(first_cost, second_cost), np.tile(self._cut_of, 2))
        )
        selected = np.zeros(2 * n_subsets, bool)
        selected[cost_order[concat_ranges(2 * self._cuts[:-1], self._allowances)]] = (
            True
        )
        exact_mask, fuzzy_mask = selected.reshape(2, -1)
        deletion_mask = fuzzy_mask[self._subset_of]
        full_subsets = self._signatures
        signatures = (
            full_subsets[exact_mask],
            full_subsets[fuzzy_mask] ^ _SHORTENED,
            deletions[deletion_mask],
        )
        set_ids = (
            self._sets[exact_mask],
            self._sets[fuzzy_mask],
            self._sets[self._subset_of[deletion_mask]],
        )
        return np.concatenate(signatures).view(np.int64), np.concatenate(set_ids)
