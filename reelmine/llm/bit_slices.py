"""Bit-sliced index arithmetic (Rinfret, O'Neil and O'Neil, 2001).

A column of non-negative integers is stored as one bitmap per bit position, least significant
first, so each machine word holds one bit from each of 64 rows. The first array axis indexes slices
and the last indexes bitmap words; any axes in between index columns processed as a batch.
"""

from __future__ import annotations

import numpy as np


def to_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    words = np.zeros((*bits.shape[:-1], -(-bits.shape[-1] // 64)), "<u8")
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


def to_bit_slices(values: np.ndarray) -> np.ndarray:
    """Convert unsigned integers, with rows along the last axis, to bit slices."""
    n_slices = max(1, int(values.max()).bit_length())
    return np.stack(
        [to_bitmaps((values >> bit & 1).astype(bool)) for bit in range(n_slices)]
    )


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced arrays of equal shape by ripple carry; the result has one extra slice."""
    total = np.empty((len(left) + 1, *left.shape[1:]), left.dtype)
    np.bitwise_xor(left, right, out=total[:-1])
    carry = np.bitwise_and(left[0], right[0], out=total[-1])
    for bit in range(1, len(left)):
        propagated_carry = carry & total[bit]
        total[bit] ^= carry
        np.bitwise_and(left[bit], right[bit], out=carry)
        carry |= propagated_carry
    return total


def multiply_slices(slices: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each ``slices[:, i]`` by the unsigned ``factors[i]`` using shift-and-add."""
    n_bits = int(factors.max()).bit_length()
    product = np.zeros((len(slices) + n_bits, *slices.shape[1:]), slices.dtype)
    for bit in range(n_bits):
        columns = np.flatnonzero(factors >> bit & 1)
        upper_slices = product[bit : bit + len(slices) + 1]
        upper_slices[:, columns] = add(
            upper_slices[:-1].take(columns, 1), slices.take(columns, 1)
        )
    return product


def sum_slices(terms: np.ndarray) -> np.ndarray:
    """Sum over the second axis using an adder tree."""
    while (n_terms := terms.shape[1]) > 1:
        if n_terms % 2:
            terms = np.concatenate([terms, np.zeros_like(terms[:, :1])], axis=1)
        terms = add(*np.split(terms, 2, axis=1))
        if not terms[-1].any():
            terms = terms[:-1]
    return terms[:, 0]


def top_k_rows(
    slices: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``column, row`` indices of the ``k`` largest eligible values in each column.

    Slices are scanned from the most significant bit down. At each step a row is selected,
    eliminated or still tied at the cutoff. Rows still tied after the last slice have equal values
    and fill the remaining slots in ascending row order.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bit_slice in slices[::-1]:
        candidates = selected | tied & bit_slice
        within_limit = np.bitwise_count(candidates).sum(-1, keepdims=True) <= k
        selected = np.where(within_limit, candidates, selected)
        tied = tied & np.where(within_limit, ~bit_slice, bit_slice)
    remaining_slots = k - np.bitwise_count(selected).sum(-1, dtype=np.int64)
    (cols, rows), (tied_cols, tied_rows) = _set_bit_positions(
        selected
    ), _set_bit_positions(tied)
    tie_rank = np.arange(len(tied_cols)) - np.searchsorted(tied_cols, tied_cols)
    in_top_k = tie_rank < remaining_slots[tied_cols]
    return np.append(cols, tied_cols[in_top_k]), np.append(rows, tied_rows[in_top_k])


def _set_bit_positions(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    columns, words = np.nonzero(bitmaps)
    bits = np.flatnonzero(
        np.unpackbits(bitmaps[columns, words].view(np.uint8), bitorder="little")
    )
    return columns[bits >> 6], words[bits >> 6] << 6 | bits & 63


def read_rows(
    slices: np.ndarray, columns: np.ndarray, rows: np.ndarray, dtype: type
) -> np.ndarray:
    """Decode values at the given indices as ``np.int64``, or ``object`` for arbitrary precision."""
    bits = slices[:, columns, rows >> 6] >> (rows & 63).astype(np.uint64) & 1
    return np.array([1 << bit for bit in range(len(slices))], dtype) @ bits.astype(
        dtype
    )
