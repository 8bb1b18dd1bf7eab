"""Batched Smith-Waterman local alignment of word sequences."""

from __future__ import annotations

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


def align(
    items: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the score and passage start and end offsets of each pair's best local alignment.

    Ties are broken by earliest end offset. Rows may be right-padded with values that never match.

    Each DP cell packs its score into the high bits and its start offset into the low bits, so no
    traceback is needed. Gaps along the passage are computed with a cumulative maximum, so the only
    loop is over item words.
    """
    n_pairs = len(passages)
    n_columns = passages.shape[1] + 1
    shift = n_columns.bit_length()
    initial_cells = np.arange(n_columns, dtype=np.int32)
    gap_costs = -GAP * initial_cells << shift
    cells = np.tile(initial_cells, (n_pairs, 1))
    rows = np.arange(n_pairs)
    best, ends = np.zeros((2, n_pairs), np.int64)
    for words in items.T:
        match_bonus = (passages == words[:, None]) * np.int32(
            (MATCH - MISMATCH) << shift
        )
        diagonal = cells[:, :-1] + match_bonus + (MISMATCH << shift)
        cells = np.maximum(cells + (GAP << shift), initial_cells)
        np.maximum(cells[:, 1:], diagonal, out=cells[:, 1:])
        cells = np.maximum.accumulate(cells + gap_costs, axis=1) - gap_costs
        cols = (cells >> shift).argmax(1)
        is_better = (cells[rows, cols] >> shift) + (cols < ends) > best >> shift
        best = np.where(is_better, cells[rows, cols], best)
        ends = np.where(is_better, cols, ends)
    return best >> shift, best & ((1 << shift) - 1), ends
