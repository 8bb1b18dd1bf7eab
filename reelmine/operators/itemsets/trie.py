"""Task-local prefix trie for matching itemsets to baskets, intersecting shared prefixes once."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class BasketBitmaps(NamedTuple):
    """Bitmap index for a batch of baskets: distinct items, one bitmap per item, and basket ids."""

    items: pa.Array
    bitmaps: np.ndarray
    basket_ids: pa.Array | None = None

    def rows_of(self, items: pa.Array) -> np.ndarray:
        """Return each item's row index in `bitmaps`, or -1 if the item is absent."""
        return pc.index_in(items, self.items).fill_null(-1).to_numpy()


class _TrieLevel(NamedTuple):
    """Each node's parent and item, plus the itemsets ending at this level and their end nodes."""

    parents: np.ndarray
    items: np.ndarray
    sets: np.ndarray
    ends: np.ndarray


class PrefixTrie:
    """Trie of non-empty item lists, in which common prefixes share nodes."""

    def __init__(self, itemsets: pa.Array):
        encoded = itemsets.flatten().dictionary_encode()
        sizes = itemsets.value_lengths().to_numpy()
        self._items = encoded.dictionary
        codes = encoded.indices.to_numpy()
        self._levels: list[_TrieLevel] = []
        rows = np.arange(len(itemsets))
        nodes = np.zeros(len(itemsets), np.int64)
        offsets = np.cumsum(sizes) - sizes
        while len(rows):
            edge_keys = (
                nodes * len(self._items) + codes[offsets[rows] + len(self._levels)]
            )
            edge_keys, nodes = np.unique(edge_keys, return_inverse=True)
            is_terminal = sizes[rows] == len(self._levels) + 1
            parents, items = np.divmod(edge_keys, len(self._items))
            self._levels.append(
                _TrieLevel(parents, items, rows[is_terminal], nodes[is_terminal])
            )
            rows = rows[~is_terminal]
            nodes = nodes[~is_terminal]
        self.n_nodes = sum(len(level.items) for level in self._levels)

    def holders(
        self, baskets: BasketBitmaps
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each size, yield the indices of itemsets found in any basket and their bitmaps.

        Each node costs one bitwise AND. Subtrees of nodes that match no basket are pruned.
        """
        item_rows = baskets.rows_of(self._items)
        node_rows = np.zeros(1, np.int64)
        node_bitmaps = ~np.zeros((1, baskets.bitmaps.shape[1]), np.uint64)
        for level in self._levels:
            parents = node_rows[level.parents]
            items = item_rows[level.items]
            nodes = np.flatnonzero((parents >= 0) & (items >= 0))
            node_bitmaps = node_bitmaps[parents[nodes]] & baskets.bitmaps[items[nodes]]
            if not len(nonempty_rows := np.flatnonzero(node_bitmaps.any(1))):
                return
            node_rows = np.full(len(parents), -1)
            node_rows[nodes[nonempty_rows]] = nonempty_rows
            terminal_rows = node_rows[level.ends]
            yield level.sets[terminal_rows >= 0], node_bitmaps[
                terminal_rows[terminal_rows >= 0]
            ]
