"""Inside tasks: hash-consed segment trees over rows of counts.

A node is created once for its content, a leaf for its count and an inner node for its two children.
Equal stretches of counts, in one tree or in several, are therefore the same node, and a sum over
the leaves of two trees needs to visit each distinct pair of nodes only once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

LeafCostFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def dictionary_encode(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, found with a hash table, and each key's place among them."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


class Forest:
    """One tree for each row of a matrix whose width is a power of two.

    Nodes are numbered level by level. ``roots`` has the node of each row, and ``n_nodes`` the size
    of each level from the leaves up.
    """

    def __init__(self, counts: np.ndarray):
        self._counts, nodes = dictionary_encode(counts.ravel())
        self._children: list[np.ndarray] = []
        self.n_nodes = [len(self._counts)]
        while len(nodes) > len(counts):
            contents, nodes = dictionary_encode(
                nodes[0::2] * self.n_nodes[-1] + nodes[1::2]
            )
            self._children.append(np.stack(np.divmod(contents, self.n_nodes[-1])))
            self.n_nodes.append(len(contents))
        self.roots = nodes

    def prices(
        self,
        tariffs: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        leaf_price: LeafCostFn,
    ) -> np.ndarray:
        """For pairs of rows, the sum of ``leaf_price(tariff, left count, right count)``.

        All pairs descend together. A level keeps a memo of its distinct tariffs and node pairs, so
        those that recur, at any place and for any rows, are priced once.
        """

        def descend(
            level: int, tariffs: np.ndarray, u: np.ndarray, v: np.ndarray
        ) -> np.ndarray:
            size = self.n_nodes[level]
            memo, places = dictionary_encode((tariffs * size + u) * size + v)
            tariffs, u, v = memo // size**2, memo // size % size, memo % size
            if level == 0:
                return leaf_price(tariffs, self._counts[u], self._counts[v])[places]
            u, v = (
                self._children[level - 1].take(nodes, 1).ravel() for nodes in (u, v)
            )
            return (
                descend(level - 1, np.tile(tariffs, 2), u, v)
                .reshape(2, -1)
                .sum(0)[places]
            )

        return descend(
            len(self._children), tariffs, self.roots[left], self.roots[right]
        )
