"""Lattices for summing over all segmentations of words into vocabulary pieces.

Words are processed in batches. Each word has one position per byte plus an end position, and each
edge runs from the position where a piece starts to the position just after it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from reelmine.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    to_binary,
)

# Forward values are rescaled after this many bytes to prevent underflow.
PART_BYTES = 36

# Maps the source positions and piece IDs of edges to their probabilities under each model.
_ProbabilityFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Vocabulary:
    """A trie of pieces. Pieces must not contain a zero byte.

    Nodes are numbered in level order, so each node needs only a bitmap of its outgoing bytes:
    a child's ID is the rank of its bit among all set bits.
    """

    def __init__(self, pieces: list[bytes]):
        prefixes = {
            piece[:length] for piece in pieces for length in range(len(piece) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(sorted(prefixes), key=len))
        }
        transitions = np.array(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        )
        self._follows = np.zeros(4 * len(nodes), np.int64)
        np.add.at(self._follows, transitions >> 6, 1 << (transitions & 63))
        self._before = lengths_to_offsets(
            np.bitwise_count(self._follows.view(np.uint64))
        )
        self.longest = max(map(len, pieces))
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

    def step(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the nodes with a child for their next byte, and the child IDs."""
        bitmap_indices = nodes << 2 | next_bytes >> 6
        prefix_bits = self._follows[bitmap_indices] << (~next_bytes & 63)
        matched = np.flatnonzero(prefix_bits < 0)
        rank = np.bitwise_count(prefix_bits[matched].view(np.uint64))
        return matched, self._before[bitmap_indices[matched]] + rank


class Lattice:
    """All occurrences of vocabulary pieces in a batch of words.

    ``edges`` holds groups of ``sources, targets, pieces`` ordered by start position, each with at
    most one edge per word. ``data`` holds the byte at each position, and ``offsets`` each word's
    first position. ``n_starts`` optionally limits pieces to those starting in a word's first
    ``n_starts`` bytes; ``reach`` is the largest end offset of any piece within its word.
    """

    def __init__(
        self, vocabulary: Vocabulary, words: pa.Array, n_starts: int | None = None
    ):
        word_bytes, offsets = from_binary(words)
        self.data = np.insert(word_bytes, offsets[1:], 0)
        self.offsets = offsets + np.arange(len(offsets))
        lengths = np.diff(offsets)
        self.edges: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.reach = 0
        for start in range(lengths.max(initial=0))[:n_starts]:
            sources = self.offsets[:-1][lengths > start] + start
            nodes = np.zeros(len(sources), np.int64)
            length = 0
            while len(sources):
                matched, nodes = vocabulary.step(nodes, self.data[length:][sources])
                sources = sources[matched]
                length = length + 1
                pieces = vocabulary.piece_at[nodes]
                if len(terminal := np.flatnonzero(pieces >= 0)):
                    self.edges.append(
                        (
                            sources[terminal],
                            sources[terminal] + length,
                            pieces[terminal],
                        )
                    )
                    self.reach = max(self.reach, start + length)


class ForwardBackward:
    """The forward-backward algorithm for words of any length.

    Each word is split into parts of `PART_BYTES`. A piece belongs to the part it starts in, even if
    it ends in the next. Each part is therefore a linear map from the forward values at its first
    few positions to those of the next part. These transfer matrices are computed for all parts at
    once and then chained.
    """

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        word_bytes, offsets = from_binary(words)
        part_counts = np.maximum(-(-np.diff(offsets) // PART_BYTES), 1)
        self._parts = lengths_to_offsets(part_counts)
        self._words = offsets_to_row_indices(self._parts)
        part_numbers = concat_ranges(np.zeros_like(part_counts), part_counts)
        starts = offsets[self._words] + PART_BYTES * part_numbers
        remaining = offsets[self._words + 1] - starts
        overlap = (vocabulary.longest - 1) * part_numbers.any()
        part_lengths = np.minimum(remaining, PART_BYTES)
        window_lengths = np.minimum(remaining, PART_BYTES + overlap)
        part_offsets = lengths_to_offsets(part_lengths + overlap)
        data = np.zeros(part_offsets[-1], np.uint8)
        data[concat_ranges(part_offsets[:-1], window_lengths)] = word_bytes[
            concat_ranges(starts, window_lengths)
        ]
        self._lattice = Lattice(vocabulary, to_binary(data, part_offsets), PART_BYTES)

        width = 1 + max(self._lattice.reach - PART_BYTES, 0)
        self._entries = self._lattice.offsets[:-1, None] + np.arange(width)
        self._exits = self._entries + part_lengths[:, None]
        order = np.argsort(part_numbers, kind="stable")
        self._later_parts = np.split(order, run_offsets(part_numbers[order])[1:-1])[1:]

    @classmethod
    def batches(
        cls, vocabulary: Vocabulary, words: pa.Array, n_bytes: int
    ) -> Iterator[tuple[np.ndarray, ForwardBackward]]:
        """Yield word indices and a `ForwardBackward` for each batch of about ``n_bytes``.

        Words longer than `PART_BYTES` are batched separately.
        """
        lengths = np.diff(from_binary(words)[1])
        for rows in map(np.flatnonzero, (lengths <= PART_BYTES, lengths > PART_BYTES)):
            batch_offsets = run_offsets(
                lengths_to_offsets(lengths[rows])[:-1] // n_bytes
            )
            for batch_rows in filter(len, np.split(rows, batch_offsets[1:-1])):
                yield batch_rows, cls(vocabulary, words.take(batch_rows))

    def _forward(
        self, entry_values: np.ndarray, get_edge_probs: _ProbabilityFn
    ) -> np.ndarray:
        """Compute ``(positions, models)`` forward values from ``(parts, entries, models)`` ones."""
        forward = np.zeros((self._lattice.offsets[-1], entry_values.shape[-1]))
        forward[self._entries] = entry_values
        for sources, targets, pieces in self._lattice.edges:
            contributions = forward.take(sources, 0) * get_edge_probs(sources, pieces)
            forward[targets] = forward.take(targets, 0) + contributions
        return forward

    def _chained(
        self, get_edge_probs: _ProbabilityFn, n_models: int
    ) -> tuple[np.ndarray, ...]:
        """Return each part's transfer matrix, entry values normalised to sum to 1, and exit sum."""
        basis = np.eye(self._entries.shape[1])[:, :, None] * np.ones(n_models)
        transfers = np.stack(
            [self._forward(vector, get_edge_probs)[self._exits] for vector in basis],
            axis=1,
        )
        entry_values = np.tile(basis[0], (len(transfers), 1, 1))
        for parts in self._later_parts:
            exit_values = (entry_values[parts - 1, :, None] * transfers[parts - 1]).sum(
                1
            )
            entry_values[parts] = exit_values / exit_values.sum(1, keepdims=True)
        return transfers, entry_values, (entry_values * transfers.sum(2)).sum(1)

    def log_likelihoods(self, probabilities: np.ndarray, n_cells: int) -> np.ndarray:
        """Compute ``(words, models)`` log-likelihoods from ``(pieces, models)`` probabilities.

        Models are processed in blocks; ``n_cells`` controls how many values are computed at once.
        """
        block_size = max(1, 2 * n_cells // self._lattice.offsets[-1])
        log_probs = []
        for block in np.hsplit(
            probabilities, range(block_size, probabilities.shape[1], block_size)
        ):
            *_, scales = self._chained(
                lambda _, pieces, block=block: block[pieces], block.shape[1]
            )
            log_probs.append(np.add.reduceat(np.log(scales), self._parts[:-1]))
        return np.hstack(log_probs)

    def expected_uses(
        self, probabilities: np.ndarray, model_ids: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Compute each model's expected piece counts over the weighted words assigned to it."""
        model_by_position = model_ids[self._words][
            offsets_to_row_indices(self._lattice.offsets)
        ]
        flat_probs = probabilities.ravel()

        def get_flat_indices(sources: np.ndarray, pieces: np.ndarray) -> np.ndarray:
            return pieces * probabilities.shape[1] + model_by_position[sources]

        def get_edge_probs(sources: np.ndarray, pieces: np.ndarray) -> np.ndarray:
            return flat_probs[get_flat_indices(sources, pieces), None]

        transfers, entry_values, scales = self._chained(get_edge_probs, 1)
        forward = self._forward(entry_values, get_edge_probs)[:, 0]
        exit_backward = np.zeros(self._exits.shape)
        exit_backward[self._parts[1:] - 1] = (
            weights[:, None] / scales[self._parts[1:] - 1]
        )
        for parts in reversed(self._later_parts):
            exit_backward[parts - 1] = (
                transfers[parts, ..., 0] * exit_backward[parts, None]
            ).sum(2) / scales[parts - 1]
        backward = np.zeros(len(forward))
        piece_counts = np.zeros(len(flat_probs))
        backward[self._exits] = exit_backward
        for sources, targets, pieces in reversed(self._lattice.edges):
            contributions = (
                flat_probs[indices := get_flat_indices(sources, pieces)]
                * backward[targets]
            )
            backward[sources] += contributions
            np.add.at(piece_counts, indices, forward[sources] * contributions)
        return piece_counts.reshape(probabilities.shape)
