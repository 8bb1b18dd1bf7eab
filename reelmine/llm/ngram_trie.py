"""One shard of a smoothed trigram model as an Elias-Fano trie (Pibiri and Venturini, 2017).

An n-gram key consists of three word ids: the previous word, the word before that, and the word
itself. Keys are the columns of an int64 matrix. A bigram has `ANY_WORD` as its middle id.
Everything needed to score a word is therefore stored under a single first-level node.

Each level consists of two monotone sequences. The pointers give the offset of each parent's
children. The labels are the children's ids, offset by the last label under the preceding parent, so
a child lookup is a successor search for its id relative to its context. A trigram leaf is labelled
with the rank of its bigram among those of the previous word, which takes fewer bits than the word
id. Contexts store a back-off weight and leaves a probability, both as quantised logarithms.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np

from reelmine.llm.arrays import lengths_to_offsets, offsets_to_row_indices, run_offsets
from reelmine.llm.elias_fano import EliasFano, PackedInts

ANY_WORD = 0
# Sentinel ids, never assigned to words. `bigram_totals` uses them as the last id of its keys.
_TOTAL, _TAKEN = 0, 1
FIRST_FREE_ID = 2
# Logarithms are quantised uniformly over this many orders of magnitude below 1, on the same scale
# in every shard.
DECADES = 16
# Number of keys to buffer before aggregating their counts.
UNSUMMED_KEYS = 1_500_000

_N_SECTIONS = 8
# Discount sums are shuffled alongside the counts, as fixed-point integers in this unit.
_DISCOUNT_UNIT = 2.0**-24

_KeyCounts = tuple[np.ndarray, np.ndarray]
_IdLookup = Callable[[np.ndarray], np.ndarray]


def to_bigram_keys(keys: np.ndarray) -> np.ndarray:
    return np.stack([keys[0], np.full_like(keys[1], ANY_WORD), keys[2]])


def _to_sort_keys(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Pack each key into one order-preserving integer, ranking leading ids that would overflow."""
    sort_keys = keys[0] - keys[0].min(initial=np.iinfo(np.int64).max)
    for ids in keys[1:]:
        radix = int(ids.max(initial=0)) + 1
        if (int(sort_keys.max(initial=0)) + 1) * radix > 1 << 63:
            sort_keys = np.unique(sort_keys, return_inverse=True)[1]
        sort_keys = sort_keys * radix + ids
    return sort_keys


def distinct_keys(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in sorted key order, and the inverse indices."""
    sort_keys = _to_sort_keys(keys)
    order = np.argsort(sort_keys)
    runs = run_offsets(sort_keys[order])
    inverse = np.empty_like(order)
    inverse[order] = offsets_to_row_indices(runs)
    return order[runs[:-1]], inverse


def _key_run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of identical columns in ``keys``."""
    is_boundary = np.ones(keys.shape[1] + 1, bool)
    is_boundary[1:-1] = (keys[:, 1:] != keys[:, :-1]).any(0)
    return np.flatnonzero(is_boundary)


def _merged(batches: list[_KeyCounts]) -> _KeyCounts:
    keys, counts = (np.concatenate(column, axis=-1) for column in zip(*batches))
    batches.clear()
    sort_keys = _to_sort_keys(keys)
    order = np.argsort(sort_keys)
    starts = run_offsets(sort_keys[order])[:-1]
    return keys.take(order[starts], 1), np.add.reduceat(counts[order], starts)


def sum_by_key(batches: Iterable[_KeyCounts]) -> _KeyCounts:
    """Return the sorted distinct keys and their total counts."""
    buffer: list[_KeyCounts] = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(counts) for _, counts in buffer[1:]) > max(
            UNSUMMED_KEYS, len(buffer[0][1])
        ):
            buffer = [_merged(buffer)]
    return _merged(buffer)


def count_continuations(
    trigrams: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted bigrams, their continuation counts, and each trigram's bigram index.

    ``trigrams`` must already be deduplicated.
    """
    unique_idx, inverse = distinct_keys(trigrams[::2])
    return to_bigram_keys(trigrams.take(unique_idx, 1)), np.bincount(inverse), inverse


def bigram_totals(
    bigrams: np.ndarray, counts: np.ndarray, discounts: Sequence[float]
) -> _KeyCounts:
    """Sum the counts and discounts of sorted bigrams into two sentinel keys per previous word.

    Given these totals over all of a word's bigrams, a shard needs only the bigrams it uses itself.
    """
    starts = run_offsets(bigrams[0])[:-1]
    key_discounts = np.ceil(
        np.take(discounts, counts - 1, mode="clip") / _DISCOUNT_UNIT
    ).astype(np.int64)
    keys = np.tile(bigrams.take(starts, 1), 2)
    keys[2] = np.repeat([_TOTAL, _TAKEN], len(starts))
    return keys, np.append(
        np.add.reduceat(counts, starts), np.add.reduceat(key_discounts, starts)
    )


def _with_bigrams(keys: np.ndarray, counts: np.ndarray) -> _KeyCounts:
    """Insert bigrams with continuation counts for previous words that have no bigrams yet."""
    branch_offsets = run_offsets(keys[0])
    needs_bigrams = np.repeat(
        keys[1, branch_offsets[:-1]] != ANY_WORD, np.diff(branch_offsets)
    )
    bigrams, bigram_counts, _ = count_continuations(keys.compress(needs_bigrams, 1))
    positions = np.searchsorted(keys[0], bigrams[0])
    return np.insert(keys, positions, bigrams, axis=1), np.insert(
        counts, positions, bigram_counts
    )


def _bigram_indices(keys: np.ndarray) -> np.ndarray:
    """Return the index of each trigram's bigram in the sorted keys."""
    pairs = _to_sort_keys(keys[::2])
    bigram_idx = np.flatnonzero(keys[1] == ANY_WORD)
    return bigram_idx[np.searchsorted(pairs[bigram_idx], pairs[keys[1] != ANY_WORD])]


def _smooth_kneser_ney(
    keys: np.ndarray,
    counts: np.ndarray,
    lower_order_idx: np.ndarray,
    unigrams: _IdLookup,
    discounts: Sequence[float],
) -> tuple[np.ndarray, np.ndarray]:
    """Return interpolated Kneser-Ney back-off weights per context and probabilities per key."""
    context_offsets = _key_run_offsets(keys[:2])
    starts = context_offsets[:-1]
    context_idx = offsets_to_row_indices(context_offsets)
    key_discounts = np.take(discounts, counts - 1, mode="clip").astype(float)
    totals = np.add.reduceat(counts, starts)
    backoffs = np.add.reduceat(key_discounts, starts)
    precomputed = np.flatnonzero(keys[2, starts] == _TOTAL)
    totals[precomputed], backoffs[precomputed] = (
        counts[starts[precomputed]],
        counts[starts[precomputed] + 1] * _DISCOUNT_UNIT,
    )
    backoffs /= totals
    probabilities = (counts - key_discounts) / totals[context_idx]
    bigram_idx = np.flatnonzero(keys[1] == ANY_WORD)
    trigram_idx = np.flatnonzero(keys[1] != ANY_WORD)
    probabilities[bigram_idx] += backoffs[context_idx[bigram_idx]] * unigrams(
        keys[2, bigram_idx]
    )
    probabilities[trigram_idx] += (
        backoffs[context_idx[trigram_idx]] * probabilities[lower_order_idx]
    )
    probabilities[keys[2] < FIRST_FREE_ID] = 1
    return backoffs, probabilities


def _quantise_probabilities(probabilities: np.ndarray, bits: int) -> np.ndarray:
    codes = np.rint(np.log10(probabilities) * (-(1 << bits) / DECADES)).astype(np.int64)
    return PackedInts.encode(np.minimum(codes, (1 << bits) - 1), bits)


def encode_trie(
    batches: Iterable[_KeyCounts],
    unigrams: _IdLookup,
    discounts: Sequence[float],
    bits: int,
) -> np.ndarray:
    """Encode a shard as 64-bit words from batches of keys and counts, summing duplicate keys."""
    nodes, counts = _with_bigrams(*sum_by_key(batches))
    bigram_idx = _bigram_indices(nodes)
    sections = [
        _quantise_probabilities(values, bits)
        for values in _smooth_kneser_ney(nodes, counts, bigram_idx, unigrams, discounts)
    ]
    branch_offsets = run_offsets(nodes[0])
    nodes[2, nodes[1] != ANY_WORD] = (
        bigram_idx - np.repeat(branch_offsets[:-1], np.diff(branch_offsets))[bigram_idx]
    )
    while len(nodes):
        pointers = _key_run_offsets(nodes[:-1])
        labels = nodes[-1] + 1
        labels += np.repeat(
            lengths_to_offsets(labels[pointers[1:] - 1])[:-1], np.diff(pointers)
        )
        sections[:0] = EliasFano.encode(pointers), EliasFano.encode(
            np.append(0, labels)
        )
        nodes = nodes[:-1].take(pointers[:-1], 1)
    return np.concatenate([list(map(len, sections)), *sections]).astype("<i8")


class Trie:
    """Zero-copy shard reader. Precomputes only a count per 64-bit word of the unary-coded parts."""

    def __init__(self, words: np.ndarray):
        sections = np.split(words[_N_SECTIONS:], np.cumsum(words[: _N_SECTIONS - 1]))
        sequences = list(map(EliasFano, sections[:-2]))
        self._levels = list(zip(sequences[0::2], sequences[1::2]))
        self._backoffs, self._probabilities = map(PackedInts, sections[-2:])

    def _children(
        self, level: int, parents: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Return each word's node under its parent, or -1 if there is none.

        ``parents`` must be in ascending order, apart from -1 entries for missing parents.
        """
        pointers, labels = self._levels[level]
        nodes = np.full(len(parents), -1)
        valid_idx = np.flatnonzero(parents >= 0)
        parent_runs = run_offsets(parents[valid_idx])
        unique_parents = parents[valid_idx[parent_runs[:-1]]]
        run_lengths = np.diff(parent_runs)
        bounds = pointers[np.stack([unique_parents, unique_parents + 1])]
        targets = np.repeat(labels[bounds[0]], run_lengths) + words[valid_idx] + 1
        positions, found = labels.successor(
            targets, *np.repeat(bounds + 1, run_lengths, axis=1)
        )
        nodes[valid_idx] = np.where(found, positions - 1, -1)
        return nodes

    def _logs(
        self, contexts: np.ndarray, leaves: np.ndarray, lower_order_logp: np.ndarray
    ) -> np.ndarray:
        """Return each leaf's log probability, backing off to the lower-order n-gram if missing."""
        found = leaves >= 0
        needs_backoff = (leaves < 0) & (contexts >= 0)
        codes = np.zeros(len(leaves), np.int64)
        codes[found] = self._probabilities[leaves[found]]
        codes[needs_backoff] = self._backoffs[contexts[needs_backoff]]
        return codes * (-DECADES / (1 << self._probabilities.width)) + np.where(
            found, 0, lower_order_logp
        )

    def log_gains(
        self, keys: np.ndarray, log_unigrams: _IdLookup, is_split: np.ndarray
    ) -> np.ndarray:
        """Return the log10 ratio of each n-gram's probability to its word's unigram probability.

        Where ``is_split`` is true, the trigram and its bigram are looked up separately. The
        trigram's gain is then relative to the bigram, so the two sum to the total gain.
        """
        unique_idx, inverse = distinct_keys(keys)
        prev_word, prev2_word, word = keys = keys.take(unique_idx, 1)
        prev_runs = run_offsets(prev_word)
        context_runs = _key_run_offsets(keys[:2])
        branches = self._children(
            0, np.zeros(len(prev_runs) - 1, np.int64), prev_word[prev_runs[:-1]]
        )
        bigram_ctx = self._children(1, branches, np.full_like(branches, ANY_WORD))
        first_bigrams = self._levels[2][0][np.maximum(bigram_ctx, 0)]
        branches, bigram_ctx, first_bigrams = np.repeat(
            [branches, bigram_ctx, first_bigrams], np.diff(prev_runs), axis=1
        )
        branches[prev2_word == ANY_WORD] = -1
        trigram_ctx = self._children(
            1, branches[context_runs[:-1]], prev2_word[context_runs[:-1]]
        ).repeat(np.diff(context_runs))

        bigram_idx, bigram_inverse = distinct_keys(keys[::2])
        bigrams = self._children(2, bigram_ctx[bigram_idx], word[bigram_idx])[
            bigram_inverse
        ]
        trigrams = self._children(
            2, np.where(bigrams >= 0, trigram_ctx, -1), bigrams - first_bigrams
        )
        unigram_logp = log_unigrams(word)
        bigram_logp = self._logs(bigram_ctx, bigrams, unigram_logp)
        trigram_logp = self._logs(trigram_ctx, trigrams, bigram_logp)
        return (
            trigram_logp
            - np.where(
                is_split[unique_idx] & (prev2_word != ANY_WORD),
                bigram_logp,
                unigram_logp,
            )
        )[inverse]
