"""Byte-pair encoding (BPE) as a dynamic program over the prefixes of a word.

Removing the last token of an encoding leaves the encoding of the shorter text. A prefix's encoding
is therefore determined by its last token: the unique token that ends there and would not merge
with the last token of the preceding prefix (van Antwerpen and Neubeck, 2024).
"""

from __future__ import annotations

from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa

from reelmine.llm.lattice import Lattice, Vocabulary
from reelmine.llm.tokenizer_files import byte_alphabet

# Sizes of the token-pair compatibility caches for single-word and batch encoding.
MEMO_PAIRS = 100_000
BATCH_MEMO_BITS = 21
_GOLDEN_RATIO = -0x61C8864680B583EB
_NO_TOKEN = -1
_COUNT_BASELINE = 1 << 16


class PrefixTable(NamedTuple):
    """Encoding state for each prefix of a word: the last token (``last``) and token count
    (``inner``) if the word continues, and the token count if it ends there (``final``).
    """

    last: list[int | None]
    inner: list[int]
    final: list[int]


class TailState(NamedTuple):
    """State needed to resume encoding a word: the trailing symbols where a token may still start,
    and their `PrefixTable` rows, with counts rebased so the word's total is `_COUNT_BASELINE`.
    """

    symbols: str = ""
    last: tuple[int, ...] = (_NO_TOKEN,)
    inner: tuple[int, ...] = (_COUNT_BASELINE,)


class Merges:
    """The tokens of a byte-level BPE model, with ids assigned in merge order."""

    def __init__(self, model: dict):
        suffix = model.get("end_of_word_suffix") or ""
        base_tokens = [
            (byte, end) for end in sorted({"", suffix}) for byte in byte_alphabet()
        ]
        token_ids = {
            byte + end: token_id for token_id, (byte, end) in enumerate(base_tokens)
        }
        if (
            model.get("continuing_subword_prefix")
            or model.get("ignore_merges")
            or not token_ids.keys() <= model["vocab"].keys()
        ):
            raise ValueError(
                "Only plain byte-pair encoding over all 256 bytes is supported."
            )
        self._n_atoms = len(base_tokens)
        self._parts: list[tuple[int, int] | None] = [None] * len(base_tokens)
        self._merged: dict[tuple[int, int], int] = {}
        self._answers: dict[int, bool] = {}

        forms = list(base_tokens)
        reachable = [True] * len(base_tokens)
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in token_ids:
                raise ValueError(
                    f"The token {left + right!r} is made by more than one merge."
                )
            token_ids[left + right] = token_id = len(forms)
            left, right = token_ids[left], token_ids[right]
            reachable.append(
                reachable[left] and reachable[right] and self._stay_apart(left, right)
            )
            forms.append((forms[left][0] + forms[right][0], forms[right][1]))
            self._parts.append((left, right))
            self._merged[left, right] = token_id

        tokens = {
            form: token_id for token_id, form in enumerate(forms) if reachable[token_id]
        }
        self._longest = max(len(symbols) for symbols, _ in tokens)
        self._finder = ahocorasick.Automaton()
        for symbols, _ in tokens:
            payload = (
                len(symbols),
                tokens.get((symbols, "")),
                tokens.get((symbols, suffix)),
            )
            self._finder.add_word(symbols, payload)
        self._finder.make_automaton()

        to_bytes = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
        keys_by_piece = {
            key.translate(to_bytes).encode("latin-1"): key for key in self._finder
        }
        keys_by_piece = {
            piece: key for piece, key in keys_by_piece.items() if 0 not in piece
        }
        self._vocabulary = Vocabulary(list(keys_by_piece))
        self._inner_tokens, self._final_tokens = (
            np.array(
                [tokens.get((key, end), _NO_TOKEN) for key in keys_by_piece.values()]
            )
            for end in ("", suffix)
        )
        self._batch_answers = np.full(1 << BATCH_MEMO_BITS, np.iinfo(np.int64).max)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Return whether BPE preserves the boundary between two adjacent tokens.

        Undoes the merges next to the boundary, latest first, checking for a cross-boundary merge
        that would have taken priority.
        """
        rank_limit = len(self._parts)
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < self._n_atoms:
                return True
            if left > right:
                rank_limit, left = left, self._parts[left][1]
            else:
                rank_limit = right + 1
                right = self._parts[right][0]
        return False

    def _follows(self, left: int, right: int) -> bool:
        is_compatible = self._answers.get(pair := left << 24 | right)
        if is_compatible is None:
            if len(self._answers) >= MEMO_PAIRS:
                self._answers.clear()
            is_compatible = self._answers[pair] = self._stay_apart(left, right)
        return is_compatible

    def _following(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the indices of the token pairs for which `_follows` is true.

        Each cache slot stores a pair with its result in the lowest bit.
        """
        candidates = np.flatnonzero(right != _NO_TOKEN)
        pairs = left[candidates] << 24 | right[candidates]
        slots = pairs * _GOLDEN_RATIO >> (64 - BATCH_MEMO_BITS)
        entries = self._batch_answers[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            uncached, inverse = np.unique(pairs[misses], return_inverse=True)
            results = map(
                self._stay_apart,
                (uncached >> 24).tolist(),
                (uncached & 0xFFFFFF).tolist(),
            )
            entries[misses] = (uncached << 1 | np.fromiter(results, bool))[inverse]
            self._batch_answers[slots[misses]] = entries[misses]
        return candidates[entries & 1 == 1]

    def _extend(self, symbols: str, table: PrefixTable) -> PrefixTable:
        n_processed = len(table.last) - 1
        n_remaining = len(symbols) - n_processed
        last = table.last + [None] * n_remaining
        inner = table.inner + [0] * n_remaining
        final = table.final + [0] * n_remaining
        for end, (length, token, final_token) in self._finder.iter(symbols):
            end += 1
            start = end - length
            if (
                not inner[end]
                and token is not None
                and self._follows(last[start], token)
            ):
                last[end], inner[end] = token, inner[start] + 1
            if not final[end] and final_token is not None:
                final[end] = (
                    inner[start] + 1 if self._follows(last[start], final_token) else 0
                )
        return PrefixTable(last, inner, final)

    def prefixes(self, symbols: str) -> PrefixTable:
        """Build the prefix table for a word given in the byte-level alphabet."""
        return self._extend(symbols, PrefixTable([_NO_TOKEN], [0], [0]))

    def final_counts(self, words: pa.Array) -> np.ndarray:
        """Compute the concatenated `PrefixTable.final` columns for a batch of short words."""
        lattice = Lattice(self._vocabulary, words)
        last = np.full(len(lattice.data), _NO_TOKEN)
        inner, final = np.zeros((2, len(last)), np.int16)
        for sources, targets, pieces in lattice.edges:
            previous = last[sources]
            tokens = self._inner_tokens[pieces]
            counts = inner[sources] + 1
            inner_idx = self._following(previous, tokens)
            last[targets[inner_idx]], inner[targets[inner_idx]] = (
                tokens[inner_idx],
                counts[inner_idx],
            )
            final_idx = self._following(previous, self._final_tokens[pieces])
            final[targets[final_idx]] = counts[final_idx]
        return final

    def tail(self, symbols: str, table: PrefixTable, end: int) -> TailState:
        """Return the tail state of ``symbols[:end]``, given the prefix table of ``symbols``."""
        starts = range(max(0, end - self._longest), end)
        start = next(
            (start for start in starts if self._finder.match(symbols[start:end])), end
        )
        inner = (
            count - table.final[end] + _COUNT_BASELINE
            for count in table.inner[start : end + 1]
        )
        return TailState(
            symbols[start:end], tuple(table.last[start : end + 1]), tuple(inner)
        )

    def advance(self, tail: TailState, new_symbols: str) -> tuple[TailState, int]:
        """Append symbols to a word and return its new tail state and the change in token count."""
        symbols = tail.symbols + new_symbols
        tail_table = PrefixTable(
            list(tail.last), list(tail.inner), [_COUNT_BASELINE] * len(tail.last)
        )
        table = self._extend(symbols, tail_table)
        return (
            self.tail(symbols, table, len(symbols)),
            table.final[-1] - _COUNT_BASELINE,
        )
