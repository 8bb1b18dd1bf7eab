"""Compute exact token counts for every prefix of a text.

`prefix_token_counts` returns an array whose element ``i`` is the token count of the first ``i``
characters encoded in isolation. Once it is stored, truncation and token budget queries need only
built-in array functions, not the tokenizer. The counts are not monotonic: one more character can
complete a word and shorten the encoding.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Callable
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmine.llm.arrays import (
    map_by_condition,
    from_binary,
    lengths_to_offsets,
    to_binary,
    to_lists,
)
from reelmine.llm.mark_runs import count_mark_run_tokens
from reelmine.llm.merges import Merges, PrefixTable, TailState
from reelmine.llm.texts import leading_space_words, map_text_column, sanitize_text
from reelmine.llm.tokenizer_files import (
    PIECE_START_BYTES,
    COLLAPSE_WHITESPACE,
    encodes_word_by_word,
    is_single_piece,
    normalizer_steps,
    read_tokenizer_file,
)
from reelmine.llm.workers import MAX_CACHED_WORD_BYTES, WorkerSingleton, WordCache

# Maximum number of pre-tokenized pieces whose prefix counts are cached.
MEMO_PIECES = 50_000
# Truncating a text changes the pre-tokenization of at most this many trailing characters.
_LOOK_BACK = 4
# Matches runs of combining marks long enough that renormalizing every prefix would be too slow.
_LONG_RUN_PATTERN = re.compile(b"\x01{12,}")
_BATCH_SIZE = 20_000

_Piece = tuple[str, tuple[int, int]]
_Variants = Callable[[int, str], tuple[TailState, int]]


def _byte_offsets(text: str) -> list[int]:
    return list(accumulate((len(char.encode()) for char in text), initial=0))


class _PrefixCounter:
    """Normalizes and splits each distinct word with ``tokenizers``, then counts with `Merges`."""

    def __init__(self, config: dict):
        # Skip whitespace collapsing, which only affects whitespace the pre-tokenizer drops anyway.
        steps = [
            step for step in normalizer_steps(config) if step != COLLAPSE_WHITESPACE
        ]
        preprocessing_config = config | {
            "normalizer": {"type": "Sequence", "normalizers": steps},
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        tokenizer = Tokenizer.from_str(json.dumps(preprocessing_config))
        added_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._added = re.compile(
            "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
        )
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._lowers, self._drops_spaces = self._normalize("A") == "a", not self._split(
            " "
        )
        self._merges = Merges(config["model"])
        self._pieces: dict[str, bytes] = {}
        self._words = WordCache()
        self._marks = functools.cache(self._as_marks)

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = leading_space_words(texts, PIECE_START_BYTES)
        deltas, offsets = words.expand(
            self._words.results(words.distinct, self._steps), np.int16
        )
        totals = np.cumsum(np.insert(deltas, offsets[:-1], 0), dtype=np.int32)
        offsets = offsets + np.arange(len(offsets))
        return to_lists(
            totals - np.repeat(totals[offsets[:-1]], np.diff(offsets)), offsets
        )

    def _steps(self, words: pa.Array) -> pa.Array:
        """Return the per-character token count deltas for each word."""
        is_short = pc.binary_length(words).to_numpy() <= MAX_CACHED_WORD_BYTES
        return map_by_condition(
            words,
            is_single_piece(words) & is_short,
            self._piece_steps,
            self._word_steps,
        )

    def _piece_steps(self, words: pa.Array) -> pa.Array:
        """Compute deltas in batches for single-piece words, which are the common case."""
        pieces = words = words.cast(pa.string())
        pieces = pc.utf8_lower(pieces) if self._lowers else pieces
        pieces = pc.ascii_ltrim(pieces, " ") if self._drops_spaces else pieces
        batches = (
            pieces[start : start + _BATCH_SIZE]
            for start in range(0, len(pieces), _BATCH_SIZE)
        )
        counts = np.concatenate([self._merges.final_counts(batch) for batch in batches])
        data, offsets = from_binary(pieces)
        counts = counts[np.insert(data, offsets[1:], 0) & 0xC0 != 0x80]
        piece_lengths, word_lengths = (
            pc.utf8_length(strings).to_numpy() for strings in (pieces, words)
        )
        # Keep the empty prefix's zero delta only where it represents a dropped leading space.
        deltas = np.diff(counts, prepend=counts[:1])
        starts = lengths_to_offsets(piece_lengths + 1)[:-1]
        deltas[starts] = 0
        return to_binary(
            np.delete(deltas, starts[piece_lengths == word_lengths]),
            lengths_to_offsets(word_lengths),
        )

    def _word_steps(self, words: pa.Array) -> pa.Array:
        prefix_counts = map(self._word_counts, words.cast(pa.string()).to_pylist())
        return pa.array(
            [
                array("h", map(sub, counts[1:], counts)).tobytes()
                for counts in prefix_counts
            ]
        )

    def _word_counts(self, word: str) -> list[int]:
        """Return the token count of each prefix of a word.

        A complete special token counts as one token, while a partial one counts as ordinary text.
        """
        counts, start = [0], 0
        for match in self._added.finditer(word):
            partial_counts = self._word_counts(word[start : match.end() - 1])
            complete_count = partial_counts[match.start() - start] + 1
            counts += [
                counts[-1] + count for count in (*partial_counts[1:], complete_count)
            ]
            start = match.end()
        suffix_counts = self._ordinary_counts(word[start:])
        return (
            counts + [counts[-1] + count for count in suffix_counts[1:]]
            if start
            else suffix_counts
        )

    def _piece_counts(self, symbols: str) -> bytes | list[int]:
        if len(symbols) > MAX_CACHED_WORD_BYTES:
            return self._merges.prefixes(symbols).final
        if (counts := self._pieces.get(symbols)) is None:
            if len(self._pieces) >= MEMO_PIECES:
                self._pieces.popitem()
            counts = self._pieces[symbols] = bytes(self._merges.prefixes(symbols).final)
        return counts

    def _ordinary_counts(self, raw: str) -> list[int]:
        text = self._normalize(raw)
        pieces = self._split(text)
        counts, lengths_to_recount = [0], []
        for symbols, (start, end) in pieces:
            base_count, piece_counts = counts[-1], self._piece_counts(symbols)
            if len(symbols) != end - start:
                piece_counts = [
                    piece_counts[offset] for offset in _byte_offsets(text[start:end])
                ]
            counts += [base_count] * (start + 1 - len(counts))
            counts += [base_count + count for count in piece_counts[1:]]
            # Recount prefixes that pre-tokenize differently from the full text: a truncated
            # contraction splits into two pieces, and trailing whitespace forms a single piece.
            if text[start] == "'" and end - start == 3:
                lengths_to_recount.append(start + 2)
            elif start and text[start - 1 : start + 1].isspace():
                lengths_to_recount.append(start + 1)
        counts += [counts[-1]] * (len(text) + 1 - len(counts))

        is_aligned = len(text) == len(raw) and text in (raw, raw.lower())
        if is_aligned and not lengths_to_recount:
            return counts
        count_variant = self._variant_counter(text, pieces)
        for length in lengths_to_recount:
            counts[length] = count_variant(length, "")[1]
        return (
            counts
            if is_aligned
            else self._on_raw_prefixes(raw, text, counts, count_variant)
        )

    def _variant_counter(self, text: str, pieces: list[_Piece]) -> _Variants:
        """Build a function returning the tail state and token count of ``text[:length] + suffix``.

        Its running time is independent of ``length``.
        """
        starts = [start for _, (start, _) in pieces]
        offsets = _byte_offsets(text)
        base_counts = list(
            accumulate(
                (self._piece_counts(symbols)[-1] for symbols, _ in pieces), initial=0
            )
        )
        tables: dict[int, PrefixTable] = {}

        def count_variant(length: int, suffix: str) -> tuple[TailState, int]:
            resume_pos, tail, total = 0, TailState(), 0
            if (piece_index := bisect_right(starts, length - _LOOK_BACK) - 1) >= 0:
                symbols, (start, end) = pieces[piece_index]
                if piece_index not in tables:
                    tables[piece_index] = self._merges.prefixes(symbols)
                resume_pos = max(start, min(length, end) - _LOOK_BACK)
                prefix_bytes = offsets[resume_pos] - offsets[start]
                tail = self._merges.tail(symbols, tables[piece_index], prefix_bytes)
                total = (
                    base_counts[piece_index] + tables[piece_index].final[prefix_bytes]
                )
            for i, (symbols, _) in enumerate(
                self._split(text[resume_pos:length] + suffix)
            ):
                tail, delta = self._merges.advance(TailState() if i else tail, symbols)
                total += delta
            return tail, total

        return count_variant

    def _as_marks(self, char: str) -> str:
        """Decompose a character into combining marks if the normalizer reorders it as a mark.

        Returns an empty string for any other character.
        """
        marks = unicodedata.normalize("NFD", char)
        # Marks of the highest and lowest combining class swap only if no letter separates them.
        is_reordered = self._normalize(f"\u0345{char}\u0334").endswith("\u0345")
        return marks if is_reordered and all(map(unicodedata.combining, marks)) else ""

    def _on_raw_prefixes(
        self, raw: str, text: str, counts: list[int], count_variant: _Variants
    ) -> list[int]:
        """Convert prefix counts for the normalized text to prefix counts for the raw text.

        A raw prefix ending before a letter's combining marks may not normalize to a prefix of
        ``text``, in which case it is counted separately.
        """
        marks = list(map(self._marks, raw))
        long_runs = dict(
            run.span() for run in _LONG_RUN_PATTERN.finditer(bytes(map(bool, marks)))
        )
        result, raw_pos, text_pos = [0], 0, 0
        while (length := len(result)) < len(raw):
            if end := long_runs.get(length - 1):
                base, run = raw[raw_pos : length - 1], marks[length - 1 : end - 1]
                count_with_suffix = functools.partial(count_variant, text_pos)
                result += count_mark_run_tokens(
                    base, run, self._normalize, count_with_suffix, self._merges
                )
                continue
            suffix = self._normalize(raw[raw_pos:length])
            if not text.startswith(suffix, text_pos):
                result.append(count_variant(text_pos, suffix)[1])
                continue
            result.append(counts[text_pos + len(suffix)])
            if not marks[length]:
                raw_pos, text_pos = length, text_pos + len(suffix)
        return [*result, counts[-1]]


def prefix_token_counts(text: Column | str, tokenizer_file: str) -> Column:
    """Return an integer array of token counts for the first 0, 1, 2, ... characters of the text.

    ``tokenizer_file`` must be a byte-level BPE model from the ``tokenizers`` library. No BOS or EOS
    tokens are added. Null or empty text returns ``[0]``. Runs in time linear in the text length.
    The result is a column expression, so it does not affect other columns and works on an empty
    DataFrame.
    """
    content = read_tokenizer_file(tokenizer_file)
    if not encodes_word_by_word(json.loads(content)):
        raise ValueError(
            f"{tokenizer_file} is not a byte-level BPE model that splits at spaces."
        )
    counter = WorkerSingleton(
        lambda config: _PrefixCounter(json.loads(config)), content
    )
    return map_text_column(text, lambda texts: counter.get()(texts), "ARRAY<INT>")


def total_tokens(counts: Column | str) -> Column:
    """Return the token count of the full text."""
    return F.element_at(counts, -1)


def tokens_in_prefix(counts: Column | str, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, clamped to the text length."""
    return F.get(
        counts, F.least(F.greatest(F.lit(n_chars), F.lit(0)), F.size(counts) - 1)
    )


def max_chars_within_budget(counts: Column | str, budget: Column | int) -> Column:
    """Return the longest prefix length within ``budget`` tokens, or null for a negative budget."""
    valid_lengths = F.transform(
        counts, lambda count, n_chars: F.when(count <= budget, n_chars)
    )
    full_text_fits = total_tokens(counts) <= budget
    return F.when(full_text_fits, F.size(counts) - 1).otherwise(
        F.array_max(valid_lengths)
    )


def truncate(text: Column | str, counts: Column | str, budget: Column | int) -> Column:
    """Return the longest prefix of the text that encodes to at most ``budget`` tokens."""
    return F.left(sanitize_text(text), max_chars_within_budget(counts, budget))
