"""Utilities for vectorised text processing in size-bounded chunks, and for word splitting."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.functions.hashing import splitmix64_hash
from reelmine.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    to_binary,
)
from reelmine.plans.memory import release_memory, with_memory_release

# Bytes of text a task processes at a time. A longer text gets its own chunk and is never split.
CHUNK_BYTES = 3 << 20
# Matches Spark's xxhash64 seed, so a word hashes to the same value in Python and SQL.
HASH_SEED = 42
# RE2 character class for scripts that are written without spaces between words.
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


def sanitize_text(text: Column | str) -> Column:
    """Convert the text to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` cleaned by `sanitize_text`."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def _iter_chunk_slices(texts: pa.Array, size_factor: float = 1) -> Iterator[slice]:
    offsets = from_binary(texts)[1]
    start = 0
    while start < len(texts):
        max_stop = (
            int(
                np.searchsorted(
                    offsets, offsets[start] + size_factor * CHUNK_BYTES, "right"
                )
            )
            - 1
        )
        stop = max(start + 1, max_stop)
        yield slice(start, stop)
        start = stop


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size_factor: float = 1
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``size_factor * CHUNK_BYTES`` of a string or binary column."""
    for batch in batches:
        for row_slice in _iter_chunk_slices(batch[column], size_factor):
            yield batch[row_slice]


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    size_factor: float = 1,
) -> DataFrame:
    """Map each chunk of rows to output columns with ``func``. ``text`` must be non-null."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(chunk))
            for chunk in chunks(batches, "text", size_factor)
        )

    return df.mapInArrow(with_memory_release(map_batches), schema)


def map_text_column(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    size_factor: float = 1,
) -> Column:
    """Apply ``func`` to chunks of sanitized text as an Arrow UDF of SQL type ``return_type``."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in _iter_chunk_slices(texts, size_factor):
                yield func(texts[row_slice])
        release_memory()

    return F.arrow_udf(map_batches, return_type)(sanitize_text(text))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return the unsigned 64-bit hash of each value in a binary array."""
    digests = map(
        xxhash.xxh64_digest, words.to_numpy(False).tolist(), repeat(HASH_SEED)
    )
    return np.frombuffer(b"".join(digests), ">u8").astype(np.uint64)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Words:
        encoded = words.cast(pa.binary()).dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word n-gram hashes and per-text offsets.

        A text with at least one but fewer than ``n`` words produces a single n-gram.
        """
        lengths = np.diff(self.offsets)
        pad_positions = np.repeat(self.offsets[1:], n - 1)
        padded = np.insert(hash_words(self.distinct)[self.codes], pad_positions, 0)
        hashes = np.zeros(len(padded) - n + 1, np.uint64)
        for i in range(n):
            hashes = splitmix64_hash(hashes + padded[i : i + len(hashes)])
        counts = np.maximum(lengths - n + 1, np.minimum(lengths, 1))
        starts = self.offsets[:-1] + (n - 1) * np.arange(len(lengths))
        return hashes[concat_ranges(starts, counts)], lengths_to_offsets(counts)

    def expand(
        self, word_values: pa.Array, dtype: type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each word's packed values and return them concatenated, with per-text offsets."""
        values, offsets = from_binary(
            word_values.cast(pa.large_binary()).take(self.codes), dtype
        )
        return values, offsets[self.offsets]


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    table = bytes(code in byte_values for code in range(256))
    return np.frombuffer(bytearray(data.data).translate(table), bool)


def _split_words(
    word_bytes: np.ndarray, word_mask: np.ndarray, text_offsets: np.ndarray
) -> Words:
    """Split texts into words, where ``word_bytes`` holds the bytes selected by ``word_mask``."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    np.logical_and(word_mask[:-1], word_mask[1:], out=continues_word[1:-1])
    continues_word[text_offsets] = False
    starts = np.flatnonzero(word_mask ^ continues_word[:-1])
    ends = np.flatnonzero(word_mask ^ continues_word[1:])
    words = to_binary(word_bytes, lengths_to_offsets(ends - starts + 1))
    return Words.of(words, np.searchsorted(starts, text_offsets))


def _extract_word_runs(texts: pa.Array, is_word_char: Callable[[str], bool]) -> Words:
    data, text_offsets = from_binary(texts)
    word_mask = _byte_mask(
        data, bytes(code for code in range(128) if is_word_char(chr(code)))
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        lookup = np.bincount(code_points).astype(bool)
        lookup[lookup.copy()] = [
            is_word_char(chr(code_point)) for code_point in np.flatnonzero(lookup)
        ]
        word_mask[non_ascii] = np.repeat(
            lookup[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        )
    return _split_words(data[word_mask], word_mask, text_offsets)


def spaced_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercasing A-Z."""
    data, text_offsets = from_binary(texts)
    word_mask = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_bytes = data.tobytes().translate(bytes(range(256)).lower(), b" \t\n\v\f\r")
    return _split_words(np.frombuffer(word_bytes, np.uint8), word_mask, text_offsets)


def split_letter_words(texts: pa.Array) -> Words:
    """Extract runs of ASCII letters and non-ASCII characters, lowercasing A-Z."""
    data, text_offsets = from_binary(texts)
    word_mask = _byte_mask(data, ascii_letters.encode() + bytes(range(0x80, 0x100)))
    return _split_words(
        np.frombuffer(data[word_mask].tobytes().lower(), np.uint8),
        word_mask,
        text_offsets,
    )


def plain_words(texts: pa.Array, categories: str = "LMN") -> Words:
    """Extract lowercased runs of the given Unicode categories (default: letters, marks, numbers)."""
    return _extract_word_runs(
        pc.utf8_lower(texts), lambda char: unicodedata.category(char)[0] in categories
    )


def split_words_by_script(texts: pa.Array) -> Words:
    """Split like `plain_words`, but make each `UNSPACED_SCRIPT_PATTERN` match plus its marks a word."""
    return plain_words(
        pc.replace_substring_regex(texts, rf"{UNSPACED_SCRIPT_PATTERN}\pM*", r" \0 ")
    )


def leading_space_words(
    texts: pa.Array, signs: bytes = b"", at_lines: bool = False
) -> Words:
    """Split texts losslessly before spaces that follow a non-whitespace character.

    Also split before any byte in ``signs`` that follows an ASCII letter. If ``at_lines`` is set,
    also split after a newline between a visible ASCII character and an ASCII letter.
    """
    data, text_offsets = from_binary(texts)
    spaces = np.flatnonzero(data == 0x20)
    prev1, prev2, prev3 = (data[np.maximum(spaces - lag, 0)] for lag in (1, 2, 3))
    # In UTF-8, all non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    maybe_whitespace = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[(prev1 > 0x20) & ~maybe_whitespace]] = True
    if signs:
        delimiters = np.flatnonzero(_byte_mask(data, signs))
        is_boundary[
            delimiters[_byte_mask(data[delimiters - 1], ascii_letters.encode())]
        ] = True
    if at_lines:
        newlines = 1 + np.flatnonzero(data[1:-1] == 0x0A)
        follows_visible = (data[newlines - 1] > 0x20) & (data[newlines - 1] < 0x7F)
        line_starts = newlines[follows_visible] + 1
        is_boundary[
            line_starts[_byte_mask(data[line_starts], ascii_letters.encode())]
        ] = True
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return Words.of(
        to_binary(data, word_offsets), np.searchsorted(word_offsets, text_offsets)
    )


def uncut(texts: pa.Array) -> Words:
    """Treat each text as a single word."""
    return Words.of(texts, np.arange(len(texts) + 1))
