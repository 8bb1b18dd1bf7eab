"""Executor-side encoding of full texts to token ids with the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from functools import partial
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelmine.llm.arrays import map_by_condition, from_binary, pack_ids, to_binary
from reelmine.llm.texts import leading_space_words, uncut
from reelmine.llm.tokenizer_files import (
    PIECE_START_BYTES,
    byte_alphabet,
    encodes_word_by_word,
    is_single_piece,
    normalizer_steps,
)
from reelmine.llm.workers import WordCache

_ENCODE_BATCH_SIZE = 64
_JOINED_WORDS = 12


def _encode_all(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for batch in batched(texts, _ENCODE_BATCH_SIZE)
        for encoding in tokenizer.encode_batch_fast(
            list(batch), add_special_tokens=False
        )
    ]


class _MergeOnlyModel:
    """BPE model that skips pre-tokenization, which costs more than the merges on a single piece.

    Pieces are encoded in batches, each followed by a separator token that never merges. If the
    model uses an end-of-word suffix, each piece's last byte is mapped to a second alphabet instead.
    """

    _SEPARATOR = " "
    _SECOND_ALPHABET = 0x400

    @staticmethod
    def suits(config: dict) -> bool:
        unsupported_options = ("continuing_subword_prefix", "ignore_merges")
        return encodes_word_by_word(config) and not any(
            map(config["model"].get, unsupported_options)
        )

    def __init__(self, config: dict, drops_spaces: bool):
        model = config["model"]
        self._drops_spaces = drops_spaces
        self._lowers = {"type": "Lowercase"} in normalizer_steps(config)
        self._end_mark = model.get("end_of_word_suffix")
        self._alphabet = np.array(list(map(ord, byte_alphabet())), "<u2")
        self._separator_id = max(model["vocab"].values()) + 1
        vocabulary = {
            self._respelled(token): token_id
            for token, token_id in model["vocab"].items()
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        overrides = {
            "vocab": vocabulary | {self._SEPARATOR: self._separator_id},
            "merges": [list(map(self._respelled, pair)) for pair in merges],
            "end_of_word_suffix": None,
        }
        self._tokenizer = Tokenizer.from_str(json.dumps({"model": model | overrides}))

    def _respelled(self, token: str) -> str:
        stem = token.removesuffix(self._end_mark or "")
        if stem in (token, ""):
            return token
        return stem[:-1] + chr(ord(stem[-1]) + self._SECOND_ALPHABET)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        pieces = pieces.cast(pa.string())
        pieces = pc.utf8_lower(pieces) if self._lowers else pieces
        data, offsets = from_binary(
            pc.ascii_ltrim(pieces, " ") if self._drops_spaces else pieces
        )
        code_points = self._alphabet[data]
        if self._end_mark:
            code_points[offsets[1:] - 1] += self._SECOND_ALPHABET
        text = (
            np.insert(code_points, offsets[1:], ord(self._SEPARATOR))
            .tobytes()
            .decode("utf-16-le")
        )
        boundaries = [
            *(offsets + np.arange(len(offsets)))[:-1:_JOINED_WORDS],
            len(text),
        ]
        batch_ids = _encode_all(
            self._tokenizer, [text[start:end] for start, end in pairwise(boundaries)]
        )
        ids = np.fromiter(chain.from_iterable(batch_ids), np.int32)
        ends = np.flatnonzero(ids == self._separator_id)
        return to_binary(
            np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
        )


class Encoder:
    """Tokenizer wrapper that encodes each distinct word once, when doing so yields the same ids."""

    def __init__(self, content: bytes):
        # Each task has one core, so stop the library from starting a thread per core on the host.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        config = json.loads(content) | {"truncation": None, "padding": None}
        self._tokenizer = Tokenizer.from_str(json.dumps(config))
        split_words = partial(
            leading_space_words, signs=PIECE_START_BYTES, at_lines=True
        )
        self._cut = split_words if encodes_word_by_word(config) else uncut
        self._bare_model = None
        if _MergeOnlyModel.suits(config):
            drops_spaces = not self._tokenizer.pre_tokenizer.pre_tokenize_str(" ")
            self._bare_model = _MergeOnlyModel(config, drops_spaces)
        self._memo = WordCache()

    def _in_full(self, words: pa.Array) -> pa.Array:
        return pack_ids(
            _encode_all(self._tokenizer, words.cast(pa.string()).to_pylist())
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        if self._bare_model is None:
            return self._in_full(words)
        return map_by_condition(
            words, is_single_piece(words), self._bare_model, self._in_full
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, appending ``end_id`` to each text."""
        words = self._cut(texts)
        ids, offsets = words.expand(
            self._memo.results(words.distinct, self._packed_ids), np.int32
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
