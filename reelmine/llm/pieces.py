"""SentencePiece encoding and decoding, with each piece's offset in the original text.

This module normalizes text by longest match against the model's precompiled character map, tracking
the source offset of every byte. SentencePiece then segments the normalized text, once per distinct
word if the model allows it, and the piece boundaries are mapped back to source offsets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelmine.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    pack_ids,
    to_binary,
    to_lists,
)
from reelmine.llm.normalizer import Normalizer
from reelmine.llm.piece_model import BYTE, SPACE_SIGN, PieceModel, without_normalisation
from reelmine.llm.texts import leading_space_words, map_text_column, uncut
from reelmine.llm.tokenizer_files import read_tokenizer_file
from reelmine.llm.workers import WorkerSingleton, WordCache

# Use smaller chunks, since encoding stores a source offset per byte and an id and offset per piece.
_CHUNK_FRACTION = 0.3


class _Codec:
    def __init__(self, content: bytes):
        model = PieceModel.parse(content)
        self._library = SentencePieceProcessor(model_proto=content)
        self._segmenter = SentencePieceProcessor(
            model_proto=without_normalisation(content)
        )
        self._normalize = Normalizer(model)
        self._sizes = np.where(
            np.array(model.kinds) == BYTE, 1, list(map(len, model.pieces))
        )
        has_multiword_pieces = any(b" " in piece.lstrip(b" ") for piece in model.pieces)
        can_encode_by_word = (
            model.is_bpe and b" " in model.pieces and not has_multiword_pieces
        )
        self._cut = leading_space_words if can_encode_by_word else uncut
        self._memo = WordCache()

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Encode each word as packed token ids.

        Unknown tokens have no fixed length, so each is stored as its negated byte length.
        """
        unk_id = self._library.unk_id()
        words = words.to_numpy(False).tolist()
        id_lists = self._segmenter.encode(words, num_threads=1)
        for word, ids in zip(words, id_lists):
            if unk_id in ids:
                pieces = self._segmenter.encode(word.decode(), out_type=str)
                sizes = (
                    len(piece.encode().replace(SPACE_SIGN, b" ")) for piece in pieces
                )
                ids[:] = [
                    -size if piece_id == unk_id else piece_id
                    for piece_id, size in zip(ids, sizes)
                ]
        return pack_ids(id_lists)

    def encode(
        self, texts: pa.Array, add_bos: bool, add_eos: bool
    ) -> tuple[pa.Array, pa.Array]:
        normalized, alignments = zip(
            *map(self._normalize, texts.cast(pa.binary()).to_pylist())
        )
        words = self._cut(pa.array(normalized, pa.binary()))
        ids, row_offsets = words.expand(
            self._memo.results(words.distinct, self._packed_ids), np.int32
        )
        sizes = self._sizes.take(ids, mode="clip")
        is_unknown = ids < 0
        sizes[is_unknown] = -ids[is_unknown]
        ids = np.where(is_unknown, np.int32(self._library.unk_id()), ids)

        # Each text has one more boundary than pieces, and one more alignment entry than bytes.
        shifts = np.arange(len(row_offsets))
        boundaries = np.concatenate(alignments)[
            lengths_to_offsets(np.insert(sizes, row_offsets[1:-1], 1))
        ]
        if add_bos:
            starts = (row_offsets + shifts)[:-1]
            ids = np.insert(ids, row_offsets[:-1], self._library.bos_id())
            boundaries = np.insert(boundaries, starts, boundaries[starts])
            row_offsets = row_offsets + shifts
        if add_eos:
            ends = (row_offsets + shifts)[1:] - 1
            ids = np.insert(ids, row_offsets[1:], self._library.eos_id())
            boundaries = np.insert(boundaries, ends, boundaries[ends])
            row_offsets = row_offsets + shifts
        return to_lists(ids, row_offsets), to_lists(boundaries, row_offsets + shifts)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, row_offsets = from_lists(id_lists)
        is_valid = (ids >= 0) & (ids < len(self._sizes))
        ids = np.where(is_valid, ids, self._library.unk_id()).astype(np.int32)
        texts = [
            self._library.decode(ids[start:end])
            for start, end in zip(row_offsets, row_offsets[1:])
        ]
        return pa.array(texts, pa.string(), mask=id_lists.is_null().to_numpy(False))


def _load_codec(
    model_file: str, add_bos: bool = False, add_eos: bool = False
) -> WorkerSingleton:
    content = read_tokenizer_file(model_file)
    processor = SentencePieceProcessor(model_proto=content)
    if (add_bos and processor.bos_id() < 0) or (add_eos and processor.eos_id() < 0):
        raise ValueError(f"{model_file} lacks the begin or end id that was asked for.")
    return WorkerSingleton(_Codec, content)


def encode_pieces(
    text: Column | str, model_file: str, add_bos: bool = True, add_eos: bool = True
) -> Column:
    """Return a struct of the full text's SentencePiece ``ids`` and their byte ``offsets``.

    Piece ``i`` spans bytes ``offsets[i]`` to ``offsets[i + 1]`` (exclusive) of the original UTF-8
    text. If one character produces several pieces, the last gets its span and the others get empty
    spans, as do the BOS and EOS tokens. Null text is treated as empty. The result is a column
    expression, so it does not affect other columns and works on an empty DataFrame.
    """
    codec = _load_codec(model_file, add_bos, add_eos)

    def encode(texts: pa.Array) -> pa.Array:
        columns = codec.get().encode(texts, add_bos, add_eos)
        return pa.StructArray.from_arrays(columns, ["ids", "offsets"])

    return map_text_column(
        text, encode, "STRUCT<ids: ARRAY<INT>, offsets: ARRAY<INT>>", _CHUNK_FRACTION
    )


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """Decode an array of token ids to text.

    A null array returns null. Null or out-of-range ids decode as the unknown token.
    """
    codec = _load_codec(model_file)

    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.get().decode(id_lists)

    return F.arrow_udf(decode, "STRING")(ids)


def round_trip(
    text: Column | str, model_file: str, add_bos: bool = True, add_eos: bool = True
) -> Column:
    """Combine `encode_pieces` and `decode_pieces` in one pass to inspect how a model alters text.

    Returns a struct of ``packed_ids`` (little-endian 32-bit integers), ``offsets`` and ``decoded``.
    """
    codec = _load_codec(model_file, add_bos, add_eos)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids, offsets = codec.get().encode(texts, add_bos, add_eos)
        values, row_offsets = from_lists(ids)
        columns = [
            to_binary(values.astype("<u4"), row_offsets),
            offsets,
            codec.get().decode(ids),
        ]
        return pa.StructArray.from_arrays(columns, ["packed_ids", "offsets", "decoded"])

    return_type = "STRUCT<packed_ids: BINARY, offsets: ARRAY<INT>, decoded: STRING>"
    return map_text_column(text, encode_and_decode, return_type)
