"""Parse the SentencePiece model fields that the library does not expose."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

# The marker that SentencePiece uses to escape spaces in pieces.
SPACE_SIGN = "▁".encode()

# Field numbers and enum values from the published protobuf format.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_KIND = 1, 3
_MODEL_KIND, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_BPE = 2
_VARINT, _FIXED_64, _SIZED, _FIXED_32 = 0, 1, 2, 5


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            fixed_size = {_FIXED_64: 8, _FIXED_32: 4}.get(tag & 7)
            size, pos = (fixed_size, pos) if fixed_size else _read_varint(message, pos)
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model. ``pieces`` is indexed by token id, with spaces unescaped."""

    pieces: list[bytes]
    kinds: list[int]
    is_bpe: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        fields = list(_iter_protobuf_fields(content))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for field, value in fields
            if field == _PIECES
        ]
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for field, value in fields if field == spec_field)
                )
            )
            for spec_field in (_TRAINER, _NORMALIZER)
        )
        if trainer.get(_SPACE_AS_SUFFIX) or not normalizer.get(_ESCAPE_SPACES, True):
            raise ValueError("Only models that mark the start of a word are supported.")
        return cls(
            pieces=[piece[_PIECE_TEXT].replace(SPACE_SIGN, b" ") for piece in pieces],
            kinds=[piece.get(_PIECE_KIND, NORMAL) for piece in pieces],
            is_bpe=trainer.get(_MODEL_KIND) == _BPE,
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        )

    def of_kind(self, target_kind: int) -> list[bytes]:
        return [
            piece for piece, kind in zip(self.pieces, self.kinds) if kind == target_kind
        ]


def without_normalisation(content: bytes) -> bytes:
    """Return the serialized model with normalization disabled, for already normalized text.

    Relies on appended protobuf fields overriding earlier ones.
    """
    tags = (_CHARACTER_MAP << 3 | _SIZED, _DUMMY_PREFIX << 3, _SQUEEZE_SPACES << 3)
    overrides = b"".join(bytes([tag, 0]) for tag in tags)
    return content + bytes([_NORMALIZER << 3 | _SIZED, len(overrides)]) + overrides
