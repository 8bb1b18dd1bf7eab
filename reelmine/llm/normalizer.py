"""SentencePiece normalization that tracks the source offset of each output byte."""

from __future__ import annotations

import re

import numpy as np

from reelmine.llm.arrays import lengths_to_offsets, concat_ranges
from reelmine.llm.piece_model import SPACE_SIGN, USER_DEFINED, PieceModel

_SPACE = 0x20
_UNCHANGED = -1


class CharacterMap:
    """Precompiled normalization rules: a double-array trie of patterns followed by replacements."""

    def __init__(self, compiled: bytes):
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_bytes // 4, 4).astype(np.int64)
        # Unpack the bit fields of each double-array unit.
        self._label = units & 0x800000FF
        self._ends_rule = (units & 0x100) > 0
        self._children = (units >> 10) << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self.replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_bytes)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def longest_rules(
        self, data: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end (0 if none) and replacement offset of the longest match at each start."""
        ends = np.zeros(len(starts), np.int64)
        replacement_offsets = np.full(len(starts), _UNCHANGED)
        active, pos = np.arange(len(starts)), starts
        nodes = np.full(len(starts), self._children[0])
        while len(active):
            units = nodes ^ data[pos]
            is_match = self._label[units] == data[pos]
            active = active[is_match]
            pos = pos[is_match] + 1
            units = units[is_match]
            nodes = units ^ self._children[units]
            is_terminal = self._ends_rule[units]
            ends[active[is_terminal]] = pos[is_terminal]
            replacement_offsets[active[is_terminal]] = self._value[nodes[is_terminal]]
            in_bounds = pos < len(data)
            active = active[in_bounds]
            pos = pos[in_bounds]
            nodes = nodes[in_bounds]
        return ends, replacement_offsets

    def sizes(self, offsets: np.ndarray) -> np.ndarray:
        """Return the byte length of the replacement starting at each offset."""
        return self._terminators[np.searchsorted(self._terminators, offsets)] - offsets


class Normalizer:
    """Applies a model's normalization rules, followed by its whitespace handling."""

    def __init__(self, model: PieceModel):
        self._rules = CharacterMap(model.character_map) if model.character_map else None
        self._dummy_prefix = model.dummy_prefix
        self._squeeze = model.squeeze_spaces
        user_defined = sorted(model.of_kind(USER_DEFINED), key=len, reverse=True)
        pattern = b"|".join(
            re.escape(piece.replace(b" ", SPACE_SIGN)) for piece in user_defined
        )
        self._protected = re.compile(b"(?=(%s))" % pattern) if user_defined else None

    def _rewrite(self, raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rewritten bytes and each character or match's source offset and new size."""
        data = np.frombuffer(raw, np.uint8)
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        char_ends = np.append(starts[1:], len(data))
        if self._rules is None:
            return data, starts, char_ends - starts

        ends, replacement_offsets = self._rules.longest_rules(data, starts)
        for match in self._protected.finditer(raw) if self._protected else ():
            index = np.searchsorted(starts, match.start())
            ends[index], replacement_offsets[index] = match.end(1), _UNCHANGED
        is_segment_start = np.ones(len(starts), bool)
        consumed = 0
        for index in np.flatnonzero(ends > char_ends):
            if starts[index] >= consumed:
                consumed = ends[index]
                is_segment_start[index + 1 : np.searchsorted(starts, consumed)] = False

        starts = starts[is_segment_start]
        replacement_offsets = replacement_offsets[is_segment_start]
        sizes = np.diff(starts, append=len(data))
        is_replaced = replacement_offsets != _UNCHANGED
        unchanged_bytes = data[np.repeat(~is_replaced, sizes)]
        sizes[is_replaced] = self._rules.sizes(replacement_offsets[is_replaced])
        is_new = np.repeat(is_replaced, sizes)
        text = np.empty(len(is_new), np.uint8)
        text[~is_new] = unchanged_bytes
        text[is_new] = self._rules.replacements[
            concat_ranges(replacement_offsets[is_replaced], sizes[is_replaced])
        ]
        return text, starts, sizes

    def __call__(self, raw: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text, with unescaped spaces, and its alignment to ``raw``.

        The alignment holds the source offset of each output byte, followed by the end offset.
        """
        if not raw:
            return b"", np.zeros(1, np.int32)
        text, starts, sizes = self._rewrite(raw)
        alignment = np.repeat(starts.astype(np.int32), sizes)
        content_start = 0
        if self._squeeze:
            is_space = np.append(text == _SPACE, False)
            is_single_space = (sizes == 1) & is_space[lengths_to_offsets(sizes)[:-1]]
            content_start = starts[~is_single_space].min(initial=len(raw))
            # Drop leading spaces. In other runs, keep only those from the first source character.
            spaces = np.flatnonzero(is_space)
            run_starts = np.maximum.accumulate(
                np.where(is_space[spaces - 1], 0, spaces)
            )
            redundant = spaces[
                (run_starts == 0) | (alignment[run_starts] != alignment[spaces])
            ]
            text, alignment = np.delete(text, redundant), np.delete(
                alignment, redundant
            )

        text = b" " * self._dummy_prefix + text.tobytes()
        prefix_alignment = np.full(int(self._dummy_prefix), content_start)
        alignment = np.concatenate(
            [prefix_alignment, alignment, [len(raw)]], dtype=np.int32
        )
        if SPACE_SIGN in text:
            marker_starts = np.array(
                [match.start() for match in re.finditer(SPACE_SIGN, text)]
            )
            text = text.replace(SPACE_SIGN, b" ")
            alignment = np.delete(
                alignment, np.concatenate([marker_starts + 1, marker_starts + 2])
            )
        if self._squeeze:
            text = text.rstrip(b" ")
        return text, alignment[: len(text) + 1]
