"""Utilities for loading and inspecting pretrained tokenizer files.

Files are read on the driver and broadcast, so executors do not need a local copy.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Matches English contractions, letter runs, single digits and symbol runs, but not whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# Byte-level tokenizers start a new piece when one of these bytes follows a letter.
PIECE_START_BYTES = b'\n\t.,:;!?")*#$%&/'
# Latin and Cyrillic letters that are already normalised and lowercase to a single character.
_SINGLE_PIECE_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+$"


def is_single_piece(words: pa.Array) -> np.ndarray:
    """Flag words that pre-tokenizers never split: common letters with an optional leading space."""
    return pc.match_substring_regex(
        words.cast(pa.string()), _SINGLE_PIECE_PATTERN
    ).to_numpy(False)


def byte_alphabet() -> str:
    """Return the byte-level alphabet: visible bytes map to themselves, others to U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    return "".join(
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    )


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against ``$TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def normalizer_steps(config: dict) -> list[dict]:
    """Return the normalisers of a ``tokenizers`` configuration, in order."""
    normalizer = config["normalizer"]
    return normalizer.get("normalizers", [normalizer]) if normalizer else []


def encodes_word_by_word(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the full text.

    Words come from `leading_space_words`, with additional splits at `PIECE_START_BYTES`. This holds
    for both common byte-level BPE variants: one keeps each word's leading space, and the other
    drops whitespace and uses an end-of-word suffix.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    safe_normalizers = [
        {"type": "NFC"},
        {"type": "Lowercase"},
        *([COLLAPSE_WHITESPACE] if splits else []),
    ]
    return (
        config["model"]["type"] == "BPE"
        and not config["model"].get("dropout")
        and byte_level.get("type") == "ByteLevel"
        and not byte_level["add_prefix_space"]
        and splits
        == ([] if byte_level.get("use_regex", True) else [WORD_PRE_TOKENIZER])
        and all(step in safe_normalizers for step in normalizer_steps(config))
        and not any(
            set(token["content"].encode()) & set(b" " + PIECE_START_BYTES)
            or token["content"].isalpha()
            or any(
                token[flag]
                for flag in ("lstrip", "rstrip", "single_word", "normalized")
            )
            for token in config["added_tokens"]
        )
    )
