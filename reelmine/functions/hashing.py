"""Seeded hashes for sampling and MinHash."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

MINHASH_MODULUS = 2**31 - 1
# Multiplier and offset of each of the twelve hashes in a stored signature.
MINHASH_COEFFICIENTS = (
    (11, 31),
    (131, 7),
    (173, 13),
    (17, 11),
    (7, 19),
    (113, 311),
    (53, 731),
    (193, 387),
    (117, 3317),
    (13, 37),
    (19, 73),
    (31, 37),
)


def sampling_priority(key: str, seed: int = 0) -> Column:
    """A repeatable random sort key: the ``k`` smallest are a uniform sample of the keys."""
    return F.expr(f"md5(concat('{seed:d}:', string({key})))")


def affine_hashes(
    column: str = "element",
    coefficients: Sequence[tuple[int, int]] = MINHASH_COEFFICIENTS,
    modulus: int = MINHASH_MODULUS,
) -> list[Column]:
    """``(a * x + b) mod m`` of an integer column, which any other system can reproduce.

    The value is reduced before it is multiplied, so no 64-bit id overflows.
    """
    return [
        F.expr(f"pmod({a}L * pmod({column}, {modulus}L) + {b}, {modulus}L)")
        for a, b in coefficients
    ]


def seeded_hashes(
    column: str = "element", n_hashes: int = 12, seed: int = 0
) -> list[Column]:
    """Independent, well-mixed hashes of a column of any type."""
    return [
        F.expr(f"xxhash64({seed}L, {index}, {column})") for index in range(n_hashes)
    ]


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Inside a task: a one-to-one hash of unsigned 64-bit integers, with SplitMix64's constants."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
