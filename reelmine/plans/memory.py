"""Helpers for releasing a Python worker's unused memory to the operating system.

Spark reuses its workers, and their allocators retain freed memory. Without an explicit release, a
worker holds Arrow's peak allocation plus NumPy's, even while idle.
"""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa


def release_memory() -> None:
    """Release memory freed by Arrow and, where the C library supports it, by NumPy."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def with_memory_release(
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Wrap a batch function to call `release_memory` after its arrays have been freed."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return wrapper
