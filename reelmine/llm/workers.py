"""Python worker state reused across tasks. Losing it affects performance, not results."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Cache capacity in words, and the maximum length of a word worth caching.
MEMO_WORDS = 300_000
MAX_CACHED_WORD_BYTES = 48


def disable_huge_pages() -> None:
    """Disable NumPy huge pages in this worker, equivalent to NUMPY_MADVISE_HUGEPAGE=0.

    On a virtual machine, huge page faults for short-lived arrays can outweigh the computation.
    """
    np._core.multiarray._set_madvise_hugepage(False)


class WorkerSingleton:
    """An object built lazily, once per worker, from broadcast arguments of bounded size."""

    def __init__(self, build: Callable[..., Any], *arguments: Any):
        self._build = build
        self._shared = SparkSession.active().sparkContext.broadcast(
            {"arguments": arguments}
        )

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["arguments"])
        return state["built"]


class WordCache:
    """A least-frequently-used (LFU) cache of packed per-word results, stored in flat arrays."""

    def __init__(self) -> None:
        self._words = self._results = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.int32)

    def results(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the result for each distinct word, calling ``compute`` on the cache misses."""
        indices = (
            pc.index_in(words, self._words).fill_null(-1).to_numpy(False, writable=True)
        )
        misses = words.filter(indices < 0)
        if len(misses):
            indices[indices < 0] = len(self._words) + np.arange(len(misses))
            self._results = pa.concat_arrays([self._results, compute(misses)])
            self._words = pa.concat_arrays([self._words, misses])
            self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[indices] += 1
        results = self._results.take(indices)

        keep_mask = pc.binary_length(self._words).to_numpy() <= MAX_CACHED_WORD_BYTES
        if (
            len(keep_mask) > MEMO_WORDS
            or self._words.nbytes > MEMO_WORDS * MAX_CACHED_WORD_BYTES
        ):
            keep_mask[np.argsort(self._uses, kind="stable")[: -MEMO_WORDS // 2]] = False
            self._words, self._results = self._words.filter(
                keep_mask
            ), self._results.filter(keep_mask)
            self._uses = self._uses[keep_mask]
        return results
