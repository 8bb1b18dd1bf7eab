"""Probes for freed memory that a worker's allocator retains until explicitly released."""

import os
import sys
from pathlib import Path

import numpy as np
from pyspark import AccumulatorParam

GARBAGE_MB = 200


def make_memory_probe(spark):
    """Return a pair of functions for measuring worker memory retention.

    The first runs in a task, where it allocates `GARBAGE_MB` and frees nearly all of it. The second
    returns the most memory retained by any worker, in MB.
    """

    class MinByWorkerParam(AccumulatorParam):
        def zero(self, value):
            return {}

        def addInPlace(self, left, right):
            return left | {pid: min(mb, left.get(pid, mb)) for pid, mb in right.items()}

    baseline_rss = spark.sparkContext.accumulator({}, MinByWorkerParam())
    n_chunks = 20 * GARBAGE_MB

    def get_rss_mb(pid):
        pages = int(Path(f"/proc/{pid}/statm").read_text().split()[1])
        return pages * os.sysconf("SC_PAGE_SIZE") / 1e6

    def fragment_heap():
        baseline_rss.add({os.getpid(): get_rss_mb(os.getpid())})
        chunks = [np.ones(50_000, np.uint8) for _ in range(n_chunks)]
        # Keep a few chunks alive after the task so the heap cannot shrink automatically.
        sys.kept_pieces = chunks[::-200]

    def get_retained_mb():
        return max(get_rss_mb(pid) - mb for pid, mb in baseline_rss.value.items())

    return fragment_heap, get_retained_mb


def patch_with_memory_probe(spark, monkeypatch, module, name):
    """Patch a function to fragment the heap first, and return a callable reporting retained MB."""
    (fragment_heap, get_retained_mb), original = make_memory_probe(spark), getattr(
        module, name
    )

    def wrapper(*args):
        fragment_heap()
        return original(*args)

    monkeypatch.setattr(module, name, wrapper)
    return get_retained_mb
