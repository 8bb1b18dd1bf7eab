"""Peak worker memory while generating candidate pairs from large buckets."""

import tracemalloc

import numpy as np
import pyarrow as pa

from reelmine.operators.set_table import MASKS
from reelmine.operators.similarity import pairing


def test_candidate_batch_is_freed_before_next_is_allocated():
    n_buckets, n_sets = 5, 1_000
    ids = np.arange(n_buckets * n_sets)
    ones = dict.fromkeys(["size", "popular", "tile", *MASKS], np.ones_like(ids))
    flags = dict.fromkeys(["as_x", "as_y", "counts"], ids >= 0)
    entries = pa.table({"set_id": ids, "bucket": ids // n_sets, **ones, **flags})

    tracemalloc.start()
    try:
        tables = pairing._screen(
            ["bucket"], pairing.OverlapThreshold.of_jaccard(0.5), entries
        )
        n_pairs = sum(map(len, tables))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_pairs == n_buckets * n_sets * (n_sets - 1) // 2
    assert peak_bytes < 9 * ids.itemsize * pairing.BATCH_MEETINGS
