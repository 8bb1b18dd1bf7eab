"""Candidate generation: pairs of sets that share a join key and may meet a similarity threshold."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.set_table import MASKS
from reelmine.plans import skew
from reelmine.plans.blocks import block_count, factorise_rows, map_blocks, run_starts

# Hot keys are detected by sampling one in this many sets.
_CENSUS_ONE_IN = 16
# Number of key matches that a task filters per batch.
BATCH_MEETINGS = 500_000

_DESCRIPTION = ("size", "popular")
# Optional pruning columns for nearest-neighbour search: how many of a set's elements also occur in
# other sets, and the similarity and id of its k-th best neighbour so far.
BAR = ("n_shareable", "bar", "bar_id")


@dataclass(frozen=True)
class OverlapThreshold:
    """Minimum overlap between two sets, as an absolute count or a Jaccard similarity."""

    min_common: int = 1
    min_jaccard: Fraction = Fraction(0)

    @classmethod
    def of_overlap(cls, min_common: int) -> OverlapThreshold:
        if min_common < 1:
            raise ValueError("min_common must be at least 1")
        return cls(min_common)

    @classmethod
    def of_jaccard(cls, threshold: float) -> OverlapThreshold:
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        return cls(min_jaccard=Fraction(threshold).limit_denominator(1_000_000))

    @property
    def _share_of_both(self) -> Fraction:
        return self.min_jaccard / (1 + self.min_jaccard)

    def _sql(self, size: str, ratio: Fraction) -> str:
        p, q = ratio.as_integer_ratio()
        return f"greatest({self.min_common}, ({p} * ({size}) + {q - 1}) DIV {q})"

    def between(self, size: str, other_size: str) -> str:
        """Return SQL for the minimum overlap required between sets of the given sizes."""
        return self._sql(f"{size} + {other_size}", self._share_of_both)

    def with_any_smaller(self, size: str) -> str:
        """Return SQL for the minimum overlap required with any set of equal or smaller size."""
        return self._sql(size, self.min_jaccard)

    def overlaps(self, summed_sizes: np.ndarray) -> np.ndarray:
        """Return each pair's required overlap. NumPy equivalent of `between` for use in a task."""
        p, q = self._share_of_both.as_integer_ratio()
        return np.maximum(self.min_common, (p * summed_sizes + q - 1) // q)


def meetings(
    entries: DataFrame, keys: Sequence[str], n_entries: int, required: OverlapThreshold
) -> DataFrame:
    """Self-join on ``keys``, returning ``x, y``, their ``size`` and ``popular``, and ``weight``.

    Each entry has the join keys, a ``set_id`` with its ``size``, ``popular`` element count and
    bitmasks, and two flags. ``x`` is the smaller set, and ``as_x`` is false if the entry can only
    be the larger side. ``weight`` counts a pair's matches on keys for which ``counts`` is true.
    Pairs whose sizes or bitmasks rule out the required overlap are pruned within the task.
    If the entries have the `BAR` columns, so are pairs that can reach neither side's threshold.
    """
    blocked = assign_blocks(entries, keys, n_entries)
    n_blocks = block_count(entries.sparkSession, n_entries)
    id_type = dict(entries.dtypes)["set_id"]
    stat_columns = [f"{name}_{side}" for name in _DESCRIPTION for side in "xy"]
    count_fields = ", ".join(f"{name} BIGINT" for name in (*stat_columns, "weight"))
    schema = f"x {id_type}, y {id_type}, {count_fields}"
    # Matches are already aggregated per block, so shuffle them without another partial aggregation.
    return (
        map_blocks(blocked, partial(_screen, keys, required), schema, n_blocks)
        .repartition("x", "y")
        .groupBy("x", "y", *stat_columns)
        .agg(F.expr("sum(weight) AS weight"))
    )


def assign_blocks(entries: DataFrame, keys: Sequence[str], n_entries: int) -> DataFrame:
    """Add the ``block``, ``tile`` and ``as_y`` columns required by `EntryBlock`.

    Non-skewed keys share blocks. A hot key is split into a grid of tiles, each in its own block,
    and each entry is replicated across its row as ``x`` and down its column as ``y``.
    """
    n_blocks = block_count(entries.sparkSession, n_entries)
    tiles_per_sample = f"{_CENSUS_ONE_IN} / {skew.TILE_ROWS}"
    hot_key_grids = (
        entries.filter(f"pmod(xxhash64(set_id), {_CENSUS_ONE_IN}) = 0")
        .groupBy(*keys)
        .agg(
            F.expr(f"int(ceil(count_if(as_x) * {tiles_per_sample})) AS x_tiles"),
            F.expr(f"int(ceil(count(*) * {tiles_per_sample})) AS y_tiles"),
        )
        .filter("y_tiles > 1")
        .orderBy(F.desc("y_tiles"))
        .limit(skew.MAX_HOT_KEYS)
    )
    height = "greatest(x_tiles, 1)"
    width = "greatest(y_tiles, 1)"
    tile_row = f"pmod(hash(set_id, 0) + if(copy < {height}, copy, 0L), {height})"
    tile_column = f"pmod(hash(set_id, 1) + greatest(copy + 1L - {height}, 0), {width})"
    tile_hash = f"hash({', '.join(keys)}, tile)"
    return (
        entries.join(F.broadcast(hot_key_grids), list(keys), "left")
        .selectExpr(
            "*", f"explode(sequence(0, {height} + if(as_x, {width}, 1) - 2)) AS copy"
        )
        .selectExpr(
            "* EXCEPT (x_tiles, y_tiles, copy, as_x)",
            f"as_x AND copy = 0 OR copy >= {height} AS as_x",
            f"copy < {height} AS as_y",
            f"{tile_row} * {width} + {tile_column} AS tile",
            f"if(y_tiles IS NULL, pmod({tile_hash}, {n_blocks}), {tile_hash}) AS block",
        )
    )


class EntryBlock:
    """The entries of one block within a task, with their distinct ``sets`` ranked by size."""

    def __init__(self, entries: pa.Table, keys: Sequence[str]):
        self._entries = entries
        self._rank, unique_rows = factorise_rows(
            entries["size"].to_numpy(), entries["set_id"].to_numpy()
        )
        self._tile, _ = factorise_rows(
            *(entries[name].to_numpy() for name in (*keys, "tile"))
        )
        self.sets = entries.take(unique_rows)

    def meetings(
        self, min_jaccard: Fraction = Fraction(0)
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of matches as the row index of the ``x`` entry and the ranks of ``x, y``.

        When sorted by tile and rank, an entry's matches form a contiguous range that ends at the
        first set too large to reach ``min_jaccard`` with it. No reference to a batch is retained,
        so its memory is freed as soon as the caller releases it.
        """
        n_sets = len(self.sets)
        size = self.sets["size"].to_numpy()
        postings = np.sort(
            (self._tile * n_sets + self._rank)[self._entries["as_y"].to_numpy()]
        )
        query_rows = np.flatnonzero(self._entries["as_x"].to_numpy())
        query_rows = query_rows[np.argsort(self._rank[query_rows])]
        tile_offsets = self._tile[query_rows] * n_sets
        ranks = self._rank[query_rows]
        p, q = min_jaccard.as_integer_ratio()
        rank_limits = np.searchsorted(size * p, size * q, side="right")
        starts = np.searchsorted(postings, tile_offsets + ranks, side="right")
        n_matches = (
            np.searchsorted(postings, tile_offsets + rank_limits[ranks]) - starts
        )

        def expand_batch(batch: np.ndarray) -> tuple[np.ndarray, ...]:
            fan_out = n_matches[batch]
            rows = np.repeat(query_rows[batch], fan_out)
            offsets = np.repeat(starts[batch] + fan_out - np.cumsum(fan_out), fan_out)
            return (
                rows,
                self._rank[rows],
                postings[offsets + np.arange(len(rows))] % n_sets,
            )

        batch_starts = run_starts(np.cumsum(n_matches) // BATCH_MEETINGS)
        return map(expand_batch, np.split(np.arange(len(query_rows)), batch_starts[1:]))


def _may_reach_threshold(
    sets: pa.Table, x: np.ndarray, y: np.ndarray, max_overlap: np.ndarray
) -> np.ndarray:
    ids, size, n_shareable, threshold, threshold_id = (
        sets[name].to_numpy() for name in ("set_id", "size", *BAR)
    )
    max_overlap = np.minimum(max_overlap, np.minimum(n_shareable[x], n_shareable[y]))
    upper_bound = max_overlap / (size[x] + size[y] - max_overlap)

    def may_enter_top_k(query: np.ndarray, candidate: np.ndarray) -> np.ndarray:
        return (upper_bound > threshold[query]) | (upper_bound == threshold[query]) & (
            ids[candidate] <= threshold_id[query]
        )

    return may_enter_top_k(x, y) | may_enter_top_k(y, x)


def _screen(
    keys: Sequence[str], required: OverlapThreshold, entries: pa.Table
) -> Iterator[pa.Table]:
    """Apply the bitmap filter to one block's matches and aggregate them per pair.

    Each step is a separate function, so its temporary arrays are freed before the next one starts.
    """
    block = EntryBlock(entries, keys)
    sets = block.sets
    is_counted = entries["counts"].to_numpy()
    size, *masks = (sets[name].to_numpy() for name in ("size", *MASKS))

    def filter_matches(rows: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        max_overlap = size[x]
        for mask in masks:
            max_overlap -= np.bitwise_count((mask[x] & ~mask[y]).view(np.uint64))
        is_candidate = max_overlap >= required.overlaps(size[x] + size[y])
        if set(BAR) <= set(sets.column_names):
            is_candidate &= _may_reach_threshold(sets, x, y, max_overlap)
        # Pack each match with the ``counts`` flag in the lowest bit and the pair in the rest.
        return np.sort((2 * (x * len(sets) + y) + is_counted[rows])[is_candidate])

    def aggregate_matches(matches: np.ndarray) -> pa.Table:
        starts = run_starts(matches >> 1)
        side_indices = dict(zip("xy", np.divmod(matches[starts] >> 1, len(sets))))
        columns = {side: sets["set_id"].take(idx) for side, idx in side_indices.items()}
        for name in _DESCRIPTION:
            columns |= {
                f"{name}_{side}": sets[name].take(idx)
                for side, idx in side_indices.items()
            }
        return pa.table({**columns, "weight": np.add.reduceat(matches & 1, starts)})

    return map(
        aggregate_matches, starmap(filter_matches, block.meetings(required.min_jaccard))
    )
