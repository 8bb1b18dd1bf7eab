"""DGIM window estimates (Datar, Gionis, Indyk and Motwani, 2002), parallelised within a feed.

The sequential algorithm processes one bit at a time: expire any bucket that ends outside the
window, add a bucket of size 1 for each one, and merge the two oldest whenever three buckets have
the same size. The estimate is the sum of the bucket sizes minus half the oldest.

The buckets always cover a contiguous range of the most recent ones, and the number covered
determines every bucket size. Given the bits in the window, the state therefore reduces to one small
integer: the number of *stale* ones, which have left the window but are still in the oldest bucket.
This allows the segments of a feed to be processed independently. Each segment first builds a
transition table from every possible entry state to its exit state. The tables are composed along
the feed, and each segment is then evaluated from its actual entry state. The result is identical
to that of the sequential algorithm.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.text import count_ones
from reelmine.operators.feeds.bits import (
    WINDOW,
    parse_bit_runs,
    split_into_segments,
    with_run_positions,
)
from reelmine.plans.skew import lookup_join
from reelmine.plans.staging import stage, stage_with_metrics

# Maximum transition tables composed in one row. Longer feeds are composed hierarchically.
CHAIN_LENGTH = 256
# Maximum segments per Arrow batch returned to the JVM.
_SEGMENTS_PER_BATCH = 64

_ERROR_PCT_SQL = "100 * try_divide(abs(actual - estimate), actual)"


class _Segment:
    """The task-local bits of one segment, prefixed with the preceding window.

    Ones are indexed in order, after one placeholder per possible stale one. A state is the number
    of expired ones, meaning those no longer covered by any bucket.
    """

    def __init__(self, text: bytes, window: int):
        self.window = window
        self.max_stale = 2 ** (window.bit_length() - 1) - 1
        bits = np.frombuffer(text, np.uint8) == ord("1")
        self.seen = self.max_stale + np.cumsum(bits)
        self.ones = np.concatenate([np.full(self.max_stale, -1), np.flatnonzero(bits)])

        # For each state, the next bucket to expire has the smallest size that is still unmerged
        # when its most recent one leaves the window.
        expiries = self.ones + window
        seen_at_expiry = self.seen[np.minimum(expiries, len(bits)) - 1]
        states = np.arange(len(self.ones) + 1)
        self.successor = states.copy()
        for size in reversed([1 << power for power in range(window.bit_length())]):
            candidates = states[: max(len(states) - size, 0)]
            unmerged = candidates[
                seen_at_expiry[size - 1 :] - candidates <= 4 * size - 2
            ]
            self.successor[unmerged] = unmerged + size * (
                expiries[unmerged + size - 1] < len(bits)
            )

    def exit_states(self) -> np.ndarray:
        """Return the final stale count for each possible initial stale count."""
        final_states = self.successor
        while ((next_states := final_states[final_states]) != final_states).any():
            final_states = next_states
        stale = self.seen[-1 - self.window] - final_states[self.max_stale :: -1]
        return stale.clip(0, self.max_stale)

    def covered(self, stale: int) -> np.ndarray:
        """Return the number of ones in buckets after each bit, excluding the prefix."""
        states = [self.max_stale - stale]
        while (next_state := self.successor[states[-1]]) != states[-1]:
            states.append(next_state)
        expiries = self.ones[np.array(states[1:], dtype=int) - 1]
        seen = self.seen[self.window :]
        return seen - np.repeat(states, np.diff(expiries, prepend=0, append=len(seen)))


def _estimate_count(covered: np.ndarray) -> np.ndarray:
    """Estimate the window count as the covered ones minus half the oldest bucket.

    With ``n`` ones covered, the oldest bucket has size ``2 ** (floor(log2(n + 1)) - 1)``.
    """
    return covered - (1 << np.frexp(covered + 1)[1]) // 8


def _exits(segment: _Segment, stale: int | None) -> tuple[np.ndarray]:
    exit_states = segment.exit_states()
    return (
        exit_states if stale is None else np.full_like(exit_states, exit_states[stale]),
    )


def _trace_segment(segment: _Segment, stale: int) -> tuple[np.ndarray, np.ndarray]:
    actual = segment.seen[segment.window :] - segment.seen[: -segment.window]
    return _estimate_count(segment.covered(stale)), actual


def _final_buckets(segment: _Segment, stale: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the end positions and sizes of the final buckets, oldest first.

    A size has two buckets if the corresponding bit of ``covered + 1`` is set.
    """
    size_mask = int(segment.covered(stale)[-1]) + 1
    powers = np.arange(size_mask.bit_length() - 1)[::-1]
    sizes = np.repeat(1 << powers, 1 + (size_mask >> powers & 1))
    end_indices = len(segment.ones) - size_mask + np.cumsum(sizes)
    return segment.ones[end_indices] + 1 - segment.window, sizes


def _map_segments(
    segments: DataFrame, window: int, kernel: Callable, *output_cols: str
) -> DataFrame:
    """Apply ``kernel`` to each segment, replacing ``bits`` and ``stale`` with its output arrays."""
    passthrough_schema = segments.drop("bits", "stale").schema

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _SEGMENTS_PER_BATCH):
                rows = batch.slice(offset, _SEGMENTS_PER_BATCH)
                results = [
                    kernel(_Segment(bits.encode(), window), stale)
                    for bits, stale in zip(
                        rows["bits"].to_pylist(), rows["stale"].to_pylist()
                    )
                ]
                rows = rows.drop_columns(["bits", "stale"])
                for name, arrays in zip(output_cols, zip(*results)):
                    rows = rows.append_column(
                        name, pa.array(arrays, pa.list_(pa.int64()))
                    )
                yield rows

    output_ddl = ", ".join(f"{name} ARRAY<BIGINT>" for name in output_cols)
    return segments.mapInArrow(
        apply_kernel, f"{passthrough_schema.toNullable().toDDL()}, {output_ddl}"
    )


def _propagate_states(transitions: DataFrame, max_segments: int) -> DataFrame:
    """Propagate states along each feed with a prefix scan over its transition tables.

    Returns ``feed_id, segment, entry`` for the segment after each ``feed_id, segment, exits`` row.
    """
    chains = transitions.groupBy(
        "feed_id", F.expr(f"segment DIV {CHAIN_LENGTH} AS segment")
    ).agg(F.expr("sort_array(collect_list(struct(segment, exits))).exits AS maps"))
    if max_segments <= CHAIN_LENGTH:
        chains = chains.selectExpr("*", "0L AS entry")
    else:
        chains = stage(chains)
        composed = chains.selectExpr(
            "feed_id",
            "segment",
            """aggregate(maps, sequence(0L, size(maps[0]) - 1),
                         (states, next) -> transform(states, state -> next[state])) AS exits""",
        )
        entry_states = _propagate_states(
            composed, math.ceil(max_segments / CHAIN_LENGTH)
        )
        chains = chains.join(entry_states, ["feed_id", "segment"], "left").fillna(
            0, "entry"
        )
    scan_step_sql = (
        "(states, next) -> array_append(states, next[element_at(states, -1)])"
    )
    return (
        chains.selectExpr(
            "feed_id",
            "segment",
            f"posexplode(aggregate(maps, array(entry), {scan_step_sql})) AS (step, entry)",
        )
        .filter("step > 0")
        .selectExpr("feed_id", f"segment * {CHAIN_LENGTH} + step AS segment", "entry")
    )


def _with_entry_states(segments: DataFrame, window: int) -> DataFrame:
    """Populate ``stale`` for all segments, given its value in each feed's first segment."""
    segments, metrics = stage_with_metrics(
        segments, longest="coalesce(max(segment), 0)"
    )
    if not metrics["longest"]:
        return segments
    non_final = segments.filter("NOT is_last").select(
        "feed_id", "segment", "bits", "stale"
    )
    entry_states = _propagate_states(
        _map_segments(non_final, window, _exits, "exits"), metrics["longest"]
    )
    return (
        segments.join(entry_states, ["feed_id", "segment"], "left")
        .withColumn("stale", F.expr("coalesce(stale, entry)"))
        .drop("entry")
    )


def _compute_traces(lines: DataFrame, window: int, *passthrough_cols: str) -> DataFrame:
    segments = split_into_segments(
        with_run_positions(parse_bit_runs(lines)), window
    ).selectExpr(
        "feed_id",
        "segment",
        "start",
        "is_last",
        "bits",
        "if(segment = 0, 0L, NULL) AS stale",
        *passthrough_cols,
    )
    return _map_segments(
        _with_entry_states(segments, window),
        window,
        _trace_segment,
        "estimate",
        "actual",
    )


def position_estimates(lines: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return ``feed_id, seq, estimate, actual, error_pct`` at every bit position."""
    return (
        _compute_traces(lines, window)
        .selectExpr(
            "feed_id",
            "start",
            "posexplode(arrays_zip(estimate, actual)) AS (index, counts)",
        )
        .selectExpr("feed_id", "start + index + 1 AS seq", "counts.*")
        .selectExpr("*", f"{_ERROR_PCT_SQL} AS error_pct")
    )


def line_estimates(lines: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return ``feed_id, line_no, seq, estimate, actual, error_pct`` at the end of every line."""
    index_sql = "line.seq - start - 1"
    fields_sql = f"line.line_no, line.seq, estimate[{index_sql}] AS estimate, actual[{index_sql}] AS actual"
    return (
        _compute_traces(lines, window, "line_ends")
        .selectExpr(
            "feed_id", f"inline(transform(line_ends, line -> struct({fields_sql})))"
        )
        .selectExpr("*", f"{_ERROR_PCT_SQL} AS error_pct")
    )


def evaluate_accuracy(lines: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return ``feed_id, n_bits, n_scored, mean_error_pct, max_error_pct`` over all positions.

    A position is scored only if its actual window count is non-zero.
    """
    return (
        position_estimates(lines, window)
        .groupBy("feed_id")
        .agg(
            F.expr("count(*) AS n_bits"),
            F.expr("count(error_pct) AS n_scored"),
            F.expr("avg(error_pct) AS mean_error_pct"),
            F.expr("max(error_pct) AS max_error_pct"),
        )
    )


def _bits_from_buckets_sql(window: int) -> str:
    """Build SQL that reconstructs an equivalent window by packing each bucket's ones at its end."""
    origin_sql = f"(n_bits - {2 * window})"
    append_sql = f"concat(rpad(bits, b.end_seq - b.size - {origin_sql}, '0'), repeat('1', b.size))"
    return f"right(rpad(aggregate(buckets, '', (bits, b) -> {append_sql}), {2 * window}, '0'), {window})"


def update_summaries(
    summaries: DataFrame, runs: DataFrame, window: int = WINDOW
) -> DataFrame:
    """Return updated summaries for the new and existing feeds that appear in ``runs``.

    A summary is ``feed_id, last_line_no, n_bits, buckets``, with buckets as ``end_seq, size``
    entries, oldest first. An optional ``tail`` column (the last ``window`` bits) is also updated.
    """
    has_tail = "tail" in summaries.columns
    previous_state = summaries.selectExpr(
        "feed_id",
        "n_bits AS n_before",
        f"{'tail' if has_tail else _bits_from_buckets_sql(window)} AS lead_in",
        "aggregate(buckets.size, 0L, (total, size) -> total + size) AS covered",
    ).withColumn("carried_stale", F.col("covered") - count_ones("lead_in"))
    is_continuation = "segment = 0 AND lead_in IS NOT NULL"
    segments = lookup_join(
        split_into_segments(with_run_positions(runs), window),
        "left",
        feed_id=previous_state,
    ).selectExpr(
        "feed_id",
        "segment",
        "is_last",
        "start + coalesce(n_before, 0) AS start",
        "array_max(line_ends.line_no) AS last_line_no",
        f"if({is_continuation}, concat(lead_in, substr(bits, {window + 1})), bits) AS bits",
        "if(segment = 0, coalesce(carried_stale, 0), NULL) AS stale",
    )
    last_segments = (
        _with_entry_states(segments, window)
        .filter("is_last")
        .selectExpr(
            "*",
            f"start + length(bits) - {window} AS n_bits",
            f"right(bits, {window}) AS tail",
        )
    )
    buckets_sql = "zip_with(ends, sizes, (end, size) -> struct(start + end AS end_seq, size AS size))"
    return (
        _map_segments(last_segments, window, _final_buckets, "ends", "sizes")
        .selectExpr("*", f"{buckets_sql} AS buckets")
        .select(*summaries.columns)
    )
