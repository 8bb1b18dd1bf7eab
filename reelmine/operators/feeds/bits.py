"""Bit positions within each feed and exact sliding-window counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.text import bit_string, count_ones
from reelmine.plans.ordering import running_totals, top_per_group
from reelmine.plans.skew import parallelism

WINDOW = 1000
# Feeds are split into segments of this many bits (or one window, if longer) to distribute a long
# feed across tasks.
SEGMENT_BITS = 65_536
# Spark only pushes a per-group limit below the shuffle for limits up to this many rows.
_PUSHDOWN_LIMIT = 1000


def parse_bit_runs(lines: DataFrame) -> DataFrame:
    """Parse non-null lines into deduplicated ``feed_id, line_no, bits`` rows."""
    non_null_lines = lines.filter("raw_line IS NOT NULL")
    return non_null_lines.select(
        "feed_id", "line_no", bit_string("raw_line").alias("bits")
    ).distinct()


def with_run_positions(runs: DataFrame) -> DataFrame:
    """Add ``seq``, the position of the run's last bit, and ``seq_total``, the feed's length."""
    return running_totals(runs, "feed_id", "line_no", seq="octet_length(bits)")


def explode_runs(positioned_runs: DataFrame) -> DataFrame:
    """Explode runs into one ``feed_id, seq, bit`` row per bit."""
    return positioned_runs.selectExpr(
        "feed_id",
        "seq - octet_length(bits) AS start",
        "posexplode(split(bits, '')) AS (index, bit)",
    ).selectExpr("feed_id", "start + index + 1 AS seq", "int(bit = '1') AS bit")


def split_into_segments(positioned_runs: DataFrame, window: int) -> DataFrame:
    """Return ``feed_id, segment, start, is_last, bits, line_ends`` for each feed segment.

    A segment covers the positions after ``start``. Its ``bits`` are prefixed with the preceding
    ``window`` bits, zero-padded at the start of a feed. ``line_ends`` lists the ``line_no, seq``
    of the lines that end in the segment.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    length = max(SEGMENT_BITS, window)
    first_segment = f"(seq - octet_length(bits)) DIV {length}"
    last_segment = f"(least(seq + {window}, seq_total) - 1) DIV {length}"
    slices = positioned_runs.selectExpr(
        "*", f"explode(sequence({first_segment}, {last_segment})) AS segment"
    ).selectExpr(
        "feed_id",
        "segment",
        "seq_total",
        "line_no",
        "seq",
        f"segment * {length} AS start",
        "seq - octet_length(bits) AS run_start",
        f"greatest(run_start, start - {window}) AS piece_start",
        f"substr(bits, piece_start - run_start + 1, start + {length} - piece_start) AS piece",
    )
    concatenated_bits = (
        "array_join(sort_array(collect_list(struct(seq, piece))).piece, '')"
    )
    ends_in_segment = f"(seq - 1) DIV {length} = segment"
    n_segment_bits = f"least({length}, max(seq_total - start))"
    repartitioned = slices.repartition(
        parallelism(positioned_runs.sparkSession), "feed_id", "segment"
    )
    return repartitioned.groupBy("feed_id", "segment").agg(
        F.expr("max(start) AS start"),
        F.expr(f"max(seq_total - start) <= {length} AS is_last"),
        F.expr(f"lpad({concatenated_bits}, {window} + {n_segment_bits}, '0') AS bits"),
        F.expr(
            f"collect_list(struct(line_no, seq)) FILTER (WHERE {ends_in_segment}) AS line_ends"
        ),
    )


def sliding_counts(lines: DataFrame, window: int = WINDOW) -> DataFrame:
    """Count the ones in the last ``window`` bits at every position, as ``feed_id, seq, actual``.

    Each count is the difference of two prefix sums over a segment's bits. Segments are processed
    independently, which avoids sorting by position.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for feed_id, start, bits in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            prefix_sums = np.cumsum(
                np.frombuffer(bits.as_buffer(), np.uint8) == ord("1")
            )
            actual = prefix_sums[window:] - prefix_sums[:-window]
            seq = start.as_py() + np.arange(1, len(actual) + 1)
            columns = {
                "feed_id": pa.repeat(feed_id, len(seq)),
                "seq": seq,
                "actual": actual,
            }
            yield pa.record_batch(columns)

    segments = split_into_segments(with_run_positions(parse_bit_runs(lines)), window)
    schema = f"feed_id {dict(lines.dtypes)['feed_id']}, seq BIGINT, actual BIGINT"
    return segments.select("feed_id", "start", "bits").mapInArrow(count_batches, schema)


def get_last_window_runs(runs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return ``feed_id, line_no, bits`` for the runs containing each feed's last ``window`` bits.

    The oldest run is truncated to fit. Full and truncated copies of a line are deduplicated, so
    the result can be merged with later runs that arrive out of order.
    """
    deduplicated = runs.groupBy("feed_id", "line_no").agg(
        F.expr(f"right(max_by(bits, octet_length(bits)), {window}) AS bits")
    )
    if window <= _PUSHDOWN_LIMIT:
        window_spec = "PARTITION BY feed_id ORDER BY line_no DESC"
        with_offsets = top_per_group(
            deduplicated, "feed_id", "line_no DESC", window
        ).selectExpr(
            "*", f"sum(length(bits)) OVER ({window_spec}) - length(bits) AS n_newer"
        )
    else:
        with_offsets = with_run_positions(deduplicated).selectExpr(
            "*", "seq_total - seq AS n_newer"
        )
    return with_offsets.filter(f"n_newer < {window}").selectExpr(
        "feed_id", "line_no", f"right(bits, {window} - n_newer) AS bits"
    )


def count_window_bits(runs: DataFrame) -> DataFrame:
    """Aggregate `get_last_window_runs` output to ``feed_id, last_line_no, window_bits, actual``."""
    return runs.groupBy("feed_id").agg(
        F.expr("max(line_no) AS last_line_no"),
        F.expr("sum(length(bits)) AS window_bits"),
        F.sum(count_ones("bits")).alias("actual"),
    )
