"""Estimates from DGIM buckets, and bucket construction for windows too large for a single row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.functions.text import count_ones
from reelmine.operators.feeds.bits import parse_bit_runs
from reelmine.plans.ordering import running_totals


def bucket_estimate(window: int | str) -> Column:
    """Estimate the ones in the last ``window`` bits from ``n_bits`` and ``buckets`` (oldest first).

    Only the oldest bucket in the window can extend outside it, so half of it is counted; a bucket
    of size 1 counts in full. The error is at most 50%.
    """
    sizes_sql = f"filter(buckets, bucket -> bucket.end_seq > n_bits - {window}).size"
    return F.expr(
        f"aggregate({sizes_sql}, 0L, (x, y) -> x + y) - coalesce(get({sizes_sql}, 0), 0) DIV 2"
    )


def summarise_feeds(lines: DataFrame, window: int) -> DataFrame:
    """Return ``feed_id, n_bits, buckets``, with at most two buckets per power of two <= ``window``.

    If expiry is deferred until after the last bit, buckets depend only on the feed's count of ones
    ``n``: the newest of size ``s`` ends at the one numbered ``((n + 1) // s - 1) * s``, and a
    second precedes it when ``(n + 1) // s`` is odd. The buckets ending in each line can therefore
    be computed independently, and no task has to materialise the window.
    """
    runs_with_counts = parse_bit_runs(lines).withColumn("n_ones", count_ones("bits"))
    runs = running_totals(
        runs_with_counts, "feed_id", "line_no", seq="octet_length(bits)", ones="n_ones"
    )
    sizes_sql = ", ".join(f"{1 << power}L" for power in range(window.bit_length()))
    quotient_sql = "((ones_total + 1) DIV size)"
    end_seq_sql = (
        "seq - length(bits) + length(substring_index(bits, '1', int(nth_one))) + 1"
    )
    candidate_buckets = (
        runs.filter(f"seq > seq_total - {window}")
        .selectExpr("*", f"explode(array({sizes_sql})) AS size")
        .selectExpr("*", f"explode(sequence(1L, 1 + {quotient_sql} % 2)) AS back")
        .selectExpr("*", f"({quotient_sql} - back) * size - (ones - n_ones) AS nth_one")
        .filter("nth_one BETWEEN 1 AND n_ones OR seq = seq_total AND size = 1")
        .selectExpr(
            "*", f"if(nth_one BETWEEN 1 AND n_ones, {end_seq_sql}, NULL) AS end_seq"
        )
    )
    window_filter = f"FILTER (WHERE end_seq > seq_total - {window})"
    return candidate_buckets.groupBy("feed_id").agg(
        F.expr("max(seq_total) AS n_bits"),
        F.expr(
            f"sort_array(collect_list(struct(end_seq, size)) {window_filter}) AS buckets"
        ),
    )


def window_estimates(lines: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Return ``feed_id, window_size, n_bits, estimate`` for several windows from one summary."""
    return (
        summarise_feeds(lines, max(windows))
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, windows))})) AS window_size"
        )
        .select(
            "feed_id",
            "window_size",
            "n_bits",
            bucket_estimate("window_size").alias("estimate"),
        )
    )
