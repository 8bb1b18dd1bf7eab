"""Streaming jobs that process bit lines.

Per-feed state is stored in keyed tables and updated by the batch operators, which distribute a
skewed feed across many tasks. A stateful group function would limit each feed to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.text import count_ones
from reelmine.operators.feeds import bits
from reelmine.operators.feeds.dgim import update_summaries
from reelmine.operators.feeds.histogram import bucket_estimate
from reelmine.plans.skew import lookup_join
from reelmine.plans.staging import stage
from reelmine.sources.schemas import BIT_LINES
from reelmine.sources.streams import add_line_numbers
from reelmine.streaming.job import StreamJob
from reelmine.streaming.tables import BatchTable, UpsertTable, SparseTable

_POSITION_SCHEMA = "feed_id BIGINT, last_line_no BIGINT, n_bits BIGINT"
_SUMMARY_SCHEMA = (
    f"{_POSITION_SCHEMA}, buckets ARRAY<STRUCT<end_seq: BIGINT, size: BIGINT>>"
)


class _OrderedFeedJob(StreamJob):
    """Base class for jobs that require each feed's lines to arrive in order across batches.

    Lines numbered at or below the feed's ``last_line_no`` are late or duplicates and are written
    to ``skipped`` instead of being processed. Unnumbered lines continue from ``last_line_no``.
    """

    needs_order = True

    def __init__(self, spark: SparkSession, output: str):
        self.skipped = SparseTable(spark, f"{output}/skipped", BIT_LINES)

    def _new_runs(
        self, lines: DataFrame, batch_id: int, positions: DataFrame
    ) -> DataFrame:
        is_unnumbered = "line_no" not in lines.columns
        lines = add_line_numbers(lines) if is_unnumbered else lines
        if batch_id == 0:
            return bits.parse_bit_runs(lines)
        lines = lookup_join(
            lines, "left", feed_id=positions.select("feed_id", "last_line_no")
        )
        if is_unnumbered:
            absolute_line_no = F.expr("line_no + coalesce(last_line_no, 0)")
            return bits.parse_bit_runs(lines.withColumn("line_no", absolute_line_no))
        lines = stage(lines)
        self.skipped.append(batch_id, lines.filter("line_no <= last_line_no"))
        return bits.parse_bit_runs(
            lines.filter("last_line_no IS NULL OR line_no > last_line_no")
        )

    def skipped_counts(self) -> DataFrame:
        """Count late or duplicate lines, returning ``batch_id, feed_id, n_skipped``."""
        by_feed = self.skipped.history().groupBy("batch_id", "feed_id")
        return by_feed.agg(F.expr("count(*) AS n_skipped"))


class BitTokenJob(_OrderedFeedJob):
    """Append ``feed_id, seq, bit`` for every token, storing each feed's position as state."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.tokens = BatchTable(
            spark, f"{output}/bits", "feed_id BIGINT, seq BIGINT, bit INT"
        )
        self.positions = UpsertTable(
            spark, f"{output}/positions", _POSITION_SCHEMA, "feed_id"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        positions = self.positions.read(before=batch_id, matching=batch)
        numbered_runs = bits.with_run_positions(
            self._new_runs(batch, batch_id, positions)
        )
        runs = lookup_join(numbered_runs, "left", feed_id=positions)
        offset_runs = runs.withColumn("seq", F.expr("seq + coalesce(n_bits, 0)"))
        self.tokens.append(batch_id, bits.explode_runs(offset_runs))
        self.positions.upsert(
            batch_id,
            runs.groupBy("feed_id").agg(
                F.expr("max(line_no) AS last_line_no"),
                F.expr("sum(octet_length(bits)) + coalesce(max(n_bits), 0) AS n_bits"),
            ),
        )

    def result(self) -> DataFrame:
        return self.tokens.history().drop("batch_id")


class WindowBucketJob(_OrderedFeedJob):
    """Maintain each feed's DGIM buckets. The only other state is the feed's position."""

    def __init__(self, spark: SparkSession, output: str, window: int = bits.WINDOW):
        super().__init__(spark, output)
        self.summaries = UpsertTable(
            spark, f"{output}/buckets", _SUMMARY_SCHEMA, "feed_id"
        )
        self._window = window

    def store(self, batch: DataFrame, batch_id: int) -> None:
        summaries = self.summaries.read(before=batch_id, matching=batch)
        runs = self._new_runs(batch, batch_id, summaries)
        self.summaries.upsert(batch_id, update_summaries(summaries, runs, self._window))

    def result(self) -> DataFrame:
        """Return ``feed_id, end_seq, size`` for every bucket."""
        return self.summaries.read().selectExpr("feed_id", "inline(buckets)")


class WindowCountJob(_OrderedFeedJob):
    """Report the DGIM estimate and the exact count for every feed with new lines.

    State consists of each feed's buckets and last ``window`` bits. With ``warm_up``, a feed is not
    reported until it has filled a window.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: int = bits.WINDOW,
        warm_up: bool = False,
    ):
        super().__init__(spark, output)
        report_schema = "feed_id BIGINT, n_bits BIGINT, estimate BIGINT, actual BIGINT"
        self.reports = BatchTable(spark, f"{output}/reports", report_schema)
        self.summaries = UpsertTable(
            spark, f"{output}/summaries", f"{_SUMMARY_SCHEMA}, tail STRING", "feed_id"
        )
        self._window = window
        self._least_bits = window if warm_up else 0

    def store(self, batch: DataFrame, batch_id: int) -> None:
        summaries = self.summaries.read(before=batch_id, matching=batch)
        runs = self._new_runs(batch, batch_id, summaries)
        updated_summaries = stage(update_summaries(summaries, runs, self._window))
        self.summaries.upsert(batch_id, updated_summaries)
        self.reports.append(batch_id, self._report(updated_summaries))

    def result(self) -> DataFrame:
        """Return ``feed_id, n_bits, estimate, actual`` for every feed."""
        return self._report(self.summaries.read())

    def _report(self, summaries: DataFrame) -> DataFrame:
        return summaries.filter(f"n_bits >= {self._least_bits}").select(
            "feed_id",
            "n_bits",
            bucket_estimate(self._window).alias("estimate"),
            count_ones("tail").alias("actual"),
        )


class OutOfOrderWindowJob(StreamJob):
    """Maintain exact window counts, tolerating out-of-order and duplicate lines.

    State consists of the lines in each feed's window. A late line can only evict older lines,
    so an evicted line is never needed again.
    """

    def __init__(self, spark: SparkSession, output: str, window: int = bits.WINDOW):
        schema = "feed_id BIGINT, runs ARRAY<STRUCT<line_no: BIGINT, bits: STRING>>"
        self.windows = UpsertTable(spark, f"{output}/windows", schema, "feed_id")
        self._window = window

    def transform(self, stream: DataFrame) -> DataFrame:
        if "line_no" not in stream.columns:
            raise ValueError(
                "Late lines are placed by line_no, which bare text lines lack."
            )
        return stream

    def store(self, batch: DataFrame, batch_id: int) -> None:
        runs = bits.parse_bit_runs(batch)
        existing_runs = self.windows.read(before=batch_id, matching=batch).selectExpr(
            "feed_id", "inline(runs)"
        )
        merged_runs = bits.get_last_window_runs(runs.union(existing_runs), self._window)
        self.windows.upsert(
            batch_id,
            merged_runs.groupBy("feed_id").agg(
                F.expr("collect_list(struct(line_no, bits)) AS runs")
            ),
        )

    def result(self) -> DataFrame:
        """Return ``feed_id, last_line_no, window_bits, actual`` for every feed."""
        return bits.count_window_bits(
            self.windows.read().selectExpr("feed_id", "inline(runs)")
        )
