"""Combined history of the periodic reports from the bit and post streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.plans.concurrency import run_concurrently
from reelmine.streaming.feeds import WindowCountJob
from reelmine.streaming.posts import SampleReportJob


class ReportHistory:
    """Run both reporting jobs under one output directory, storing each report exactly once."""

    def __init__(self, spark: SparkSession, output: str):
        self.bits = WindowCountJob(spark, f"{output}/bits")
        self.posts = SampleReportJob(spark, f"{output}/posts")

    def catch_up(self, lines: DataFrame, posts: DataFrame, checkpoint_dir: str) -> None:
        """Append reports for the data that has arrived on both streams since the last run."""
        run_concurrently(
            lines.sparkSession,
            lambda: self.bits.catch_up(lines, f"{checkpoint_dir}/bits"),
            lambda: self.posts.catch_up(posts, f"{checkpoint_dir}/posts"),
        )

    def read(self, since: int = 0) -> DataFrame:
        """Return one row per ``stream``, ``batch_id`` (from ``since``) and, for bits, ``feed_id``.

        ``n_seen`` is the cumulative count of the feed's bits or tracked posts. Bit reports populate
        ``estimate`` and ``actual``; post reports populate ``avg_length`` and ``top_hashtags``.
        """
        bit_reports = self.bits.reports.history(since).selectExpr(
            "'bits' AS stream",
            "batch_id",
            "feed_id",
            "n_bits AS n_seen",
            "estimate",
            "actual",
        )
        post_reports = self.posts.reports.history(since).selectExpr(
            "'posts' AS stream",
            "batch_id",
            "n_seen",
            "avg_length",
            "top_hashtags.hashtag AS top_hashtags",
        )
        return bit_reports.unionByName(post_reports, allowMissingColumns=True)
