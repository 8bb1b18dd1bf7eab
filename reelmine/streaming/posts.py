"""Structured Streaming jobs for posts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.hashing import sampling_priority
from reelmine.operators import posts
from reelmine.plans.ordering import top_rows
from reelmine.sources.schemas import POST_LINES
from reelmine.sources.streams import add_line_numbers, parse_posts
from reelmine.streaming.job import StreamJob
from reelmine.streaming.tables import (
    BatchTable,
    UpsertTable,
    SparseTable,
    SnapshotTable,
)

# Default filter terms for the sample report and running stats jobs.
SAMPLED_TERMS = ("games",)
COUNTED_TERMS = ("#", "california")

_POST_SCHEMA = "post_id BIGINT, body STRING, n_bytes BIGINT, hashtags ARRAY<STRING>"
_TOP_HASHTAGS_TYPE = "ARRAY<STRUCT<rank: INT, hashtag: STRING, n: BIGINT>>"


class PostIngestJob(StreamJob):
    """Parses ``line_id, raw_line`` JSON rows into posts and quarantines invalid records.

    If ``line_id`` is missing, non-blank lines are numbered in arrival order from a stored offset.
    """

    default_interval = "1 second"

    def __init__(self, spark: SparkSession, output: str):
        self.posts = BatchTable(
            spark, f"{output}/posts", f"line_id BIGINT, {_POST_SCHEMA}"
        )
        self.quarantine = SparseTable(spark, f"{output}/quarantine", POST_LINES)
        self.position = SnapshotTable(spark, f"{output}/position", "n_lines BIGINT")

    def transform(self, stream: DataFrame) -> DataFrame:
        return parse_posts(stream.filter(r"raw_line RLIKE r'\S'"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        if "line_id" not in batch.columns:
            (offset,) = self.position.read(before=batch_id).first() or (0,)
            batch = add_line_numbers(batch).withColumn(
                "line_id", F.col("line_no") + offset
            )
            self.position.append(
                batch_id, batch.selectExpr(f"count(*) + {offset} AS n_lines")
            )
        valid_df = batch.filter("post IS NOT NULL").select("line_id", "post.*")
        self.posts.append(batch_id, posts.flatten_posts(valid_df, "line_id"))
        self.quarantine.append(batch_id, batch.filter("post IS NULL"))

    def result(self) -> DataFrame:
        return self.posts.history().drop("batch_id")


class RunningStatsJob(StreamJob):
    """Reports ``n_seen, avg_bytes, avg_chars`` for posts matching a term, including duplicates."""

    output_mode = "complete"
    default_interval = "1 second"

    def __init__(
        self, spark: SparkSession, output: str, terms: Sequence[str] = COUNTED_TERMS
    ):
        schema = "n_seen BIGINT, avg_bytes DOUBLE, avg_chars DOUBLE"
        self.reports = BatchTable(spark, f"{output}/reports", schema)
        self._terms = terms

    def transform(self, stream: DataFrame) -> DataFrame:
        return posts.filter_by_terms(
            posts.flatten_posts(stream), self._terms
        ).selectExpr(
            "count(*) AS n_seen",
            "avg(n_bytes) AS avg_bytes",
            "avg(n_chars) AS avg_chars",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.reports.append(batch_id, batch)

    def result(self) -> DataFrame:
        return self.reports.read().selectExpr(
            "coalesce(max(n_seen), 0) AS n_seen",
            "max(avg_bytes) AS avg_bytes",
            "max(avg_chars) AS avg_chars",
        )


class HashtagCountJob(StreamJob):
    """Maintains running ``hashtag, n`` counts and reports the top five after every batch."""

    output_mode = "update"
    default_interval = "1 second"

    def __init__(self, spark: SparkSession, output: str):
        self.counts = UpsertTable(
            spark, f"{output}/counts", "hashtag STRING, n BIGINT", "hashtag"
        )
        self.reports = BatchTable(
            spark, f"{output}/reports", "rank INT, hashtag STRING, n BIGINT"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return posts.hashtag_counts(posts.flatten_posts(stream))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        updated_counts = self.counts.upsert(batch_id, batch)
        # Counts only increase, so a top hashtag was either in the last report or just updated.
        previous_top = self.reports.read(before=batch_id).drop("rank")
        candidates = (
            posts.get_top_hashtags(updated_counts).drop("rank").union(previous_top)
        )
        latest_counts = candidates.groupBy("hashtag").agg(F.expr("max(n) AS n"))
        self.reports.append(batch_id, posts.get_top_hashtags(latest_counts))

    def result(self) -> DataFrame:
        return self.counts.read()


class PostSampleJob(StreamJob):
    """Maintains a uniform sample of all distinct posts so far. The sample is the only state."""

    default_interval = "1 second"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        size: int = posts.SAMPLE_SIZE,
        seed: int = 0,
    ):
        self.samples = SnapshotTable(spark, f"{output}/samples", _POST_SCHEMA)
        self._size, self._seed = size, seed

    def transform(self, stream: DataFrame) -> DataFrame:
        return posts.flatten_posts(stream).drop("n_chars")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        pool = batch.unionByName(self.samples.read(before=batch_id))
        self.samples.append(
            batch_id, posts.uniform_sample(pool, "post_id", self._size, self._seed)
        )

    def result(self) -> DataFrame:
        """Return ``slot, post_id, body`` rows ranked by sampling priority."""
        order_by = [sampling_priority("post_id", self._seed)]
        return top_rows(self.samples.read(), order_by, self._size, "slot").select(
            "slot", "post_id", "body"
        )


class SampleReportJob(PostSampleJob):
    """Samples posts matching a tracked term and reports sample statistics after every batch."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        terms: Sequence[str] = SAMPLED_TERMS,
        size: int = posts.SAMPLE_SIZE,
        seed: int = 0,
        in_characters: bool = False,
    ):
        super().__init__(spark, output, size, seed)
        schema = f"n_seen BIGINT, avg_length DOUBLE, top_hashtags {_TOP_HASHTAGS_TYPE}"
        self.reports = BatchTable(spark, f"{output}/reports", schema)
        self._terms = terms
        self._in_characters = in_characters

    def transform(self, stream: DataFrame) -> DataFrame:
        return posts.filter_by_terms(super().transform(stream), self._terms)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        super().store(batch, batch_id)
        counts = (
            self.reports.read(before=batch_id)
            .select("n_seen")
            .union(batch.selectExpr("1L"))
        )
        n_seen = counts.selectExpr("coalesce(sum(n_seen), 0)").scalar()
        sample = self.samples.read(before=batch_id + 1)
        report = posts.sample_report(sample, n_seen, in_characters=self._in_characters)
        self.reports.append(batch_id, report)

    def result(self) -> DataFrame:
        """Return ``rank, hashtag, n, n_seen, avg_length`` rows from the latest report."""
        return self.reports.read().selectExpr(
            "inline(top_hashtags)", "n_seen", "avg_length"
        )
