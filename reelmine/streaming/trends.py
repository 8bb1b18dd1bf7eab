"""Hourly trending hashtags, ranked against a rolling baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.functions.text import post_hashtags
from reelmine.operators.posts import TOP_HASHTAGS
from reelmine.plans.ordering import top_per_group
from reelmine.plans.staging import stage
from reelmine.streaming.job import StreamJob
from reelmine.streaming.tables import UpsertTable

# Length of the trailing window that each hour is compared against.
BASELINE_HOURS = 24

_SECONDS_PER_HOUR = 3600
_HOURLY_COUNTS_SCHEMA = "hour_start BIGINT, hashtag STRING, n BIGINT"
_RANKED_HASHTAG_TYPE = "STRUCT<rank: INT, hashtag: STRING, n: BIGINT, n_before: BIGINT>"


def rank_trending_hashtags(counts: DataFrame, top: int = TOP_HASHTAGS) -> DataFrame:
    """Return each hour's top ``hour_start, hashtag, n`` rows, adding ``n_before`` and ``rank``.

    The trend score is ``BASELINE_HOURS * n - n_before``, where ``n_before`` is the hashtag's count
    over the preceding `BASELINE_HOURS` hours. Only positive scores are ranked, and ties are broken
    by hashtag in ascending UTF-8 order.
    """
    frame = (
        f"RANGE BETWEEN {BASELINE_HOURS * _SECONDS_PER_HOUR} PRECEDING AND 1 PRECEDING"
    )
    n_before = (
        f"coalesce(sum(n) OVER (PARTITION BY hashtag ORDER BY hour_start {frame}), 0)"
    )
    trend_score = f"{BASELINE_HOURS} * n - n_before"
    trending = counts.selectExpr("*", f"{n_before} AS n_before").filter(
        f"{trend_score} > 0"
    )
    return top_per_group(trending, "hour_start", f"{trend_score} DESC, hashtag", top)


class TrendingHashtagJob(StreamJob):
    """Maintains the top trending hashtags per hour, with no cutoff for late data.

    Posts are bucketed by the UTC hour of ``created_at`` and dropped if it is null. Every hashtag
    occurrence counts. A batch re-ranks only the hours it has posts for and the 24 hours after each.
    """

    def __init__(self, spark: SparkSession, output: str, top: int = TOP_HASHTAGS):
        self.counts = UpsertTable(
            spark, f"{output}/counts", _HOURLY_COUNTS_SCHEMA, "hour_start", "hashtag"
        )
        rankings_schema = f"hour_start BIGINT, leaders ARRAY<{_RANKED_HASHTAG_TYPE}>"
        self.lists = UpsertTable(
            spark, f"{output}/lists", rankings_schema, "hour_start"
        )
        self._top = top

    def transform(self, stream: DataFrame) -> DataFrame:
        epoch_seconds = F.unix_seconds("created_at")
        return stream.filter("created_at IS NOT NULL").select(
            (epoch_seconds - F.pmod(epoch_seconds, _SECONDS_PER_HOUR)).alias(
                "hour_start"
            ),
            F.explode(post_hashtags()).alias("hashtag"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        keys = ["hour_start", "hashtag"]
        new_counts = stage(batch.groupBy(*keys).agg(F.count("*").alias("n")))
        all_counts = new_counts.unionByName(
            self.counts.read(before=batch_id, matching=new_counts)
        )
        self.counts.upsert(
            batch_id, all_counts.groupBy(*keys).agg(F.sum("n").alias("n"))
        )

        hours = stage(
            new_counts.select("hour_start")
            .distinct()
            .selectExpr(
                "*", f"explode(sequence(-{BASELINE_HOURS}, {BASELINE_HOURS})) AS later"
            )
            .groupBy(F.expr(f"hour_start + later * {_SECONDS_PER_HOUR} AS hour_start"))
            .agg(F.expr("max(later) >= 0 AS is_affected"))
        )
        ranked = rank_trending_hashtags(
            self.counts.read(batch_id + 1, matching=hours), self._top
        )
        top_tags = F.expr(
            "sort_array(collect_list(struct(rank, hashtag, n, n_before))) AS leaders"
        )
        rankings = ranked.groupBy("hour_start").agg(top_tags)
        # Left join so that hours with no trending hashtags left are overwritten with a null list.
        self.lists.upsert(
            batch_id, hours.filter("is_affected").join(rankings, "hour_start", "left")
        )

    def result(self) -> DataFrame:
        """Return ``hour_start, rank, hashtag, n, n_before``, with hours in Unix epoch seconds."""
        return self.lists.read().selectExpr("hour_start", "inline(leaders)")
