"""Streaming queries that run each job until it has processed all available data in a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.operators.ratings import training_set
from reelmine.operators.recommend import als
from reelmine.plans.settings import SHUFFLE_CLEANUP_CONF, held_settings
from reelmine.plans.staging import scratch_path, scratch_scope, stage, tidy
from reelmine.queries.feeds import TOKENS_CTE
from reelmine.queries.posts import FLAT_POSTS_CTE, top_hashtags_sql
from reelmine.queries.similarity import MINHASH_SIGNATURES_SQL
from reelmine.sources import schemas, streams
from reelmine.sources.readers import read_table, table_path
from reelmine.sources.replay import recorded_deliveries, split_into_deliveries
from reelmine.streaming import feeds, posts, ratings, trends
from reelmine.streaming.history import ReportHistory
from reelmine.streaming.job import StreamJob

HISTORY_DELIVERIES = 2


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a stream. Bit lines are unsorted, so per-feed order requires one batch."""
    options = {} if table == "bit_lines" else streams.batch_limit_options(spark)
    return streams.read_stream(
        spark, table_path(data_dir, table), schemas.TABLES[table], **options
    )


def _read_delivery_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a stream with no batch size limit, so each delivery produces one report."""
    return streams.read_stream(spark, table_path(folder, table), schemas.TABLES[table])


def _catch_up(job: type[StreamJob], stream: DataFrame, *arguments: str) -> DataFrame:
    scratch_dir = scratch_path(stream.sparkSession, "stream")
    job_instance = job(stream.sparkSession, f"{scratch_dir}/output", *arguments)
    return job_instance.catch_up(stream, f"{scratch_dir}/restart")


@tidy
def stream_movie_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain a table of rating counts and averages per movie."""
    return _catch_up(
        ratings.MovieAverages, _read_table_stream(spark, data_dir, "ratings")
    )


STREAM_MOVIE_AVERAGES_SQL = """
SELECT movie_id, count(rating) AS n_ratings, avg(rating) AS rating_avg FROM ratings
WHERE movie_id IS NOT NULL GROUP BY ALL"""


@tidy
def stream_minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain a table of per-movie MinHash signatures from the ratings stream."""
    return _catch_up(
        ratings.MovieSignatures, _read_table_stream(spark, data_dir, "ratings")
    )


STREAM_MINHASH_SIGNATURES_SQL = MINHASH_SIGNATURES_SQL


@tidy
def stream_als_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save an ALS model, then score the held-out pairs as a stream of requests."""
    training_df = training_set(
        read_table(spark, data_dir, "ratings"),
        read_table(spark, data_dir, "heldout_pairs"),
    )
    model_path = scratch_path(spark, "model")
    with held_settings(spark, SHUFFLE_CLEANUP_CONF), scratch_scope(spark):
        als.train(stage(training_df), model_path)
    return _catch_up(
        ratings.RequestScoring,
        _read_table_stream(spark, data_dir, "heldout_pairs"),
        model_path,
    )


@tidy
def stream_bit_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize a stream of text lines into a table of bits with sequence numbers."""
    return _catch_up(
        feeds.BitTokenJob, _read_table_stream(spark, data_dir, "bit_lines")
    )


STREAM_BIT_TOKENS_SQL = f'WITH {TOKENS_CTE} SELECT feed_id, seq, "bit" FROM tokens'


@tidy
def stream_window_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report estimated and exact counts of ones in each feed's last 1,000 bits, per batch."""
    return _catch_up(
        feeds.WindowCountJob, _read_table_stream(spark, data_dir, "bit_lines")
    )


@tidy
def stream_dgim_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain a table of DGIM buckets per feed."""
    return _catch_up(
        feeds.WindowBucketJob, _read_table_stream(spark, data_dir, "bit_lines")
    )


@tidy
def stream_late_line_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ones in each feed's last 1,000 bits exactly, allowing out-of-order lines."""
    return _catch_up(
        feeds.OutOfOrderWindowJob, _read_table_stream(spark, data_dir, "bit_lines")
    )


STREAM_LATE_LINE_WINDOW_SQL = f"""
WITH {TOKENS_CTE}
SELECT feed_id, max(line_no) AS last_line_no, count(*) AS window_bits, sum("bit")::BIGINT AS actual
FROM (SELECT * FROM tokens QUALIFY seq > max(seq) OVER (PARTITION BY feed_id) - 1000)
GROUP BY ALL"""


@tidy
def stream_post_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a raw JSON feed into a table of posts, quarantining lines that are not posts."""
    return _catch_up(
        posts.PostIngestJob, _read_table_stream(spark, data_dir, "post_lines")
    )


STREAM_POST_JSON_SQL = """
SELECT line_id, (post ->> '$.post_id')::BIGINT AS post_id,
       coalesce(post ->> '$.extended_tweet.full_text', post ->> '$.text', '') AS body,
       strlen(body) AS n_bytes,
       [tag FOR tag IN (post ->> '$.entities.hashtags[*].text') IF tag IS NOT NULL] AS hashtags
FROM (SELECT line_id, try_cast(raw_line AS JSON) AS post FROM post_lines)
WHERE post_id IS NOT NULL"""


@tidy
def stream_running_post_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the running count and mean length of posts that have a hashtag or mention California."""
    return _catch_up(
        posts.RunningStatsJob, _read_table_stream(spark, data_dir, "posts")
    )


STREAM_RUNNING_POST_STATS_SQL = f"""
WITH {FLAT_POSTS_CTE}
SELECT count(*) AS n_seen, avg(n_bytes) AS avg_bytes, avg(n_chars) AS avg_chars FROM flat
WHERE contains(body, '#') OR contains(lower(body), 'california')"""


@tidy
def stream_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of each hashtag and report the top five per batch."""
    return _catch_up(
        posts.HashtagCountJob, _read_table_stream(spark, data_dir, "posts")
    )


STREAM_HASHTAG_COUNTS_SQL = f"""
WITH {FLAT_POSTS_CTE}
SELECT hashtag, count(*) AS n FROM (SELECT unnest(hashtags) AS hashtag FROM flat) GROUP BY ALL"""


@tidy
def stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each hour's top five hashtags by growth over the prior 24 hours, including late posts."""
    source = table_path(data_dir, "posts")
    limit_options = streams.batch_limit_options(spark)
    stream = streams.read_timed_post_stream(spark, source, **limit_options)
    return _catch_up(trends.TrendingHashtagJob, stream)


STREAM_TRENDING_HASHTAGS_SQL = """
WITH counts AS (
    SELECT floor(epoch(created_at) / 3600)::BIGINT * 3600 AS hour_start, tag.text AS hashtag,
           count(*) AS n
    FROM (SELECT created_at, unnest(entities.hashtags) AS tag FROM posts)
    WHERE created_at IS NOT NULL AND tag.text IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT own.*, coalesce(sum(earlier.n), 0)::BIGINT AS n_before
    FROM counts own LEFT JOIN counts earlier
    ON earlier.hashtag = own.hashtag AND own.hour_start - earlier.hour_start BETWEEN 1 AND 86400
    GROUP BY ALL)
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY n_before - 24 * n, hashtag)::INT AS rank,
       hashtag, n, n_before
FROM compared WHERE 24 * n > n_before QUALIFY rank <= 5"""


@tidy
def stream_post_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a uniform sample of 100 posts from all posts seen so far."""
    return _catch_up(posts.PostSampleJob, _read_table_stream(spark, data_dir, "posts"))


STREAM_POST_SAMPLE_SQL = f"""
WITH {FLAT_POSTS_CTE}
SELECT row_number() OVER (ORDER BY md5('0:' || post_id))::INT AS slot, post_id, body
FROM (SELECT DISTINCT * FROM flat) QUALIFY slot <= 100"""


@tidy
def stream_sample_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top hashtags and mean length of 100 sampled posts about games, per batch."""
    return _catch_up(
        posts.SampleReportJob, _read_table_stream(spark, data_dir, "posts")
    )


STREAM_SAMPLE_REPORT_SQL = f"""
WITH {FLAT_POSTS_CTE},
kept AS (SELECT * FROM flat WHERE contains(lower(body), 'games')),
drawn AS (SELECT * FROM (SELECT DISTINCT * FROM kept) ORDER BY md5('0:' || post_id) LIMIT 100)
SELECT *, (SELECT count(*) FROM kept) AS n_seen, (SELECT avg(n_bytes) FROM drawn) AS avg_length
FROM ({top_hashtags_sql("drawn")})"""


@tidy
def stream_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bit and post streams, restarting between deliveries, and return all reports."""
    scratch_dir = scratch_path(spark, "history")
    input_dir = f"{scratch_dir}/inbox"
    history = ReportHistory(spark, f"{scratch_dir}/output")
    deliveries = {
        table: split_into_deliveries(
            read_table(spark, data_dir, table), order_col, HISTORY_DELIVERIES
        )
        for table, order_col in (("bit_lines", "line_no"), ("posts", "post_id"))
    }
    for delivery_no in range(HISTORY_DELIVERIES):
        for table, splits in deliveries.items():
            splits[delivery_no].write.parquet(
                table_path(input_dir, table), mode="append"
            )
        input_streams = (
            _read_delivery_stream(spark, input_dir, table) for table in deliveries
        )
        history.catch_up(*input_streams, f"{scratch_dir}/restart")
    return history.read()


def _replay_deliveries(
    job: StreamJob, deliveries_df: DataFrame, table: str, folder: str
) -> Column:
    """Run the job on each delivery and return a column mapping ``batch_id`` to ``delivery_no``."""
    delivery_numbers = []
    for delivery_no, df in recorded_deliveries(deliveries_df):
        df.write.parquet(table_path(f"{folder}/inbox", table), mode="append")
        job.catch_up(
            _read_delivery_stream(df.sparkSession, f"{folder}/inbox", table),
            f"{folder}/restart",
        )
        delivery_numbers.append(delivery_no)
    return F.get(
        F.lit(delivery_numbers).cast("ARRAY<BIGINT>"), F.expr("int(batch_id)")
    ).alias("delivery_no")


@tidy
def stream_delivery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return window counts (if the feed advanced) and skipped line counts per delivery and feed."""
    scratch_dir = scratch_path(spark, "deliveries")
    job = feeds.WindowCountJob(spark, f"{scratch_dir}/output")
    delivery_no = _replay_deliveries(
        job, read_table(spark, data_dir, "bit_deliveries"), "bit_lines", scratch_dir
    )
    report_df = job.reports.history().join(
        job.skipped_counts(), ["batch_id", "feed_id"], "full"
    )
    return report_df.select(delivery_no, *report_df.columns[1:]).fillna(0, "n_skipped")


@tidy
def stream_delivery_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags by cumulative count after each recorded delivery."""
    scratch_dir = scratch_path(spark, "deliveries")
    job = posts.HashtagCountJob(spark, f"{scratch_dir}/output")
    delivery_no = _replay_deliveries(
        job, read_table(spark, data_dir, "post_deliveries"), "posts", scratch_dir
    )
    return job.reports.history().select(delivery_no, "rank", "hashtag", "n")


STREAM_DELIVERY_HASHTAGS_SQL = """
SELECT delivery_no,
       row_number() OVER (PARTITION BY delivery_no ORDER BY count(*) DESC, tag.text)::INT AS rank,
       tag.text AS hashtag, count(*) AS n
FROM (SELECT DISTINCT delivery_no FROM post_deliveries)
JOIN (SELECT delivery_no AS arrived, unnest(entities.hashtags) AS tag FROM post_deliveries)
ON arrived <= delivery_no
WHERE tag.text IS NOT NULL GROUP BY delivery_no, tag.text QUALIFY rank <= 5"""
