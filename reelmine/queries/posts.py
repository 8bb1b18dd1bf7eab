"""Text, tracked term and hashtag queries over stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.operators import posts
from reelmine.plans.staging import tidy
from reelmine.sources.readers import read_table

FLAT_POSTS_CTE = """flat AS (
    SELECT post_id, coalesce(extended_tweet.full_text, text, '') AS body, length(body) AS n_chars,
           strlen(body) AS n_bytes,
           coalesce([tag.text FOR tag IN entities.hashtags IF tag.text IS NOT NULL], []) AS hashtags
    FROM posts)"""
MATCHES_CTE = f"""{FLAT_POSTS_CTE},
matches AS (
    SELECT * FROM flat
    JOIN (SELECT DISTINCT lower(term) AS term FROM tracked_terms WHERE term <> '')
    ON contains(lower(body), term))"""


def _read_flat_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.flatten_posts(read_table(spark, data_dir, "posts"))


@tidy
def post_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full text, character and byte lengths, and hashtags of each distinct post."""
    return _read_flat_posts(spark, data_dir).distinct()


POST_FEATURES_SQL = f"WITH {FLAT_POSTS_CTE} SELECT DISTINCT ON (post_id) * FROM flat"


@tidy
def tracked_term_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts that contain a tracked term, with their matching terms."""
    terms = read_table(spark, data_dir, "tracked_terms")
    return posts.terms_by_post(_read_flat_posts(spark, data_dir), terms)


TRACKED_TERM_POSTS_SQL = f"""
WITH {MATCHES_CTE}
SELECT post_id, list(DISTINCT term ORDER BY term) AS terms FROM matches GROUP BY post_id"""


@tidy
def top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent hashtags."""
    return posts.get_top_hashtags(
        posts.hashtag_counts(_read_flat_posts(spark, data_dir))
    )


def top_hashtags_sql(table: str) -> str:
    """Build SQL for ``rank, hashtag, n`` of the top five hashtags in a table of flattened posts."""
    return f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, hashtag)::INT AS rank, hashtag, count(*) AS n
FROM (SELECT unnest(hashtags) AS hashtag FROM {table}) GROUP BY hashtag QUALIFY rank <= 5"""


TOP_HASHTAGS_SQL = f"WITH {FLAT_POSTS_CTE} {top_hashtags_sql('flat')}"


@tidy
def term_sample_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean length and top hashtags of up to 100 sampled posts per tracked term."""
    terms = read_table(spark, data_dir, "tracked_terms")
    return posts.sample_reports_by_term(_read_flat_posts(spark, data_dir), terms)


TERM_SAMPLE_REPORTS_SQL = f"""
WITH {MATCHES_CTE},
drawn AS (
    SELECT * FROM (SELECT DISTINCT * FROM matches)
    QUALIFY row_number() OVER (PARTITION BY term ORDER BY md5('0:' || post_id)) <= 100),
leaders AS (
    SELECT term, list(hashtag ORDER BY n DESC, hashtag)[:5] AS hashtags
    FROM (SELECT *, count(*) AS n FROM (SELECT term, unnest(hashtags) AS hashtag FROM drawn)
          GROUP BY ALL)
    GROUP BY term)
SELECT term, n_seen, avg_length, coalesce(hashtags, []) AS top_hashtags
FROM (SELECT term, count(*) AS n_seen FROM matches GROUP BY term)
JOIN (SELECT term, avg(n_bytes) AS avg_length FROM drawn GROUP BY term) USING (term)
LEFT JOIN leaders USING (term)"""


@tidy
def sampled_hashtag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashtags found in at least 1% of a 10,000-post sample, with their estimated share."""
    return posts.estimate_hashtag_shares(_read_flat_posts(spark, data_dir))


SAMPLED_HASHTAG_SHARES_SQL = f"""
WITH {FLAT_POSTS_CTE},
drawn AS (SELECT * FROM (SELECT DISTINCT * FROM flat) ORDER BY md5('0:' || post_id) LIMIT 10000)
SELECT hashtag, count(DISTINCT post_id) / any_value(n_posts) AS share_estimate
FROM (SELECT post_id, unnest(hashtags) AS hashtag, (SELECT count(*) FROM drawn) AS n_posts
      FROM drawn)
GROUP BY hashtag HAVING share_estimate >= 0.01"""
