"""Queries for raw CSV ingestion and saved weight files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.jobs import averages, ingest
from reelmine.operators.ratings import tag_averages
from reelmine.plans.staging import scratch_path, tidy
from reelmine.queries.common import link_weights, rename_pair_columns
from reelmine.sources import lines
from reelmine.sources.readers import read_pair_scores, read_table, table_path
from reelmine.sources.writers import write_scored_pairs


def _integer_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN try_cast({text} AS BIGINT) END"


def _decimal_sql(text: str) -> str:
    pattern = "'-?[0-9]+([.][0-9]+)?'"
    return f"CASE WHEN regexp_full_match({text}, {pattern}) THEN try_cast({text} AS DOUBLE) END"


RATING_LINES_CTE = f"""
rating_fields AS (
    SELECT *, [nullif(trim(field, ' '), '') FOR field IN string_split(raw_line, ',')] AS f
    FROM rating_lines WHERE line_no <> 1),
rating_values AS (
    SELECT *, {_integer_sql("f[1]")} AS user_id, {_integer_sql("f[2]")} AS movie_id,
           {_decimal_sql("f[3]")} AS rating, {_integer_sql("f[4]")} AS rated_at
    FROM rating_fields),
parsed_ratings AS (
    SELECT file_id, line_no, user_id, movie_id, rating, rated_at,
           CASE WHEN len(f) <> 4
                  OR list_count(f) > list_count([user_id, movie_id, rating, rated_at])
                THEN raw_line END AS malformed_line
    FROM rating_values),
loaded_ratings AS (
    SELECT * EXCLUDE (malformed_line) FROM parsed_ratings WHERE malformed_line IS NULL)"""

_TAG_LINE_PATTERN = "'^" + ",".join(['("(?:[^"]|"")*"|[^",][^,]*|)'] * 4) + "$'"
TAG_LINES_CTE = f"""
tag_fields AS (
    SELECT file_id, line_no,
           [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN [parts.a, parts.b, parts.c, parts.d]] AS f,
           [nullif(trim(field, ' '), '') FOR field IN [f[1], f[2], f[4]]] AS n
    FROM (SELECT *, regexp_extract(raw_line, {_TAG_LINE_PATTERN}, ['a', 'b', 'c', 'd']) AS parts
          FROM tag_lines WHERE line_no <> 1 AND regexp_matches(raw_line, {_TAG_LINE_PATTERN}))),
loaded_tags AS (
    SELECT file_id, line_no, {_integer_sql("n[1]")} AS user_id, {_integer_sql("n[2]")} AS movie_id,
           nullif(f[3], '') AS tag, {_integer_sql("n[3]")} AS tagged_at
    FROM tag_fields WHERE list_count(n) = list_count([user_id, movie_id, tagged_at]))"""


def _read_data_lines(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return lines.drop_headers(read_table(spark, data_dir, table))


@tidy
def ratings_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed rating lines into a typed table and report the number of dropped lines."""
    output_path = scratch_path(spark, "ratings")
    return ingest.load_ratings(
        spark, table_path(data_dir, "rating_lines"), output_path
    ).rows


RATINGS_CSV_LOAD_SQL = f"WITH {RATING_LINES_CTE} SELECT * FROM loaded_ratings"


@tidy
def ratings_csv_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all rating lines, keeping parseable fields and the raw text of malformed lines."""
    return lines.parse_ratings(_read_data_lines(spark, data_dir, "rating_lines"))


RATINGS_CSV_PERMISSIVE_SQL = f"WITH {RATING_LINES_CTE} SELECT * FROM parsed_ratings"


@tidy
def tags_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load well-formed tag lines into a typed table and report the number of dropped lines."""
    output_path = scratch_path(spark, "tags")
    return ingest.load_tags(spark, table_path(data_dir, "tag_lines"), output_path).rows


TAGS_CSV_LOAD_SQL = f"WITH {TAG_LINES_CTE} SELECT * FROM loaded_tags"


@tidy
def interactions_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user, movie and optional rating by CSV column position, as the mining jobs do."""
    return lines.parse_interactions(_read_data_lines(spark, data_dir, "rating_lines"))


INTERACTIONS_CSV_LOAD_SQL = f"""
WITH {RATING_LINES_CTE}
SELECT file_id, line_no, user_id, movie_id, rating FROM parsed_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL"""


@tidy
def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each rating file to help detect schema drift."""
    return lines.infer_column_types(_read_data_lines(spark, data_dir, "rating_lines"))


CSV_COLUMN_TYPES_SQL = f"""
WITH {RATING_LINES_CTE}
SELECT file_id, position,
       CASE WHEN count(text) = 0 THEN 'string'
            WHEN count(text) = count(try_cast({_integer_sql("text")} AS INT)) THEN 'int'
            WHEN count(text) = count({_integer_sql("text")}) THEN 'bigint'
            WHEN count(text) = count({_decimal_sql("text")}) THEN 'double'
            ELSE 'string' END AS column_type,
       count(text) AS n_values
FROM (SELECT file_id, unnest([1, 2, 3, 4]) AS position, unnest(f) AS text
      FROM rating_fields WHERE len(f) = 4)
GROUP BY file_id, position"""


@tidy
def tag_averages_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rating per tag from raw lines and also write it as sorted CSV."""
    ratings = lines.filter_well_formed(
        lines.parse_ratings(_read_data_lines(spark, data_dir, "rating_lines"))
    )
    tags = lines.filter_well_formed(
        lines.parse_tags(_read_data_lines(spark, data_dir, "tag_lines"))
    )
    averages_by_tag = tag_averages(ratings.filter("rating IS NOT NULL"), tags)
    return averages.write_tag_averages(
        averages_by_tag, scratch_path(spark, "tag-averages")
    ).rows


TAG_AVERAGES_FROM_CSV_SQL = f"""
WITH {RATING_LINES_CTE}, {TAG_LINES_CTE}
SELECT tag, count(*) AS n_ratings, avg(rating) AS rating_avg
FROM loaded_tags JOIN loaded_ratings USING (movie_id)
WHERE tag IS NOT NULL AND rating IS NOT NULL GROUP BY ALL"""


@tidy
def movie_averages_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-movie totals of historical ratings, then merge in the incoming files."""
    input_paths = table_path(data_dir, "ratings"), table_path(data_dir, "rating_lines")
    return ingest.refresh_averages(
        spark, *input_paths, scratch_path(spark, "average-store")
    ).rows


MOVIE_AVERAGES_REFRESH_SQL = f"""
WITH {RATING_LINES_CTE}
SELECT movie_id, count(*) AS n_ratings, count(file_id) AS n_delivered, avg(rating) AS rating_avg
FROM (SELECT * FROM loaded_ratings UNION ALL BY NAME SELECT * FROM ratings)
WHERE movie_id IS NOT NULL AND rating IS NOT NULL GROUP BY ALL"""


@tidy
def movie_weights_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one weight per linked movie pair as text and read it back."""
    output_path = scratch_path(spark, "weights")
    write_scored_pairs(link_weights(spark, data_dir), output_path)
    return rename_pair_columns(read_pair_scores(spark, output_path), "movie")


MOVIE_WEIGHTS_FILE_SQL = """
SELECT least(movie_a, movie_b) AS movie_a, greatest(movie_a, movie_b) AS movie_b,
       max(weight) AS weight
FROM movie_links WHERE movie_a <> movie_b AND weight IS NOT NULL GROUP BY 1, 2"""
