"""Exact and approximate sliding window counts over stored bit feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmine.operators.feeds import bits, dgim, histogram
from reelmine.plans.staging import tidy
from reelmine.sources.readers import read_table

LONG_WINDOWS = (100, 10_000, 1_000_000)

TOKENS_CTE = """tokens AS (
    SELECT feed_id, line_no,
           row_number() OVER (PARTITION BY feed_id ORDER BY line_no, place) AS seq,
           (token = '1')::INT AS "bit"
    FROM (SELECT feed_id, line_no, unnest(parts) AS token, generate_subscripts(parts, 1) AS place
          FROM (SELECT DISTINCT feed_id, line_no, string_split(raw_line, ' ') AS parts
                FROM bit_lines)))"""


@tidy
def sliding_window_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of ones in the last 1,000 bits at each position of each feed."""
    return bits.sliding_counts(read_table(spark, data_dir, "bit_lines"))


SLIDING_WINDOW_ONES_SQL = f"""
WITH {TOKENS_CTE}
SELECT feed_id, seq,
       sum("bit") OVER (PARTITION BY feed_id ORDER BY seq ROWS 999 PRECEDING)::BIGINT AS actual
FROM tokens"""


@tidy
def dgim_position_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DGIM estimate, exact count and error after each bit of each feed."""
    return dgim.position_estimates(read_table(spark, data_dir, "bit_lines"))


@tidy
def dgim_line_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the DGIM estimate, exact count and error after each line of each feed."""
    return dgim.line_estimates(read_table(spark, data_dir, "bit_lines"))


@tidy
def dgim_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and maximum DGIM estimation error over all positions of each feed."""
    return dgim.evaluate_accuracy(read_table(spark, data_dir, "bit_lines"))


@tidy
def long_window_ones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the count of ones in each feed's last 100, 10K and 1M bits using 40 buckets."""
    return histogram.window_estimates(
        read_table(spark, data_dir, "bit_lines"), LONG_WINDOWS
    )
