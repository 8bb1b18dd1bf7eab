"""Mean ratings by movie and by tag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.jobs.output import JobOutput
from reelmine.operators import ratings
from reelmine.plans.staging import write_table
from reelmine.sources.readers import read_ratings, read_tags
from reelmine.sources.writers import write_sorted_csv


def movie_averages(spark: SparkSession, ratings_path: str, output: str) -> JobOutput:
    """Compute the mean rating per movie and export it as CSV in ascending movie ID order."""
    averages = write_table(
        ratings.movie_averages(read_ratings(spark, ratings_path)), f"{output}/table"
    )
    write_sorted_csv(averages.toDF("movieId", "rating_avg"), f"{output}/csv", "movieId")
    return JobOutput(averages)


def tag_averages(
    spark: SparkSession, ratings_path: str, tags_path: str, output: str
) -> JobOutput:
    """Compute the mean movie rating per tag and export it as CSV in descending tag order."""
    averages = ratings.tag_averages(
        read_ratings(spark, ratings_path), read_tags(spark, tags_path)
    )
    return write_tag_averages(averages.drop("n_ratings"), output)


def write_tag_averages(averages: DataFrame, output: str) -> JobOutput:
    """Write a DataFrame with one row per ``tag`` as Parquet and as CSV in descending tag order."""
    result_df = write_table(averages, f"{output}/table")
    write_sorted_csv(result_df, f"{output}/csv", F.desc("tag"))
    return JobOutput(result_df)
