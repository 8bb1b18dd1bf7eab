"""Ingest raw CSV files or ``file_id, line_no, raw_line`` rows into tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmine.jobs.output import JobOutput, write_report
from reelmine.operators.ratings import PAIR_KEYS, movie_totals
from reelmine.plans.skew import lookup_join
from reelmine.plans.staging import stage, stage_with_count, write_table
from reelmine.sources.lines import (
    parse_ratings,
    parse_tags,
    filter_well_formed,
    drop_headers,
)
from reelmine.sources.readers import read_numbered_files, read_ratings
from reelmine.sources.schemas import RATINGS
from reelmine.streaming.tables import UpsertTable


def load_ratings(spark: SparkSession, lines_path: str, output: str) -> JobOutput:
    """Load valid rating records and report the number of malformed lines dropped."""
    return _load(parse_ratings(drop_headers(spark.read.parquet(lines_path))), output)


def load_tags(spark: SparkSession, lines_path: str, output: str) -> JobOutput:
    """Load valid tag records and report the number of malformed lines dropped."""
    return _load(parse_tags(drop_headers(spark.read.parquet(lines_path))), output)


def _load(df: DataFrame, output: str) -> JobOutput:
    return _write_valid_records(
        df, lambda valid_df: write_table(valid_df, f"{output}/table"), output
    )


def _write_valid_records(
    df: DataFrame, store: Callable[[DataFrame], DataFrame], output: str
) -> JobOutput:
    """Write valid records and report total and malformed line counts collected in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation,
        F.expr("count(*) AS n_lines"),
        F.expr("count(malformed_line) AS n_dropped"),
    )
    result_df = store(filter_well_formed(observed_df))
    metric_exprs = (f"{value}L AS {name}" for name, value in observation.get.items())
    report = df.sparkSession.range(1, numPartitions=1).selectExpr(*metric_exprs)
    return JobOutput(result_df, write_report(report, output))


def _latest_versions(df: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, ignoring rows with a null key or rating.

    Null timestamps sort as oldest. Ties are broken by highest ``file_id``, then highest rating.
    """
    latest_record = F.expr("max(struct(rated_at, file_id, rating)) AS newest")
    valid_df = df.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*PAIR_KEYS, "rating"))
    )
    return (
        valid_df.groupBy(*PAIR_KEYS).agg(latest_record).select(*PAIR_KEYS, "newest.*")
    )


def ingest_folder(
    spark: SparkSession, folder: str, store: str, ratings_path: str | None = None
) -> JobOutput:
    """Upsert a directory of CSV files into a table of the latest rating per user and movie.

    The first run bootstraps from the historical Parquet table at ``ratings_path``, if given.
    Ingestion is idempotent and independent of file and line order. Each run reports its non-blank
    and malformed line counts under ``loads``.
    """
    table = UpsertTable(
        spark, f"{store}/ratings", f"{RATINGS}, file_id BIGINT", *PAIR_KEYS
    )
    version = table.n_batches()
    parsed_df = parse_ratings(read_numbered_files(spark, folder))
    staged = _write_valid_records(
        parsed_df, stage, f"{store}/loads/{version}/{uuid.uuid4().hex}"
    )
    if version == 0 and ratings_path:
        existing_df = spark.read.schema(RATINGS).parquet(ratings_path)
    else:
        existing_df = table.read(version, matching=staged.rows)
    combined_df = staged.rows.unionByName(existing_df, allowMissingColumns=True)
    table.upsert(version, _latest_versions(combined_df))
    return JobOutput(table.read(), staged.report)


class AverageStore:
    """Incrementally updated per-movie rating totals, with each file applied exactly once.

    Processed file IDs are stored in the same table as the totals, so a single write commits both
    atomically and an interrupted merge is safe to retry.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "kind STRING, id BIGINT, n_ratings BIGINT, n_delivered BIGINT, rating_sum DOUBLE"
        self._table = UpsertTable(spark, path, schema, "id", "kind")

    def has_history(self) -> bool:
        return self._table.n_batches() > 0

    def store_history(self, ratings: DataFrame) -> None:
        """Bootstrap the store from historical ratings."""
        if self.has_history():
            raise RuntimeError("The store already has its history.")
        self._table.upsert(0, self._totals(ratings, delivered="0L"))

    def merge(self, lines: DataFrame) -> int:
        """Merge unprocessed files and return their count. ``lines`` must contain complete files."""
        version = self._table.n_batches()
        existing_df = self._table.read(version)
        processed_files = existing_df.filter("kind = 'file'").selectExpr(
            "id AS file_id"
        )
        new_files, n_files = stage_with_count(
            lines.select("file_id").distinct().join(processed_files, "file_id", "anti")
        )
        if not n_files:
            return 0
        ratings = filter_well_formed(
            parse_ratings(drop_headers(lookup_join(lines, file_id=new_files)))
        )
        deltas = self._totals(ratings, delivered="n_ratings")
        sums = (
            f"new.{name} + coalesce(old.{name}, 0) AS {name}"
            for name in deltas.columns[2:]
        )
        joined_df = deltas.alias("new").join(
            existing_df.alias("old"), ["id", "kind"], "left"
        )
        self._table.upsert(
            version,
            joined_df.selectExpr("kind", "id", *sums).unionByName(
                new_files.selectExpr("'file' AS kind", "file_id AS id"),
                allowMissingColumns=True,
            ),
        )
        return n_files

    def averages(self) -> DataFrame:
        """Return ``movie_id, n_ratings, n_delivered, rating_avg`` for each movie."""
        movies = self._table.read().filter("kind = 'movie'")
        return movies.selectExpr(
            "id AS movie_id",
            "n_ratings",
            "n_delivered",
            "rating_sum / n_ratings AS rating_avg",
        )

    @staticmethod
    def _totals(ratings: DataFrame, delivered: str) -> DataFrame:
        return movie_totals(ratings.filter("rating IS NOT NULL")).selectExpr(
            "'movie' AS kind",
            "movie_id AS id",
            "n_ratings",
            f"{delivered} AS n_delivered",
            "rating_sum",
        )


def refresh_averages(
    spark: SparkSession, ratings_path: str, lines_path: str, store: str
) -> JobOutput:
    """Merge new files into stored movie averages. Only the first run reads historical ratings."""
    average_store = AverageStore(spark, store)
    if not average_store.has_history():
        average_store.store_history(read_ratings(spark, ratings_path))
    average_store.merge(spark.read.parquet(lines_path))
    return JobOutput(average_store.averages())
