"""Batch readers for Parquet tables and CSV files with a header."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmine.sources.lines import (
    parse_interactions,
    parse_ratings,
    parse_tags,
    filter_well_formed,
)
from reelmine.sources.schemas import TABLES

_CSV_PATH_PATTERN = re.compile(r"\.(csv|txt)(\.\w+)?/*$", re.IGNORECASE)
_PARQUET_PATH_PATTERN = re.compile(r"\.parquet/*$", re.IGNORECASE)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    drop_malformed: bool = False,
) -> DataFrame:
    """Read a CSV with a header and quotes escaped by doubling. Infer the schema if none is given."""
    return spark.read.csv(
        path,
        schema=schema,
        header=True,
        inferSchema=schema is None,
        escape='"',
        mode="DROPMALFORMED" if drop_malformed else "PERMISSIVE",
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read non-blank lines as ``raw_line``, skipping each file's header."""
    # Use a delimiter that cannot occur in a line, so the CSV reader only strips the headers.
    return spark.read.csv(
        path, schema="raw_line STRING", header=True, sep="\r\r", quote=""
    )


def read_numbered_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read CSV lines with ``file_id``, the required numeric file name suffix (e.g. ``7.csv``)."""
    file_name = "_metadata.file_name"
    parsed_id = (
        rf"try_cast(regexp_extract({file_name}, r'(^-\d+|\d+)(\.\w+)*$') AS BIGINT)"
    )
    file_id = f"coalesce({parsed_id}, raise_error(concat({file_name}, ' is not named by a number')))"
    return read_csv_lines(spark, input_dir).selectExpr(
        f"{file_id} AS file_id", "raw_line"
    )


def _is_parquet(spark: SparkSession, path: str) -> bool:
    if _PARQUET_PATH_PATTERN.search(path):
        return True
    if _CSV_PATH_PATTERN.search(path):
        return False
    return any(
        _PARQUET_PATH_PATTERN.search(name)
        for name in spark.read.text(path).inputFiles()
    )


def _read_csv_or_parquet(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame],
    **column_types: str,
) -> DataFrame:
    df = (
        spark.read.parquet(path)
        if _is_parquet(spark, path)
        else parse(read_csv_lines(spark, path))
    )
    return df.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in column_types.items())
    )


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read ``user_id, movie_id, rating``, dropping CSV lines without four valid fields."""
    return _read_csv_or_parquet(
        spark,
        path,
        lambda lines: filter_well_formed(parse_ratings(lines)),
        user_id="BIGINT",
        movie_id="BIGINT",
        rating="DOUBLE",
    )


def read_tags(spark: SparkSession, path: str) -> DataFrame:
    """Read ``movie_id, tag``, dropping CSV lines without four valid fields."""
    return _read_csv_or_parquet(
        spark,
        path,
        lambda lines: filter_well_formed(parse_tags(lines)),
        movie_id="BIGINT",
        tag="STRING",
    )


def read_interactions(
    spark: SparkSession, path: str, with_rating: bool = True
) -> DataFrame:
    """Read ``user_id, movie_id`` and optionally ``rating``. CSV fields are parsed by position."""
    rating_type = {"rating": "DOUBLE"} if with_rating else {}
    return _read_csv_or_parquet(
        spark,
        path,
        parse_interactions,
        user_id="BIGINT",
        movie_id="BIGINT",
        **rating_type,
    )


def read_pair_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read ``a, b, weight`` from a headerless CSV, failing on any malformed line."""
    return spark.read.csv(
        path,
        schema="a BIGINT, b BIGINT, weight DOUBLE",
        ignoreLeadingWhiteSpace=True,
        mode="FAILFAST",
    )
