"""Parsers that convert raw CSV lines into typed rows.

Every parser takes a DataFrame with a ``raw_line`` column, from which headers have been removed,
and passes its other columns through. Malformed lines never fail a job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.functions.fields import as_decimal, as_integer, split_quoted, unquote

_RATING_FIELDS = {
    "user_id": as_integer,
    "movie_id": as_integer,
    "rating": as_decimal,
    "rated_at": as_integer,
}
_TAG_FIELDS = ("user_id", "movie_id", "tag", "tagged_at")
_COLUMN_TYPES = ("int", "bigint", "double", "string")


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first line of every file from a ``file_id, line_no, raw_line`` table."""
    return lines.filter("line_no != 1")


def _passthrough_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != "raw_line"]


def _evaluate_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns through a generator so that downstream filters do not re-evaluate them."""
    struct_col = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", F.inline(F.array(struct_col)))


def _parse_numeric_fields(
    text_df: DataFrame, parsers: dict[str, Callable[[str], Column]]
) -> DataFrame:
    """Parse each ``<name>_text`` into ``<name>``, retaining malformed lines for repair."""
    typed_df = _evaluate_once(
        text_df, {name: parse(f"trim({name}_text)") for name, parse in parsers.items()}
    )
    is_parseable = " AND ".join(
        f"({name} IS NOT NULL OR trim({name}_text) = '')" for name in parsers
    )
    return typed_df.selectExpr(
        "*",
        f"if(size(fields) = 4 AND {is_parseable}, NULL, raw_line) AS malformed_line",
    )


def parse_ratings(lines: DataFrame) -> DataFrame:
    """Parse each line into ``user_id, movie_id, rating, rated_at, malformed_line``.

    Empty, missing or unparseable fields are null. ``malformed_line`` contains the raw text
    if the line does not have exactly four fields or a field cannot be parsed.
    """
    text_df = lines.selectExpr("*", "split(raw_line, ',') AS fields").selectExpr(
        "*",
        *(
            f"get(fields, {index}) AS {name}_text"
            for index, name in enumerate(_RATING_FIELDS)
        ),
    )
    typed_df = _parse_numeric_fields(text_df, _RATING_FIELDS)
    return typed_df.select(
        *_passthrough_columns(lines), *_RATING_FIELDS, "malformed_line"
    )


def parse_tags(lines: DataFrame) -> DataFrame:
    """Parse each line into ``user_id, movie_id, tag, tagged_at, malformed_line``.

    Any field may be double-quoted. The tag is unquoted but otherwise unchanged. If a line has
    invalid quoting or does not have exactly four fields, only ``malformed_line`` is populated.
    """
    split_df = _evaluate_once(
        lines, {"fields": split_quoted("raw_line", len(_TAG_FIELDS))}
    )
    text_df = split_df.withColumns(
        {
            f"{name}_text": unquote(f"fields[{index}]")
            for index, name in enumerate(_TAG_FIELDS)
        }
    )
    typed_df = _parse_numeric_fields(
        text_df, {name: as_integer for name in _TAG_FIELDS if name != "tag"}
    )
    return typed_df.selectExpr("*", "nullif(tag_text, '') AS tag").select(
        *_passthrough_columns(lines), *_TAG_FIELDS, "malformed_line"
    )


def filter_well_formed(parsed_df: DataFrame) -> DataFrame:
    """Drop malformed rows from the output of `parse_ratings` or `parse_tags`."""
    return parsed_df.filter("malformed_line IS NULL").drop("malformed_line")


def parse_interactions(lines: DataFrame) -> DataFrame:
    """Parse ``user_id, movie_id, rating`` by position, keeping lines that start with two IDs."""
    parsed_df = parse_ratings(lines).drop("rated_at", "malformed_line")
    return parsed_df.filter("user_id IS NOT NULL AND movie_id IS NOT NULL")


def infer_column_types(lines: DataFrame, n_fields: int = 4) -> DataFrame:
    """Infer each column's narrowest type, returning ``file_id, position, column_type, n_values``.

    Only lines with ``n_fields`` fields are considered. Columns with no values default to string.
    """
    fields_df = (
        lines.selectExpr("file_id", "split(raw_line, ',') AS fields")
        .filter(f"size(fields) = {n_fields}")
        .selectExpr("file_id", "posexplode(fields) AS (index, field)")
        .selectExpr(
            "file_id", "index + 1 AS position", "nullif(trim(field), '') AS text"
        )
        .withColumns({"whole": as_integer("text"), "number": as_decimal("text")})
    )
    type_index = """CASE WHEN try_cast(whole AS INT) IS NOT NULL THEN 0 WHEN whole IS NOT NULL THEN 1
                    WHEN number IS NOT NULL THEN 2 WHEN text IS NOT NULL THEN 3 END"""
    return fields_df.groupBy("file_id", "position").agg(
        F.expr(f"array{_COLUMN_TYPES}[coalesce(max({type_index}), 3)] AS column_type"),
        F.expr("count(text) AS n_values"),
    )
