"""Strict parsers for raw CSV fields.

Spark's casts accept ``1e3``, ``+1``, ``NaN`` and tab padding. In a ratings file these indicate
corrupt data, so fields are validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
# Matches a quoted field (inner quotes escaped by doubling) or an unquoted field. Possessive
# quantifiers keep matching linear and avoid recursion on very long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+)'


def as_integer(text: str) -> Column:
    """Parse ASCII digits with an optional minus sign as a BIGINT; return null if invalid."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN try_cast({text} AS BIGINT) END"
    )


def as_decimal(text: str) -> Column:
    """Parse an integer with an optional fractional part as a DOUBLE; return null if invalid."""
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN double({text}) END"
    )


def split_quoted(line: str, n_fields: int) -> Column:
    """Split a CSV line, preserving quotes; return null unless it has ``n_fields`` valid fields."""
    line_pattern = r"r'\A" + ",".join([_CSV_FIELD_PATTERN] * n_fields) + r"\z'"
    fields = f"regexp_extract_all(concat({line}, ','), r'{_CSV_FIELD_PATTERN},')"
    return F.expr(f"CASE WHEN {line} RLIKE {line_pattern} THEN {fields} END")


def unquote(field: str) -> Column:
    """Strip enclosing quotes and unescape inner quotes in a field from `split_quoted`."""
    inner = f"substr({field}, 2, length({field}) - 2)"
    return F.expr(
        f"""if(startswith({field}, '"'), replace({inner}, '""', '"'), {field})"""
    )
