"""Column expressions for posts, bit stream lines and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def post_body() -> Column:
    """Return a nested post's full text, using the extended text if truncated. Never null."""
    return F.expr("coalesce(extended_tweet.full_text, text, '')")


def post_hashtags() -> Column:
    """Return a nested post's hashtags, preserving order, case and duplicates. Never null."""
    return F.expr("coalesce(array_compact(entities.hashtags.text), array())")


def lower_case(text: Column) -> Column:
    """Lowercase text using Unicode rules, regardless of the executor's locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def bit_string(line: str) -> Column:
    """Convert space-separated tokens to a bit string: ``1`` for the token ``1``, else ``0``."""
    non_bit_pattern = r"r' (?![01](?: |\z))[^ ]*'"
    return F.expr(
        f"replace(regexp_replace(concat(' ', {line}), {non_bit_pattern}, '0'), ' ', '')"
    )


def count_ones(bits: str) -> Column:
    """Count the ones in a `bit_string`."""
    return F.expr(f"bigint(octet_length(replace({bits}, '0', '')))")


def format_itemset(items: str) -> Column:
    """Format an array as ``(7)`` or ``(7, 12)``."""
    return F.expr(f"concat('(', array_join(CAST({items} AS ARRAY<STRING>), ', '), ')')")
