"""Exact set-similarity self-joins on overlap.

Joining sets on their elements would pair all sets that contain a popular element. Instead, each set
*defers* its most popular elements: they are excluded from the join, but never so many that they
alone could reach the required overlap. Every qualifying pair therefore still matches on a rarer
element (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006). The join counts a pair's shared
rare elements, and the popular ones are then intersected if the pair can still qualify. There are
no false negatives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelmine.operators.set_table import MASKS, POPULAR_BOUND, SetTable
from reelmine.operators.similarity.pairing import OverlapThreshold, meetings

# Default minimum number of shared elements for an edge in a co-occurrence graph.
MIN_COMMON = 9


def overlapping_pairs(table: SetTable, min_common: int) -> DataFrame:
    """Return ``a < b, n_common, similarity`` for pairs sharing at least ``min_common`` elements."""
    return _overlap_join(table, OverlapThreshold.of_overlap(min_common))


def cooccurrence_graph(table: SetTable, min_common: int = MIN_COMMON) -> DataFrame:
    """Return edges ``a < b, n_common`` between sets sharing at least ``min_common`` elements."""
    return overlapping_pairs(table, min_common).drop("similarity")


def jaccard_pairs(table: SetTable, threshold: float = 0.5) -> DataFrame:
    """Return ``a < b, n_common, similarity`` for pairs with Jaccard similarity >= ``threshold``."""
    return _overlap_join(table, OverlapThreshold.of_jaccard(threshold))


def candidate_pairs(table: SetTable, threshold: OverlapThreshold) -> DataFrame:
    """Return `meetings` covering every qualifying pair, with rare-element overlap as ``weight``."""
    # A set can defer more elements as the smaller side of a pair than as the larger. The few sets
    # that are split into parts defer none.
    deferrable_sql = "if(is_split, 0, n_popular)"
    set_columns = ["set_id", "size", "popular", *MASKS]
    entries = (
        table.at_least(threshold.min_common)
        .parts.selectExpr(
            "*",
            f"{POPULAR_BOUND} AS popular",
            f"least({deferrable_sql}, {threshold.between('size', 'size')} - 1) AS defer_x",
            f"least({deferrable_sql}, {threshold.with_any_smaller('size')} - 1) AS defer_y",
        )
        .selectExpr("*", "posexplode(elements) AS (place, element)")
        .filter("place >= defer_y")
        .selectExpr(
            *set_columns,
            "element",
            "place >= defer_x AS as_x",
            "place >= n_popular AS counts",
        )
    )
    return meetings(entries, ["element"], table.n_members, threshold).filter(
        f"weight + least(popular_x, popular_y) >= {threshold.between('size_x', 'size_y')}"
    )


def filter_qualifying_pairs(
    pairs: DataFrame, overlap_sql: str, threshold: OverlapThreshold
) -> DataFrame:
    """Return ``a < b, n_common, similarity`` for `meetings` whose overlap meets ``threshold``."""
    return pairs.filter(
        f"{overlap_sql} >= {threshold.between('size_x', 'size_y')}"
    ).selectExpr(
        "least(x, y) AS a",
        "greatest(x, y) AS b",
        f"bigint({overlap_sql}) AS n_common",
        "n_common / (size_x + size_y - n_common) AS similarity",
    )


def count_candidate_overlaps(table: SetTable, threshold: OverlapThreshold) -> DataFrame:
    """Return `candidate_pairs` with their exact ``overlap``, which may be below the threshold."""
    popular_table = table.at_least(threshold.min_common).popular_only()
    overlaps = popular_table.count_shared(
        candidate_pairs(table, threshold), "popular_y"
    )
    return overlaps.selectExpr("*", "weight + n_shared AS overlap")


def _overlap_join(table: SetTable, threshold: OverlapThreshold) -> DataFrame:
    return filter_qualifying_pairs(
        count_candidate_overlaps(table, threshold), "overlap", threshold
    )
