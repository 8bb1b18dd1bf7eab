"""Sorted output for sets, such as a user's movies, and helpers for unordered pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.set_table import SetTable
from reelmine.plans.ordering import running_totals
from reelmine.plans.staging import stage


def collect_sorted_sets(df: DataFrame, set_id_col: str, element_col: str) -> DataFrame:
    """Return ``set_id, size, elements``, with elements sorted and nulls and duplicates dropped.

    Use only for output, when every set is known to fit in one array. Otherwise use
    `ordered_blocks`.
    """
    members = df.selectExpr(
        f"{set_id_col} AS set_id", f"{element_col} AS element"
    ).dropna()
    sets = members.groupBy("set_id").agg(
        F.expr("sort_array(collect_set(element)) AS elements")
    )
    return sets.selectExpr("set_id", "bigint(size(elements)) AS size", "elements")


def ordered_blocks(table: SetTable, block_size: int = 1000) -> DataFrame:
    """Sort each set ascending and split it into ``set_id, block_no, size, elements`` blocks.

    Block numbers start at 0. Sets stored in multiple parts use a distributed sort.
    """
    indices = f"sequence(0, (size(sorted) - 1) DIV {block_size})"
    slices = f"transform({indices}, n -> slice(sorted, int(n) * {block_size} + 1, {block_size}))"
    blocks = (
        table.parts.filter("NOT is_split")
        .selectExpr("set_id", "size", "sort_array(elements) AS sorted")
        .selectExpr("set_id", "size", f"posexplode({slices}) AS (block_no, elements)")
        .selectExpr("set_id", "bigint(block_no) AS block_no", "size", "elements")
    )
    if not table.has_split_sets:
        return blocks
    split_members = table.members("size", "is_split").filter("is_split")
    return blocks.union(
        running_totals(stage(split_members), "set_id", "element", place="1")
        .groupBy("set_id", F.expr(f"(place - 1) DIV {block_size}"), "size")
        .agg(F.expr("sort_array(collect_list(element))"))
    )


def _normalise_pair_order(
    df: DataFrame, col_a: str, col_b: str, *extra_cols: str
) -> DataFrame:
    return df.filter(f"{col_a} != {col_b}").selectExpr(
        f"least({col_a}, {col_b}) AS a", f"greatest({col_a}, {col_b}) AS b", *extra_cols
    )


def canonical_pairs(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Return the distinct unordered pairs as ``a < b``, dropping self-pairs and null ids."""
    return _normalise_pair_order(df, col_a, col_b).distinct()


def max_weight_links(df: DataFrame, col_a: str, col_b: str) -> DataFrame:
    """Return `canonical_pairs` with each pair's maximum ``weight``, skipping null weights."""
    edges = _normalise_pair_order(
        df.filter("weight IS NOT NULL"), col_a, col_b, "weight"
    )
    return edges.groupBy("a", "b").agg(F.expr("max(weight) AS weight"))


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Emit every ``a, b`` row in both directions, in a single pass over ``pairs``."""
    extra_cols = [name for name in pairs.columns if name not in ("a", "b")]
    return pairs.selectExpr("stack(2, a, b, b, a) AS (a, b)", *extra_cols)
