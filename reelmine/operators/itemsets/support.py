"""Basket utilities and exact support counting for items and itemsets."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.itemsets import chunks
from reelmine.operators.set_table import SetTable
from reelmine.plans.concurrency import run_concurrently
from reelmine.plans.skew import lookup_join, tiled_join
from reelmine.plans.staging import stage, stage_with_metrics

# Count an itemset with bitsets if its rarest item averages at least this many baskets per chunk.
COMMON_PER_CHUNK = 64


def basket_rows(items: SetTable, min_support: int = 1) -> DataFrame:
    """Return ``basket, item`` rows for items in at least ``min_support`` baskets."""
    return (
        items.at_least(min_support)
        .members()
        .selectExpr("element AS basket", "set_id AS item")
    )


def count_baskets(df: DataFrame, item: str, basket: str) -> int:
    """Count the distinct baskets in raw rows, ignoring rows with a null item or basket."""
    non_null = df.filter(f"{item} IS NOT NULL AND {basket} IS NOT NULL")
    return non_null.select(basket).distinct().count()


def build_item_table_with_count(
    df: DataFrame, item: str, basket: str
) -> tuple[SetTable, int]:
    """Convert raw rows to vertical format and return the table with its `count_baskets` total."""
    items, n_baskets = run_concurrently(
        df.sparkSession,
        partial(SetTable.of, df, item, basket),
        partial(count_baskets, df, item, basket),
    )
    return items, n_baskets


def to_absolute_support(n_baskets: int, fraction: float, min_count: int) -> int:
    """Convert relative support to a basket count, rounded up and no lower than ``min_count``."""
    return max(min_count, math.ceil(Fraction(str(fraction)) * n_baskets))


def frequent_items(items: SetTable, min_support: int) -> DataFrame:
    """Return ``item, support`` for items in at least ``min_support`` baskets."""
    return items.at_least(min_support).sets.selectExpr(
        "set_id AS item", "size AS support"
    )


def common_item_threshold(n_rows: int) -> int:
    """Return the minimum support for an item to count as common, given ``n_rows`` basket rows."""
    return COMMON_PER_CHUNK * max(1, math.ceil(n_rows / chunks.CHUNK_ROWS))


def baskets_holding(
    items: SetTable, anchors: DataFrame, members: DataFrame
) -> DataFrame:
    """Return ``set_id, basket`` for every basket that contains all items of an itemset.

    ``members`` lists the itemsets as ``set_id, item`` rows. ``anchors`` gives each itemset's
    ``size`` and one anchor ``item``. Only baskets containing the anchor are checked, so it should
    ideally be the rarest item.
    """
    rows = basket_rows(items)
    anchors = anchors.selectExpr("set_id", "size", "item AS anchor")
    members_with_anchor = lookup_join(members.select("set_id", "item"), set_id=anchors)
    return (
        tiled_join(rows.toDF("basket", "anchor"), stage(members_with_anchor), "anchor")
        .join(items.as_join_side(rows), ["basket", "item"], "left_semi")
        .groupBy("set_id", "size", "basket")
        .agg(F.expr("count(*) AS n_held"))
        .filter("n_held = size")
        .select("set_id", "basket")
    )


def _compute_itemset_stats(members: DataFrame, supports: DataFrame) -> DataFrame:
    """Return each itemset's ``size``, rarest ``item``, ``item_support`` and content ``digest``."""
    members_with_support = lookup_join(members, "left", item=supports).fillna(
        0, "support"
    )
    hashes = ", ".join(f"bit_xor(xxhash64({seed}, item))" for seed in range(3))
    return members_with_support.groupBy("set_id").agg(
        F.expr("int(count(*)) AS size"),
        F.expr("min_by(item, support) AS item"),
        F.expr("min(support) AS item_support"),
        F.expr(f"array({hashes}) AS digest"),
    )


def itemset_baskets(items: SetTable, itemsets: DataFrame) -> DataFrame:
    """Return ``items, basket`` for each itemset and basket containing it.

    ``itemsets`` must be distinct.
    """
    members = stage(itemsets.selectExpr("items AS set_id", "explode(items) AS item"))
    anchors = _compute_itemset_stats(members, frequent_items(items, 1))
    return baskets_holding(items, stage(anchors), members).toDF("items", "basket")


def itemset_support(items: SetTable, members: DataFrame) -> DataFrame:
    """Return ``set_id, size, support`` for itemsets given as ``set_id, item`` rows.

    Nulls and duplicate rows are dropped. Identical itemsets are deduplicated by a 192-bit digest
    and counted once. An itemset with a rare item is checked against only that item's baskets.
    Itemsets of common items are counted with bitsets instead, because the lookup would scan a
    large fraction of all baskets.
    """
    members = members.select("set_id", "item").dropna().distinct()
    common_threshold = common_item_threshold(items.n_members)
    is_common = f"item_support >= {common_threshold}"
    stats, metrics = stage_with_metrics(
        _compute_itemset_stats(members, frequent_items(items, 1)),
        n_common=f"count_if({is_common})",
    )
    distinct_sets = stats.groupBy("digest", "size", "item_support").agg(
        F.expr("min(set_id) AS set_id"), F.expr("min(item) AS item")
    )

    lookup_counts = (
        baskets_holding(items, distinct_sets.filter(f"NOT {is_common}"), members)
        .groupBy("set_id")
        .agg(F.expr("count(*) AS support"))
    )
    common_sets = (
        lookup_join(members, set_id=distinct_sets.filter(is_common).select("set_id"))
        .groupBy("set_id")
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
    )
    bitset_counts = chunks.count_in_chunks(
        basket_rows(items, common_threshold),
        items.n_members,
        common_sets,
        metrics["n_common"],
    )

    counts = lookup_counts.union(bitset_counts.drop("items")).join(stats, "set_id")
    return lookup_join(
        stats, "left", digest=stage(counts.select("digest", "support"))
    ).selectExpr("set_id", "size", "coalesce(support, 0) AS support")
