"""Association rules and candidate statistics from a complete, staged table of frequent itemsets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.itemsets.chunks import count_in_chunks
from reelmine.operators.itemsets.mining import candidate_itemsets
from reelmine.operators.itemsets.support import basket_rows
from reelmine.operators.set_table import SetTable
from reelmine.plans.skew import lookup_join
from reelmine.plans.staging import stage_with_count


def _leave_one_out_subsets(itemsets: DataFrame) -> DataFrame:
    """Return ``item, rest, support`` for each item of every itemset with at least two items."""
    exploded = itemsets.filter("size(items) > 1").selectExpr(
        "*", "explode(items) AS item"
    )
    return exploded.selectExpr("item", "array_remove(items, item) AS rest", "support")


def association_rules(
    itemsets: DataFrame, n_baskets: int, min_confidence: float
) -> DataFrame:
    """Return ``antecedent, consequent, support, confidence, lift`` for single-consequent rules."""
    rules = lookup_join(
        _leave_one_out_subsets(itemsets),
        rest=itemsets.selectExpr("items AS rest", "support AS rest_support"),
        item=itemsets.filter("size(items) = 1").selectExpr(
            "items[0] AS item", "support AS item_support"
        ),
    )
    return rules.selectExpr(
        "rest AS antecedent",
        "item AS consequent",
        "support",
        "support / rest_support AS confidence",
        f"support / rest_support / (item_support / {n_baskets}) AS lift",
    ).filter(f"confidence >= {min_confidence}D")


def level_counts(itemsets: DataFrame, items: SetTable) -> DataFrame:
    """Return ``size, n_candidates, n_frequent`` for each level of standard Apriori.

    ``n`` frequent itemsets with the same prefix generate ``n (n - 1) / 2`` candidates, so the
    candidates can be counted without materialising them.
    """
    prefix_counts = itemsets.groupBy(
        F.expr("slice(items, 1, size(items) - 1) AS prefix")
    ).agg(F.expr("count(*) AS n"))
    partial_counts = prefix_counts.selectExpr(
        """stack(2, size(prefix) + 1, 0L, n,
                    size(prefix) + 2, n * (n - 1) DIV 2, 0L) AS (size, n_candidates, n_frequent)"""
    ).union(items.sets.selectExpr("1", "1L", "0L"))
    return (
        partial_counts.groupBy("size")
        .agg(
            F.expr("sum(n_candidates) AS n_candidates"),
            F.expr("sum(n_frequent) AS n_frequent"),
        )
        .filter("n_candidates > 0")
    )


def candidates_with_support(
    itemsets: DataFrame, items: SetTable, size: int
) -> DataFrame:
    """Return ``items, all_subsets_frequent, support`` for every candidate of the given size.

    Infrequent candidates are included.
    """
    previous_level = itemsets.filter(f"size(items) = {size - 1}")
    subsets = (
        candidate_itemsets(previous_level)
        .selectExpr("items", "explode(items) AS item")
        .selectExpr("items", "array_remove(items, item) AS subset")
    )
    candidates, n_candidates = stage_with_count(
        subsets.join(
            previous_level.selectExpr("items AS subset"), "subset", "left_semi"
        )
        .groupBy("items")
        .agg(F.expr(f"count(*) = {size} AS all_subsets_frequent"))
    )
    singletons = itemsets.filter("size(items) = 1")
    min_support, n_rows = singletons.selectExpr(
        "coalesce(min(support), 1)", "coalesce(sum(support), 0)"
    ).first()
    return count_in_chunks(
        basket_rows(items, min_support), n_rows, candidates, n_candidates
    )
