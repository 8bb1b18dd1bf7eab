"""Exact Jaccard similarity for given pairs, and precision and recall for similarity search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.set_table import SetTable
from reelmine.plans.skew import lookup_join
from reelmine.plans.staging import stage


def score_pairs(pairs: DataFrame, table: SetTable) -> DataFrame:
    """Return ``a, b, size_a, size_b, n_common, similarity`` for each of the distinct ``pairs``.

    Sets missing from ``table`` are treated as empty. The similarity of two empty sets is null.
    """
    sizes = {
        key: table.sets.selectExpr(f"set_id AS {key}", f"size AS known_{key}")
        for key in "ab"
    }
    with_sizes = stage(
        lookup_join(pairs, "left", **sizes).selectExpr(
            "a",
            "b",
            "coalesce(known_a, 0) AS size_a",
            "coalesce(known_b, 0) AS size_b",
            "if(size_a <= size_b, a, b) AS x",
            "if(size_a <= size_b, b, a) AS y",
            "greatest(size_a, size_b) AS size_y",
        )
    )
    with_empty_set = with_sizes.filter("size_a = 0 OR size_b = 0").selectExpr(
        "*", "0L AS n_shared"
    )
    return (
        table.count_shared(with_sizes)
        .union(with_empty_set)
        .selectExpr("a", "b", "size_a", "size_b", "n_shared AS n_common")
        .selectExpr(
            "*", "try_divide(n_common, size_a + size_b - n_common) AS similarity"
        )
    )


def pair_precision_recall(predicted: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Return ``tp, fp, fn, precision, recall`` for predicted ``a, b`` pairs against ground truth.

    A row may represent multiple pairs, with the count in ``n_pairs``, as produced by
    `reelmine.operators.similarity.copies.Copies`.
    """

    def select_pair_counts(pairs: DataFrame, alias: str) -> DataFrame:
        count_sql = "n_pairs" if "n_pairs" in pairs.columns else "1L"
        return pairs.selectExpr("a", "b", f"{count_sql} AS {alias}")

    return (
        select_pair_counts(predicted, "n_found")
        .unionByName(
            select_pair_counts(ground_truth, "n_true"), allowMissingColumns=True
        )
        .fillna(0, ["n_found", "n_true"])
        .groupBy("a", "b")
        .agg(F.expr("max(n_found) AS n_found"), F.expr("max(n_true) AS n_true"))
        .selectExpr(
            "coalesce(sum(least(n_found, n_true)), 0) AS tp",
            "coalesce(sum(greatest(n_found - n_true, 0)), 0) AS fp",
            "coalesce(sum(greatest(n_true - n_found, 0)), 0) AS fn",
        )
        .selectExpr(
            "*",
            "try_divide(tp, tp + fp) AS precision",
            "try_divide(tp, tp + fn) AS recall",
        )
    )
