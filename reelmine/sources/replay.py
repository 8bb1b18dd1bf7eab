"""Helpers for replaying a stored table to a streaming job in its original order."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from reelmine.plans.staging import stage_partitioned


def split_into_deliveries(
    df: DataFrame, order_col: str, n_deliveries: int
) -> list[DataFrame]:
    """Split ``df`` into contiguous, similarly sized ranges of a non-null numeric column."""
    probabilities = [i / n_deliveries for i in range(1, n_deliveries)]
    bounds = df.approxQuantile(order_col, probabilities, 0.01)
    delivery_expr = " + ".join(
        ["0", *(f"int(double({order_col}) > {bound}D)" for bound in bounds)]
    )
    return [
        df.filter(f"{delivery_expr} = {delivery_no}")
        for delivery_no in range(n_deliveries)
    ]


def recorded_deliveries(df: DataFrame) -> Iterator[tuple[int, DataFrame]]:
    """Yield each ``delivery_no`` in the table together with its rows, oldest first.

    The table is scanned once and partitioned by delivery, so each delivery reads only its own files.
    """
    staged_df = stage_partitioned(df.filter("delivery_no IS NOT NULL"), "delivery_no")
    # Safe to collect: one value per partition directory is smaller than Spark's own file listing.
    for (delivery_no,) in (
        staged_df.select("delivery_no").distinct().orderBy("delivery_no").collect()
    ):
        yield delivery_no, staged_df.filter(f"delivery_no = {delivery_no}").drop(
            "delivery_no"
        )
