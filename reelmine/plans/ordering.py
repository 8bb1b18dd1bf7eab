"""Ranking and running totals that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmine.plans.skew import estimated_bytes
from reelmine.plans.staging import stage

# Adaptive query execution would coalesce an input this small back into a single partition.
UNSLICED_BYTES = 1 << 20


def top_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_column: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows in the given order, ranked from 1."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.withColumn(rank_column, F.row_number().over(Window.orderBy(*order_by)))


def sample_by_hash(df: DataFrame, row_hash: Column, k: int) -> DataFrame:
    """Sample approximately ``k`` rows by applying a threshold to the 64-bit ``row_hash``.

    A large sample using only ``orderBy`` and ``limit`` would shuffle ``k`` rows from every
    partition to a single task.
    """
    fraction = min(1.0, k / max(df.count(), 1))
    return df.filter(F.shiftrightunsigned(row_hash, 2) < int(fraction * 2**62))


def top_per_group(
    df: DataFrame, key: str, order_by: str, k: int, rank_column: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows of each group by the SQL sort order ``order_by``, ranked from 1.

    Spark applies the limit before the shuffle (for ``k`` up to 1,000 by default), so a hot group
    shuffles at most ``k`` rows from each task.
    """
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS {rank_column}",
    )
    return ranked.filter(f"{rank_column} <= {k}")


def running_totals(
    df: DataFrame, key: str | None, order_by: str, **values: str
) -> DataFrame:
    """Add running sums per ``key`` (or over all rows), ascending by the column ``order_by``.

    Each keyword ``name=expression`` adds ``name``, the sum up to and including the current row, and
    ``name_total``, the sum over the whole group. Keys must not be null.

    Rows are range-partitioned, which spreads a hot group over many tasks. Each partition is summed
    independently and then offset by the totals of the preceding partitions. Only the first and
    last key of a partition can span other partitions, so the broadcast table of offsets has
    at most two rows per partition.
    """
    if key is None:
        single_group = df.selectExpr("*", "0 AS _whole")
        return running_totals(single_group, "_whole", order_by, **values).drop("_whole")
    if estimated_bytes(df) <= UNSLICED_BYTES:
        running_window = (
            f"PARTITION BY {key} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
        )
        return df.selectExpr(
            "*",
            *(
                f"sum({value}) OVER ({running_window}) AS {name}"
                for name, value in values.items()
            ),
            *(
                f"sum({value}) OVER (PARTITION BY {key}) AS {name}_total"
                for name, value in values.items()
            ),
        )

    partitioned = stage(
        df.repartitionByRange(key, order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    offset_window = f"PARTITION BY {key} ORDER BY _slice ROWS UNBOUNDED PRECEDING"
    offsets = (
        partitioned.groupBy(key, "_slice")
        .agg(*(F.expr(f"sum({value}) AS {name}") for name, value in values.items()))
        .selectExpr(
            key,
            "_slice",
            f"count(*) OVER (PARTITION BY {key}) AS _slices",
            *(
                f"sum({name}) OVER ({offset_window}) - {name} AS _before_{name}"
                for name in values
            ),
            *(
                f"sum({name}) OVER (PARTITION BY {key}) AS _all_{name}"
                for name in values
            ),
        )
        .filter("_slices > 1")
    )
    partition_window = f"PARTITION BY {key}, _slice"
    running_window = f"{partition_window} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    total_exprs = []
    for name, value in values.items():
        total_exprs.append(
            f"sum({value}) OVER ({running_window}) + coalesce(_before_{name}, 0) AS {name}"
        )
        total_exprs.append(
            f"coalesce(_all_{name}, sum({value}) OVER ({partition_window})) AS {name}_total"
        )
    return partitioned.join(F.broadcast(offsets), [key, "_slice"], "left").selectExpr(
        *df.columns, *total_exprs
    )
