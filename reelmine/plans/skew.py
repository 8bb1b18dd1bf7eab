"""Joins that handle data skew, where one key holds a large share of the rows.

Adaptive Query Execution splits a skewed join only if both sides come directly from a shuffle, and
it only considers a join's input size, not its output size. `lookup_join` and `tiled_join` cover
the other cases: per-key aggregates joined back to their rows, and many-to-many joins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.plans.settings import held_settings
from reelmine.plans.staging import stage_with_count

# A key with more rows than this is salted.
HOT_KEY_ROWS = 50_000
# Target number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 1_000
# The hot key list is broadcast, so it is capped at the most frequent keys. Any other key is joined
# unsalted; with this many larger keys, it accounts for only a small fraction of the work.
MAX_HOT_KEYS = 100_000

TILE_COLUMNS = ("_row", "_column")


def parallelism(spark: SparkSession) -> int:
    """Return the partition count for a step that is expensive relative to its input size."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(shuffle_partitions)
        if shuffle_partitions
        else spark.sparkContext.defaultParallelism
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: file-based for a table, pessimistic for a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _broadcast_limit(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _broadcast_limit(df.sparkSession)
    return threshold >= 0 and estimated_bytes(df) <= threshold


@contextmanager
def broadcasts_within(spark: SparkSession, n_bytes: int) -> Iterator[None]:
    """Temporarily cap the broadcast threshold for a loop, as broadcasts go through the driver."""
    threshold = min(_broadcast_limit(spark), n_bytes)
    with held_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}):
        yield


def _top_keys_by_load(
    key_loads: DataFrame, keys: Sequence[str], threshold: int
) -> DataFrame:
    return (
        key_loads.filter(f"_load > {threshold}")
        .orderBy(F.desc("_load"), *keys)
        .limit(MAX_HOT_KEYS)
    )


def _row_hash_sql(df: DataFrame) -> str:
    """Return SQL for a row hash that is deterministic across task retries.

    Floating-point columns are excluded because their sums may differ between attempts.
    """
    hash_columns = (
        name
        for name, dtype in df.dtypes
        if "double" not in dtype and "float" not in dtype
    )
    return f"xxhash64({', '.join(hash_columns)})"


def _salt_sql(df: DataFrame, salt_count_column: str) -> str:
    return f"pmod({_row_hash_sql(df)}, coalesce({salt_count_column}, 1))"


def _explode_salts_sql(salt_count_column: str) -> str:
    return f"explode(sequence(0L, coalesce({salt_count_column}, 1) - 1))"


def find_hot_keys(key_counts: DataFrame, key: str) -> DataFrame:
    """Return ``key, _salts`` for keys whose row count (``_load``) exceeds `HOT_KEY_ROWS`."""
    max_salts = 4 * parallelism(key_counts.sparkSession)
    return _top_keys_by_load(key_counts, [key], HOT_KEY_ROWS).selectExpr(
        key, f"least(ceil(_load / {HOT_KEY_ROWS}), {max_salts}) AS _salts"
    )


def _add_salt(rows: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    with_salt_counts = rows.join(F.broadcast(hot_keys), key, "left")
    return with_salt_counts.selectExpr(
        *rows.columns, f"{_salt_sql(rows, '_salts')} AS _salt"
    )


def _replicate_per_salt(table: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    with_salt_counts = table.join(F.broadcast(hot_keys), key, "left")
    return with_salt_counts.selectExpr(
        *table.columns, f"{_explode_salts_sql('_salts')} AS _salt"
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    hot_keys: DataFrame,
    how: str = "inner",
    strategy: str | None = None,
) -> DataFrame:
    """Join on ``key``, salting hot keys in ``rows`` and replicating them per salt in ``table``.

    ``hot_keys`` is the output of `find_hot_keys`. ``strategy`` is a Spark join hint.
    """
    replicated = _replicate_per_salt(table, key, hot_keys)
    replicated = replicated.hint(strategy) if strategy else replicated
    return (
        _add_salt(rows, key, hot_keys)
        .join(replicated, [key, "_salt"], how)
        .drop("_salt")
    )


@contextmanager
def repeated_joins(
    rows: DataFrame, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins a table to the materialized ``rows``, shuffling only that table.

    Hot keys are found and salted once, and ``rows`` is cached already partitioned and sorted.
    """
    key_counts = rows.groupBy(key).agg(F.expr("count(*) AS _load"))
    hot_keys, n_hot_keys = stage_with_count(find_hot_keys(key_counts, key))
    join_keys = [key, "_salt"] if n_hot_keys else [key]
    n_partitions = parallelism(rows.sparkSession)
    base_df = _add_salt(rows, key, hot_keys) if n_hot_keys else rows
    base_df = (
        base_df.repartition(n_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )

    def join(table: DataFrame) -> DataFrame:
        table = _replicate_per_salt(table, key, hot_keys) if n_hot_keys else table
        return base_df.join(
            table.repartition(n_partitions, *join_keys).hint("merge"), join_keys
        ).drop("_salt")

    try:
        base_df.count()
        yield join
    finally:
        base_df.unpersist()


def lookup_join(rows: DataFrame, how: str = "inner", **tables: DataFrame) -> DataFrame:
    """Join lookup tables with few rows per key to ``rows``, which may be heavily skewed.

    Each keyword maps a join key in ``rows`` to its lookup table, as in
    ``lookup_join(ratings, movie_id=movie_totals)``. Small tables are broadcast. For larger ones,
    rows are counted per key to find the hot keys for a `salted_join`.
    """
    joined = rows
    for key, table in tables.items():
        if fits_broadcast(table):
            joined = joined.join(F.broadcast(table), key, how)
        else:
            key_counts = rows.groupBy(key).agg(F.expr("count(*) AS _load"))
            joined = salted_join(
                joined, table, key, find_hot_keys(key_counts, key), how
            )
    return joined


def tiled_join(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Inner join on keys that may have many rows on both sides.

    If ``right`` is small, it is broadcast and ``left`` is repartitioned evenly by row hash.
    Otherwise both sides are split into tiles and joined on key and tile.
    """
    n_partitions = parallelism(left.sparkSession)
    if fits_broadcast(right):
        repartitioned = left.repartition(n_partitions, F.expr(_row_hash_sql(left)))
        return repartitioned.join(F.broadcast(right), list(keys))
    left_tiles, right_tiles = split_into_tiles(
        left, right, keys, TILE_ROWS, TILE_ROWS, n_partitions
    )
    return left_tiles.join(right_tiles, [*keys, *TILE_COLUMNS]).drop(*TILE_COLUMNS)


def split_into_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_tile_rows: int,
    right_tile_rows: int,
    max_splits: int = 2**31 - 1,
) -> tuple[DataFrame, DataFrame]:
    """Split each hot key's Cartesian product into tiles, identified by the added `TILE_COLUMNS`.

    Each pair of left and right rows with equal keys appears in exactly one tile. A tile holds about
    ``left_tile_rows`` left rows and ``right_tile_rows`` right rows, or more if a side would
    otherwise exceed ``max_splits`` splits. Both sides are returned partitioned by key and tile.
    """
    key_loads = (
        left.selectExpr(*keys, "true AS _is_left")
        .union(right.selectExpr(*keys, "false AS _is_left"))
        .groupBy(*keys)
        .agg(
            F.expr(
                f"least(ceil(count_if(_is_left) / {left_tile_rows}), {max_splits}) AS _rows"
            ),
            F.expr(
                f"least(ceil(count_if(NOT _is_left) / {right_tile_rows}), {max_splits}) AS _columns"
            ),
        )
        .selectExpr("*", "double(_rows) * _columns AS _load")
    )
    grid_sizes = F.broadcast(_top_keys_by_load(key_loads, keys, 1).drop("_load"))
    left_tiles = left.join(grid_sizes, list(keys), "left").selectExpr(
        *left.columns,
        f"{_salt_sql(left, '_rows')} AS _row",
        f"{_explode_salts_sql('_columns')} AS _column",
    )
    right_tiles = right.join(grid_sizes, list(keys), "left").selectExpr(
        *right.columns,
        f"{_explode_salts_sql('_rows')} AS _row",
        f"{_salt_sql(right, '_columns')} AS _column",
    )
    n_partitions = parallelism(left.sparkSession)
    return left_tiles.repartition(
        n_partitions, *keys, *TILE_COLUMNS
    ), right_tiles.repartition(n_partitions, *keys, *TILE_COLUMNS)
