"""Vectorised processing of blocks of rows.

Spark hashes many small groups into each block, and a NumPy function processes one block at a time.
This is much cheaper per row than sorting and iterating over individual groups. The number of blocks
scales with the data, so block size stays constant, provided hot groups are split beforehand.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from reelmine.plans.memory import with_memory_release
from reelmine.plans.skew import parallelism

# A worker holds several copies of a block in memory: the Arrow columns and sorted NumPy arrays.
BLOCK_ROWS = 250_000
# A task sorts its blocks before processing them, so cap the number of blocks per task.
BLOCKS_PER_TASK = 4


def block_count(
    spark: SparkSession, n_rows: int, rows_per_block: int | None = None
) -> int:
    """Return a block count that uses every core and fits the row limit (default `BLOCK_ROWS`)."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(n_rows / (cores * (rows_per_block or BLOCK_ROWS))))


def by_block(df: DataFrame, n_blocks: int = 0) -> DataFrame:
    """Repartition by the integer column ``block``, assigning blocks to partitions round-robin.

    If ``n_blocks`` is given, partitions are added as needed to keep each within `BLOCKS_PER_TASK`.
    """
    spark = df.sparkSession
    min_partitions = block_count(spark, n_blocks, BLOCKS_PER_TASK) if n_blocks else 0
    return df.repartitionById(max(parallelism(spark), min_partitions), "block")


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.Table], Iterable[pa.Table]],
    schema: str,
    n_blocks: int = 0,
    derived_columns: Iterable[str] = (),
) -> DataFrame:
    """Apply ``func`` to the rows of each ``block``.

    ``derived_columns`` are SQL expressions, evaluated after the shuffle to reduce shuffle size.
    """

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in func(pa.Table.from_batches(batches)):
            yield from table.to_batches()

    partitioned = by_block(df, n_blocks).selectExpr("*", *derived_columns)
    return partitioned.groupBy("block").applyInArrow(
        with_memory_release(process_block), schema
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of rows with equal ``keys``, which must be non-null integer columns."""

    def split_batches() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = 1 + np.flatnonzero((key_values[1:] != key_values[:-1]).any(1))
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield key_values[start].tolist(), batch[start:end]

    for _, group in groupby(split_batches(), itemgetter(0)):
        yield from pa.Table.from_batches(
            map(itemgetter(1), group)
        ).combine_chunks().to_batches()


def as_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length, non-empty lists to a matrix, one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list column."""
    offsets = matrix.shape[1] * np.arange(len(matrix) + 1, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def factorise_rows(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode the distinct rows of ``columns`` as zero-based integer codes in sort order.

    Returns each row's code and, for each code, the index of a representative row.
    """
    codes = np.unique(columns[0], return_inverse=True)[1]
    for column in columns[1:]:
        if (column != column[0]).any():
            values, column_codes = np.unique(column, return_inverse=True)
            codes = np.unique(codes * len(values) + column_codes, return_inverse=True)[
                1
            ]
    unique_rows = np.empty(codes.max() + 1, dtype=np.int64)
    unique_rows[codes] = np.arange(len(codes))
    return codes, unique_rows


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted, non-negative array."""
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def concat_ranges(ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the half-open index ranges ``[end - length, end)``."""
    return np.arange(lengths.sum()) + (ends - np.cumsum(lengths)).repeat(lengths)
