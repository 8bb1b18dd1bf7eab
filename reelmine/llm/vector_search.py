"""Exact top-k search by integer inner product, on a bit-sliced index.

Vectors are quantised and hash-partitioned into blocks, each storing one bitmap per component and
bit position. A query is scored against a whole block with bitmap arithmetic. Scores stay
bit-sliced, and only those of the block's top-k rows are decoded to integers. Each pair of query
batch and block is processed in a task of bounded size, and the results are merged per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from reelmine.llm import bit_slices
from reelmine.llm.arrays import from_lists, to_padded_matrix
from reelmine.plans.ordering import top_per_group
from reelmine.plans.skew import parallelism
from reelmine.plans.staging import stage

# Target total number of vector components per index block and per query batch.
BLOCK_COMPONENTS = 1 << 19
BATCH_COMPONENTS = 1 << 16
# 64-bit words per bit slice summed in one step; small enough to fit in a core's cache.
STEP_WORDS = 1 << 16

_INDEX_SCHEMA = "block BIGINT, vec_ids ARRAY<BIGINT>, lowest ARRAY<BIGINT>, n_slices BIGINT, slices BINARY"
_INT64_INFO = np.iinfo(np.int64)


def _quantise_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    is_valid = F.forall(scaled, lambda component: F.abs(component) < 2.0**62)
    return vectors.filter(F.col("vec_id").isNotNull() & is_valid).select(
        F.col("vec_id").cast("long"),
        F.transform(scaled, lambda component: F.floor(component)).alias("vector"),
    )


def _assign_groups(
    vectors: DataFrame, group_col: str, components_per_group: int
) -> tuple[DataFrame, int]:
    """Hash rows into groups of about ``components_per_group``; return the rows and group count."""
    n_rows, n_dims = vectors.selectExpr(
        "count(*)", "greatest(max(size(vector)), 16)"
    ).first()
    n_groups = max(1, math.ceil(n_rows * n_dims / components_per_group))
    return (
        vectors.withColumn(group_col, F.pmod(F.xxhash64("vec_id", "vector"), n_groups)),
        n_groups,
    )


def _build_bit_slices(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id").combine_chunks()
    vectors = to_padded_matrix(*from_lists(rows["vector"].chunk(0)))
    minima = vectors.min(0)
    slices = bit_slices.to_bit_slices(np.ascontiguousarray((vectors - minima).T))
    return pa.table(
        {
            "block": rows["block"][:1],
            "vec_ids": [rows["vec_id"].to_numpy()],
            "lowest": [minima],
            "n_slices": [len(slices)],
            "slices": [slices.tobytes()],
        }
    )


def _top_k_in_block(
    slices: np.ndarray,
    vec_ids: np.ndarray,
    weights: np.ndarray,
    query_ids: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``query, row, sum`` for each query's top-k rows, summing only non-negative terms.

    A negative weight is applied to the bitwise complement of its component, which offsets all of a
    query's scores by the same constant. Each distinct component-weight product is computed once.
    """
    n_components, n_words = slices.shape[1:]
    unique_weights, codes = np.unique(weights, return_inverse=True)
    pairs, product_idx = np.unique(
        codes * n_components + np.arange(n_components), return_inverse=True
    )
    factors = unique_weights[pairs // n_components]
    operands = slices.take(pairs % n_components, 1)
    operands[:, factors < 0] ^= ~np.uint64(0)
    products = bit_slices.multiply_slices(operands, np.abs(factors))

    step = max(1, STEP_WORDS // (n_components * n_words))
    for start in range(0, len(weights), 8 * step):
        query_range = slice(start, start + 8 * step)
        index_chunks = np.split(
            product_idx[query_range], range(step, len(product_idx[query_range]), step)
        )
        sums = [
            bit_slices.sum_slices(products.take(indices.T, 1))
            for indices in index_chunks
        ]
        n_bits = max(map(len, sums))
        sums = np.hstack(
            [np.pad(part, [(0, n_bits - len(part)), (0, 0), (0, 0)]) for part in sums]
        )
        non_self_mask = bit_slices.to_bitmaps(query_ids[query_range, None] != vec_ids)
        query_idx, row_idx = bit_slices.top_k_rows(sums, non_self_mask, k)
        dtype = np.int64 if n_bits < 63 else object
        yield start + query_idx, row_idx, bit_slices.read_rows(
            sums, query_idx, row_idx, dtype
        )


def _search_block(block: pa.Table, batch: pa.Table, k: int) -> pa.Table:
    vec_ids, minima = (
        block[name][0].values.to_numpy() for name in ("vec_ids", "lowest")
    )
    n_slices = block["n_slices"][0].as_py()
    slices = np.frombuffer(block["slices"][0].as_py(), "<u8").reshape(
        n_slices, len(minima), -1
    )
    query_ids = batch["vec_id"].to_numpy()
    weights = to_padded_matrix(*from_lists(batch["vector"].combine_chunks()))[
        :, : len(minima)
    ]
    slices = slices[:, : weights.shape[1]]
    minima = minima[: weights.shape[1]]

    matches = _top_k_in_block(slices, vec_ids, weights, query_ids, k)
    query_idx, row_idx, sums = map(np.concatenate, zip(*matches))
    score_bound = (
        int(np.abs(weights).max())
        * (int(np.abs(minima).max()) + 2**n_slices)
        * len(minima)
    )
    weights = weights.astype(np.int64 if score_bound < 2**61 else object)
    score_offsets = weights @ minima + np.minimum(weights, 0).sum(1) * (2**n_slices - 1)
    scores = np.clip(
        sums + score_offsets[query_idx], _INT64_INFO.min, _INT64_INFO.max
    ).astype(np.int64)
    return pa.table(
        {"query_id": query_ids[query_idx], "vec_id": vec_ids[row_idx], "score": scores}
    )


@dataclass(frozen=True)
class BitSlicedIndex:
    """Vector index stored as one row per block. Components are quantised to ``floor(scale * x)``."""

    blocks: DataFrame
    n_blocks: int
    scale: float

    @classmethod
    def build(cls, vectors: DataFrame, scale: float = 64) -> BitSlicedIndex:
        """Build an index from ``vec_id, embedding`` rows, dropping duplicates.

        A row is skipped, both here and in queries, if its id or vector is null, or if a component is
        null, non-finite or exceeds 62 bits after scaling. Short vectors are zero-padded. Other
        columns are ignored. An empty index returns no results.
        """
        grouped, n_blocks = _assign_groups(
            _quantise_vectors(vectors, scale), "block", BLOCK_COMPONENTS
        )
        blocks = (
            grouped.distinct()
            .groupBy("block")
            .applyInArrow(_build_bit_slices, _INDEX_SCHEMA)
        )
        return cls(stage(blocks), n_blocks, scale)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` matches.

        Queries have ``vec_id, embedding`` columns and never match their own ``vec_id``. Ties go to
        the smaller id. Fewer than ``k`` rows are returned only if there are too few candidates.
        Scores are clamped to the int64 range.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        batched_queries, n_batches = _assign_groups(
            _quantise_vectors(queries, self.scale), "batch", BATCH_COMPONENTS
        )
        n_partitions = min(
            self.n_blocks * n_batches, 4 * parallelism(queries.sparkSession)
        )

        def replicate_and_group(
            rows: DataFrame, replica_col: str, n_replicas: int
        ) -> GroupedData:
            replicated = rows.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            cell = (F.col("block").cast("long") * n_batches + F.col("batch")).alias(
                "cell"
            )
            return (
                replicated.select(cell, *rows.columns)
                .repartition(n_partitions, "cell")
                .groupBy("cell")
            )

        def search_cell(block: pa.Table, batch: pa.Table) -> pa.Table:
            if len(block) and len(batch):
                return _search_block(block, batch, k)
            return pa.table(
                dict.fromkeys(["query_id", "vec_id", "score"], np.zeros(0, np.int64))
            )

        cells = replicate_and_group(self.blocks, "batch", n_batches).cogroup(
            replicate_and_group(batched_queries.distinct(), "block", self.n_blocks)
        )
        candidates = cells.applyInArrow(
            search_cell, "query_id BIGINT, vec_id BIGINT, score BIGINT"
        )
        top_k = top_per_group(candidates, "query_id", "score DESC, vec_id", k)
        return top_k.select("query_id", "rank", "vec_id", "score")
