"""Bitset-based support counting over chunks of baskets.

Baskets are hash-partitioned into chunks of bounded size. Within a chunk, each item is encoded as
a bitset over the baskets, so computing an itemset's support takes a few ANDs and a popcount
regardless of item frequency. A `PrefixTrie` reuses those ANDs across itemsets with a common prefix.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reelmine.operators.itemsets.trie import PrefixTrie, BasketBitmaps
from reelmine.plans.blocks import (
    as_lists,
    block_count,
    by_block,
    map_blocks,
    run_starts,
    iter_sorted_groups,
)
from reelmine.plans.memory import with_memory_release
from reelmine.plans.skew import tiled_join
from reelmine.plans.staging import stage

# Number of basket-item rows and candidate itemsets that a task holds in memory at a time.
CHUNK_ROWS = 500_000
CHUNK_CANDIDATES = 100_000
# Chunks are scanned in slices ("slabs") of this many baskets to bound bitmap size per trie node.
SLAB_BASKETS = 4_096
# Maximum number of bitmap words decoded into rows per output batch.
_LISTED_WORDS = 4_096

Scan = Callable[[pa.RecordBatch, Iterator[BasketBitmaps]], Iterator[pa.RecordBatch]]

_SLABS = "item {item}, bitmap ARRAY<BIGINT>, basket_ids ARRAY<{basket}>, slab BIGINT"


def item_bitsets(rows: pa.Table) -> dict[Any, int]:
    """Map each item in ``basket, item`` rows to an integer bitset of its baskets."""
    baskets = rows["basket"].combine_chunks().dictionary_encode()
    indexed = pa.table({"item": rows["item"], "bit": baskets.indices})
    grouped = indexed.group_by("item", use_threads=False).aggregate([("bit", "list")])
    bitsets = {}
    for item, bits in zip(grouped["item"].to_pylist(), grouped["bit_list"].to_numpy()):
        mask = np.zeros(len(baskets.dictionary), dtype=bool)
        mask[bits] = True
        bitsets[item] = int.from_bytes(np.packbits(mask).tobytes())
    return bitsets


def basket_chunk_sql(n_chunks: int) -> str:
    """Return a SQL expression that hashes all rows of a basket to the same chunk."""
    return f"pmod(hash(basket), {n_chunks})"


def _pack_chunk(rows: pa.Table) -> Iterator[pa.Table]:
    """Yield a table per slab, with one ``bitmap`` row per item and one ``basket_ids`` row."""
    basket_ids, baskets = np.unique(rows["basket"].to_numpy(), return_inverse=True)
    basket_ids = pa.array(basket_ids, rows["basket"].type)
    order = np.argsort(baskets)
    items = rows["item"].combine_chunks().dictionary_encode()
    for slab, idx in enumerate(
        np.split(order, run_starts(baskets[order] // SLAB_BASKETS)[1:])
    ):
        item_codes, bitmap_rows = np.unique(
            items.indices.to_numpy()[idx], return_inverse=True
        )
        bits = baskets[idx] % SLAB_BASKETS
        ids = basket_ids.slice(slab * SLAB_BASKETS, SLAB_BASKETS)
        bitmaps = np.zeros((len(item_codes), math.ceil(len(ids) / 64)), np.int64)
        np.bitwise_or.at(bitmaps, (bitmap_rows, bits >> 6), 1 << (bits & 63))
        parts = (
            pa.table(
                {"item": items.dictionary.take(item_codes), "bitmap": as_lists(bitmaps)}
            ),
            pa.table({"basket_ids": pa.ListArray.from_arrays([0, len(ids)], ids)}),
        )
        packed = pa.concat_tables(parts, promote_options="default")
        slab_id = rows["block"][0].as_py() << 32 | slab
        yield packed.append_column(
            "slab", pa.repeat(slab_id, len(packed))
        ).combine_chunks()


def _unpack_slab(rows: pa.RecordBatch) -> BasketBitmaps:
    items = rows["item"].drop_null()
    words = rows["bitmap"].flatten().to_numpy().view(np.uint64)
    bitmaps = words.reshape(len(items), len(words) // max(len(items), 1))
    return BasketBitmaps(items, bitmaps, rows["basket_ids"].flatten())


def scan_chunks(
    baskets: DataFrame,
    n_rows: int,
    candidates: DataFrame,
    n_candidates: int,
    scan_fn: Scan,
    schema: StructType | str,
    with_ids: bool = False,
) -> DataFrame:
    """Apply ``scan_fn`` to candidate batches and slabs, covering every candidate-basket pair.

    Each task holds one candidate batch in memory and streams over a subset (stripe) of the chunks.
    Candidates are therefore replicated only enough to use every core, regardless of the chunk
    count. A batch receives only the bitmaps for its ``items``, and for its ``consequent`` if that
    column exists. ``n_rows`` and ``n_candidates`` are upper bounds on the input sizes.
    """
    spark = baskets.sparkSession
    dtypes = dict(baskets.dtypes)
    n_chunks = block_count(spark, n_rows, CHUNK_ROWS)
    n_batches = max(math.ceil(n_candidates / CHUNK_CANDIDATES), 1)
    n_stripes = math.ceil(spark.sparkContext.defaultParallelism / n_batches)
    slabs = map_blocks(
        baskets.selectExpr("*", f"{basket_chunk_sql(n_chunks)} AS block"),
        _pack_chunk,
        _SLABS.format(**dtypes),
    ).filter(F.col("item").isNotNull() | F.lit(with_ids))
    if n_batches == 1:
        batched, slabs = (
            df.withColumn("batch", F.lit(0)) for df in (candidates, slabs)
        )
    else:
        # Range-partition because candidates adjacent in sort order share items and prefixes.
        ordered = candidates.repartitionByRange(n_batches, "items")
        batched, slabs = stage(
            ordered.withColumn("batch", F.spark_partition_id())
        ), stage(slabs)
        items_sql = (
            "array_append(items, consequent)"
            if "consequent" in batched.columns
            else "items"
        )
        batch_items = stage(
            batched.selectExpr("batch", f"explode({items_sql}) AS item").distinct()
        )
        all_batches_sql = f"explode(sequence(0, {n_batches - 1})) AS batch"
        basket_id_rows = slabs.filter("item IS NULL").selectExpr("*", all_batches_sql)
        slabs = tiled_join(slabs, batch_items, "item").unionByName(basket_id_rows)

    offset = f"batch * {n_stripes}"
    columns = candidates.columns
    scan_input = batched.selectExpr(
        *columns,
        f"explode(sequence({offset}, {offset} + {n_stripes - 1})) AS block",
        "-1L AS slab",
    ).unionByName(
        slabs.selectExpr("*", f"int({offset} + (slab >> 32) % {n_stripes}) AS block"),
        allowMissingColumns=True,
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = iter_sorted_groups(batches, "block", "slab")
        for _, block in groupby(groups, lambda rows: rows["block"][0].as_py()):
            yield from scan_fn(next(block).select(columns), map(_unpack_slab, block))

    partitioned = by_block(scan_input).sortWithinPartitions("block", "slab")
    return partitioned.mapInArrow(with_memory_release(scan_partition), schema)


def _count_support(
    candidates: pa.RecordBatch, slabs: Iterator[BasketBitmaps]
) -> Iterator[pa.RecordBatch]:
    trie = PrefixTrie(candidates["items"])
    supports = np.zeros(len(candidates), np.int64)
    for slab in slabs:
        for indices, bitmaps in trie.holders(slab):
            supports[indices] += np.bitwise_count(bitmaps).sum(1, np.int64)
    yield candidates.append_column("support", pa.array(supports))


def count_in_chunks(
    baskets: DataFrame, n_rows: int, candidates: DataFrame, n_candidates: int
) -> DataFrame:
    """Add a ``support`` column to ``candidates``.

    Candidate rows must be distinct, with an ``items`` column containing only common items.
    """
    schema = StructType(
        [*candidates.schema.toNullable(), StructField("support", LongType())]
    )
    counts = scan_chunks(
        baskets, n_rows, candidates, n_candidates, _count_support, schema
    )
    return counts.groupBy(*candidates.columns).agg(F.expr("sum(support) AS support"))


def _find_matching_baskets(
    candidates: pa.RecordBatch, slabs: Iterator[BasketBitmaps]
) -> Iterator[pa.RecordBatch]:
    trie = PrefixTrie(candidates["items"])
    for slab in slabs:
        for indices, bitmaps in trie.holders(slab):
            nonzero = np.flatnonzero(bitmaps)
            for start in range(0, len(nonzero), _LISTED_WORDS):
                rows, words = np.divmod(
                    nonzero[start : start + _LISTED_WORDS], bitmaps.shape[1]
                )
                unpacked = np.unpackbits(
                    bitmaps[rows, words].view("u1"), bitorder="little"
                )
                bits = np.flatnonzero(unpacked)
                baskets = slab.basket_ids.take(words[bits >> 6] << 6 | bits & 63)
                yield candidates.take(indices[rows[bits >> 6]]).append_column(
                    "basket", baskets
                )


def locate_in_chunks(
    baskets: DataFrame, n_rows: int, candidates: DataFrame, n_candidates: int
) -> DataFrame:
    """Like `count_in_chunks`, but return one row per candidate and ``basket`` containing it."""
    schema = StructType([*candidates.schema, baskets.schema["basket"]]).toNullable()
    return scan_chunks(
        baskets,
        n_rows,
        candidates,
        n_candidates,
        _find_matching_baskets,
        schema,
        with_ids=True,
    )
