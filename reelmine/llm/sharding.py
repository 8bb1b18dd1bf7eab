"""Sharding by jump consistent hash (Lamping and Veach, 2014), in built-in functions alone.

A key seeds a random generator that says at which numbers of shards the key jumps into the newest
one. No ring or table is kept, and going from ``n`` to ``m`` shards moves a share of ``1 - n / m``
of the keys, all of them into the new shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.plans.ordering import running_totals
from reelmine.plans.staging import stage

# The multiplier of the published 64-bit linear congruential generator.
MULTIPLIER = 2862933555777941757
# A key jumps about ln(n) times. The chance of this many jumps is below 1e-50 for any 32-bit n.
_MAX_JUMPS = 128
_LOW_32_MASK = 2**32 - 1


def _advance_lcg(state: Column) -> Column:
    """``state * MULTIPLIER + 1`` modulo 2**64, in halves because ANSI arithmetic does not wrap."""
    upper_factor, lower_factor = divmod(MULTIPLIER + 2**31, 2**32)
    lower_factor -= 2**31
    upper = F.shiftrightunsigned(state, 32)
    lower = state.bitwiseAND(_LOW_32_MASK)
    product = lower * lower_factor + 1
    carried = (
        F.shiftright(product, 32)
        + (upper * lower_factor).bitwiseAND(_LOW_32_MASK)
        + (lower * upper_factor).bitwiseAND(_LOW_32_MASK)
    )
    return F.shiftleft(carried, 32).bitwiseOR(product.bitwiseAND(_LOW_32_MASK))


def jump_hash(key: Column, n_shards: int) -> Column:
    """The shard, from 0, of a 64-bit integer. A null key goes to shard 0."""
    if not 0 < n_shards < 2**31:
        raise ValueError("The number of shards must be a positive 32-bit integer.")

    def position(state: Column, shard: Column) -> Column:
        return F.struct(
            _advance_lcg(state).alias("state"), shard.cast("long").alias("shard")
        )

    def jump(at: Column, _: Column) -> Column:
        stretch = float(2**31) / (F.shiftrightunsigned(at["state"], 33) + 1)
        target = F.floor((at["shard"] + 1) * stretch)
        return F.when(target < n_shards, position(at["state"], target)).otherwise(at)

    jumps = F.array_repeat(F.lit(0), min(n_shards - 1, _MAX_JUMPS))
    return F.aggregate(jumps, position(key.cast("long"), F.lit(0)), jump)["shard"].cast(
        "int"
    )


def assign_shard(key: Column | str, n_shards: int) -> Column:
    """The shard of a key of any type. Equal keys, null among them, share a shard."""
    return jump_hash(F.xxhash64(key), n_shards)


def build_shard_manifest(
    docs: DataFrame, n_shards: int, overhead_bytes: int = 8
) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot, offset``: where each row belongs.

    ``size`` is the text's UTF-8 bytes, none for a null text, plus ``overhead_bytes``. Within a
    shard, rows take the slots 0, 1, 2... by ascending ``doc_id``, and ``offset`` is the size of
    the rows before. Every row gets a slot: null ids come first, and rows with equal ids follow
    their sizes and checksums. No task sorts a whole shard. Other columns are ignored, and no rows
    give no rows.
    """
    content = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    doc_id = F.col("doc_id").cast("long")
    entry = F.struct(
        doc_id.alias("doc_id"),
        (F.length(content).cast("long") + overhead_bytes).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.monotonically_increasing_id().alias("copy"),
    )
    placed = stage(
        docs.select(assign_shard(doc_id, n_shards).alias("shard"), entry.alias("entry"))
    )
    return running_totals(
        placed, "shard", "entry", n_rows="1L", n_bytes="entry.size"
    ).selectExpr(
        "entry.doc_id",
        "entry.size",
        "entry.text_crc32",
        "shard",
        "n_rows - 1 AS slot",
        "n_bytes - entry.size AS offset",
    )


def find_shard_moves(docs: DataFrame, n_shards: int, new_n_shards: int) -> DataFrame:
    """``doc_id, shard, new_shard`` for the rows that move when the number of shards changes."""
    doc_id = F.col("doc_id").cast("long")
    return docs.select(
        doc_id,
        assign_shard(doc_id, n_shards).alias("shard"),
        assign_shard(doc_id, new_n_shards).alias("new_shard"),
    ).filter("shard != new_shard")


def write_shards(docs: DataFrame, path: str, n_shards: int) -> None:
    """Writes all columns as Parquet, one folder per shard. A column ``shard`` is replaced.

    Rows are dealt out by range, so a large shard is written by many tasks, as ordered files.
    """
    placed = docs.withColumn(
        "shard", assign_shard(F.col("doc_id").cast("long"), n_shards)
    )
    ordered = placed.repartitionByRange("shard", "doc_id").sortWithinPartitions(
        "shard", "doc_id"
    )
    ordered.write.partitionBy("shard").parquet(path)
