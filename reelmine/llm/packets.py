"""Pack small keys into one row per destination, far cheaper to shuffle than one row per key."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.hashing import splitmix64_hash
from reelmine.llm.arrays import (
    map_by_condition,
    from_binary,
    lengths_to_offsets,
    run_offsets,
    to_binary,
    to_lists,
)
from reelmine.llm.workers import disable_huge_pages
from reelmine.plans.memory import release_memory, with_memory_release
from reelmine.plans.skew import parallelism

PACKET_SCHEMA = "destination BIGINT, n_keys BIGINT, keys BINARY"
# Target number of keys that a task unpacks at a time.
PORTION_KEYS = 500_000
# Packets with fewer keys than this are not worth compressing.
COMPRESSED_FROM = 256

_PartialSumsFn = Callable[
    [Iterator[pa.RecordBatch]], Iterator[tuple[pa.Array, np.ndarray]]
]


def sort_by_destination(
    destinations: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the stable sort indices, the distinct destinations and their group offsets."""
    sorted_keys = np.sort(destinations << 32 | np.arange(len(destinations)))
    offsets = run_offsets(sorted_keys >> 32)
    return sorted_keys & 0xFFFFFFFF, sorted_keys[offsets[:-1]] >> 32, offsets


def _compress(contents: pa.Array) -> pa.Array:
    """Compress each byte plane of the keys separately, since their entropy differs widely.

    The first byte of each result is the number of planes stored. High-order planes that are zero
    in all keys are omitted.
    """
    compressor, (keys, offsets) = zstandard.ZstdCompressor(level=1), from_binary(
        contents, "<u8"
    )

    def compress_packet(packet_keys: np.ndarray) -> bytes:
        width = max(1, -(-int(packet_keys.max()).bit_length() // 8))
        stream = compressor.compressobj(width * len(packet_keys))
        blocks = [bytes([width])]
        for byte_index in range(width):
            blocks.append(
                stream.compress(packet_keys.view(np.uint8)[byte_index::8].copy())
            )
            blocks.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        return b"".join([*blocks, stream.flush()])

    return pa.array(map(compress_packet, np.split(keys, offsets[1:-1])), pa.binary())


def _decompress(contents: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    packet_planes = [
        np.frombuffer(decompress(payload[1:]), np.uint8).reshape(payload[0], -1)
        for payload in map(memoryview, contents.to_pylist())
    ]
    offsets = lengths_to_offsets([planes.shape[1] for planes in packet_planes])
    keys = np.zeros(offsets[-1], "<u8")
    for planes, (start, end) in zip(packet_planes, pairwise(offsets)):
        for byte_index, plane in enumerate(planes):
            keys[start:end].view(np.uint8)[byte_index::8] = plane
    return to_binary(keys, offsets)


def encode_keys(keys: np.ndarray, offsets: np.ndarray) -> dict:
    """Split keys into packets at ``offsets`` and return the ``n_keys`` and ``keys`` columns."""
    contents = to_binary(keys, offsets)
    sizes = np.diff(offsets)
    if len(contents):
        contents = map_by_condition(
            contents, sizes >= COMPRESSED_FROM, _compress, lambda x: x
        )
    return {"n_keys": sizes, "keys": contents}


def pack(
    destinations: np.ndarray, keys: np.ndarray
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Return the `PACKET_SCHEMA` columns, the keys' stable sort indices and the packet offsets."""
    order, distinct, offsets = sort_by_destination(destinations)
    return {"destination": distinct} | encode_keys(keys[order], offsets), order, offsets


def pack_values(destinations: np.ndarray, keys: np.ndarray, values: np.ndarray) -> dict:
    """Return the `PACKET_SCHEMA` columns plus a ``values`` column with one value per key."""
    columns, order, offsets = pack(destinations, keys)
    return columns | {"values": to_lists(values[order], offsets)}


def unpack(packets: pa.RecordBatch) -> np.ndarray:
    """Decode the packets and return their keys concatenated in order."""
    is_compressed = packets["n_keys"].to_numpy() >= COMPRESSED_FROM
    contents = map_by_condition(
        packets["keys"], is_compressed, _decompress, lambda x: x
    )
    return from_binary(contents, np.int64)[0]


def repartition_by_destination(packets: DataFrame) -> DataFrame:
    """Assign destinations to partitions round-robin and sort them for `group_by_destination`."""
    partitioned = packets.repartitionById(
        parallelism(packets.sparkSession), F.expr("int(destination)")
    )
    return partitioned.sortWithinPartitions("destination")


def group_by_destination(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator]]:
    """Group a sorted partition by destination, in batches of about `PORTION_KEYS` keys."""
    disable_huge_pages()

    def iter_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            release_memory()
            destinations = batch["destination"].to_numpy()
            slice_ids = (
                lengths_to_offsets(batch["n_keys"].to_numpy())[:-1] // PORTION_KEYS
            )
            for start, end in pairwise(run_offsets(destinations << 24 | slice_ids)):
                yield int(destinations[start]), batch[start:end]

    return (
        (key, map(itemgetter(1), group))
        for key, group in groupby(iter_slices(), itemgetter(0))
    )


def sum_by_id(packets: DataFrame, partial_sums_fn: _PartialSumsFn) -> DataFrame:
    """Sum the integers that ``partial_sums_fn`` yields from the packets into ``id, total`` rows.

    Each id gets partial sums from many destinations, so these are also shuffled as packets.
    """
    n_reducers = parallelism(packets.sparkSession)

    def pack_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, amounts in partial_sums_fn(batches):
            hashes = splitmix64_hash(ids.fill_null(0).to_numpy().view(np.uint64))
            order, reducers, offsets = sort_by_destination(
                (hashes % n_reducers).view(np.int64)
            )
            lists = (to_lists(values.take(order), offsets) for values in (ids, amounts))
            yield pa.record_batch(
                [reducers.astype(np.int32), *lists], ["reader", "ids", "amounts"]
            )

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partial_sums = pa.table(
                {"id": batch["ids"].flatten(), "amount": batch["amounts"].flatten()}
            )
            sums = partial_sums.group_by("id", use_threads=False).aggregate(
                [("amount", "sum")]
            )
            yield from sums.to_batches()

    schema = "reader INT, ids ARRAY<BIGINT>, amounts ARRAY<BIGINT>"
    shuffled = packets.mapInArrow(
        with_memory_release(pack_sums), schema
    ).repartitionById(n_reducers, "reader")
    sums = shuffled.mapInArrow(
        with_memory_release(merge_sums), "id BIGINT, amount_sum BIGINT"
    )
    return sums.groupBy("id").agg(F.sum("amount_sum").alias("total"))
