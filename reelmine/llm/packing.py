"""Pack documents into training sequences without splitting any that fit (Ding et al., 2024).

    pieces = split_documents(docs, "tokenizer.json", end_id=0, capacity=2048)
    sequences = assemble_sequences(pack_pieces(pieces, capacity=2048))

Bin packing is hierarchical and uses only lengths. Pieces are hash-partitioned into blocks, and each
block is packed with best-fit decreasing. A block emits its nearly full bins as sequences and passes
underfull bins to its parent, which packs the bins from several blocks as items in the same way.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.arrays import concat_ranges, to_binary
from reelmine.llm.texts import select_id_and_text, map_chunks
from reelmine.llm.token_ids import Encoder
from reelmine.llm.tokenizer_files import read_tokenizer_file
from reelmine.llm.workers import WorkerSingleton
from reelmine.plans.blocks import map_blocks
from reelmine.plans.staging import stage, stage_with_count

# Target number of items per block, and number of child blocks per parent.
BLOCK_ITEMS = 8_192
FAN_IN = 32
# Bins at or above this fill ratio are not passed to the parent block.
NEARLY_FULL = 0.99

_PIECES = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_PLACEMENTS = "item BIGINT, bin BIGINT, offset BIGINT, block INT, passed_length BIGINT"


def _check_capacity(capacity: int) -> None:
    if capacity < 1:
        raise ValueError("A sequence holds at least one token.")


def split_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document in full, append ``end_id`` and split the ids into pieces.

    Returns ``doc_id, piece, start, length, ids`` rows. Only documents longer than ``capacity`` are
    split, into full-size pieces and a remainder. ``piece`` is a zero-based index, ``start`` is the
    token offset within the document, and ``ids`` holds little-endian 32-bit integers.

    Null or empty text produces only the end id. Every row is a separate document, even if its id is
    null or duplicated. Other columns are ignored, and empty input produces no pieces.
    """
    _check_capacity(capacity)
    encoder = WorkerSingleton(Encoder, read_tokenizer_file(tokenizer_file))

    def split_chunk(chunk: pa.RecordBatch) -> dict:
        ids, offsets = encoder.get().encode(chunk["text"], end_id)
        n_pieces = -(-np.diff(offsets) // capacity)
        row_indices = np.repeat(np.arange(len(chunk)), n_pieces)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        piece_offsets = np.append(
            offsets[row_indices] + piece_indices * capacity, len(ids)
        )
        return {
            "doc_id": chunk["doc_id"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(piece_offsets),
            "ids": to_binary(ids.astype("<i4", copy=False), piece_offsets),
        }

    return map_chunks(select_id_and_text(docs), split_chunk, _PIECES)


def pack_best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item in order to the fullest bin with room, breaking ties by earliest bin.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    open_bins, bins, offsets = [], [], []
    for item, length in enumerate(lengths.tolist()):
        best_fit = bisect_left(open_bins, (length, 0))
        remaining, bin_id = (
            open_bins.pop(best_fit) if best_fit < len(open_bins) else (capacity, item)
        )
        bins.append(bin_id)
        offsets.append(capacity - remaining)
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
    return np.array(bins), np.array(offsets)


def _pack_block(capacity: int, most_passed: int, block: pa.Table) -> list[pa.Table]:
    """Pack one block with best-fit decreasing and return `_PLACEMENTS` rows.

    When a bin is passed to the parent, its first item holds the bin's length in ``passed_length``.

    Best fit leaves at most one bin half full or less, and every merge requires such a bin. Passing
    up only the emptiest bins therefore loses little, and keeps a parent as small as its children.
    """
    block = block.sort_by([("length", "descending"), ("item", "ascending")])
    items = block["item"].to_numpy()
    lengths = block["length"].to_numpy()
    if not ((lengths >= 1) & (lengths <= capacity)).all():
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    bins, offsets = pack_best_fit(lengths, capacity)
    bin_lengths = np.bincount(bins, lengths, len(items)).astype(np.int64)
    underfull = np.flatnonzero(
        (bin_lengths > 0) & (bin_lengths < NEARLY_FULL * capacity)
    )
    is_passed = np.zeros(len(items), bool)
    is_passed[
        underfull[np.argsort(bin_lengths[underfull], kind="stable")[:most_passed]]
    ] = True
    placements = {
        "item": items,
        "bin": items[bins],
        "offset": offsets,
        "block": block["block"],
    }
    return [
        pa.table(placements | {"passed_length": pa.array(bin_lengths, mask=~is_passed)})
    ]


def _assign_bins(items: DataFrame, n_blocks: int, capacity: int) -> DataFrame:
    """Recursively pack ``item, length, block`` rows and return the final ``item, bin, offset``."""
    pack = partial(_pack_block, capacity, BLOCK_ITEMS // FAN_IN)
    placements = stage(map_blocks(items, pack, _PLACEMENTS))
    if n_blocks == 1:
        return placements.select("item", "bin", "offset")
    parent_items = placements.filter("passed_length IS NOT NULL").selectExpr(
        "item", "passed_length AS length", f"int(block DIV {FAN_IN}) AS block"
    )
    merged = _assign_bins(parent_items, math.ceil(n_blocks / FAN_IN), capacity).filter(
        "item != bin"
    )
    return placements.join(
        merged.toDF("bin", "host", "shift"), "bin", "left"
    ).selectExpr(
        "item", "coalesce(host, bin) AS bin", "offset + coalesce(shift, 0) AS offset"
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows whose ``length`` is between 1 and ``capacity``.

    The pieces in a sequence are contiguous from offset 0 and total at most ``capacity`` tokens.
    Sequence ids are arbitrary. Duplicate rows are packed individually, and ties in length are
    broken by input order. Existing ``sequence_id`` and ``offset`` columns are replaced, and all
    other columns are preserved.
    """
    _check_capacity(capacity)
    item = F.monotonically_increasing_id().alias("item")
    row = F.struct("*").alias("row")
    with_ids, n_pieces = stage_with_count(
        pieces.drop("sequence_id", "offset").select(item, row)
    )
    n_blocks = max(1, math.ceil(n_pieces / BLOCK_ITEMS))
    items = with_ids.selectExpr(
        "item",
        "bigint(row.length) AS length",
        f"int(pmod(xxhash64(item), {n_blocks})) AS block",
    )
    placements = _assign_bins(items, n_blocks, capacity)
    return with_ids.join(placements, "item").selectExpr(
        "row.*", "bin AS sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into ``sequence_id, n_tokens, ids, pieces`` rows.

    Expects the output of `split_documents` followed by `pack_pieces`. ``pieces`` lists the
    ``offset, doc_id, piece`` of each piece in order, for building attention masks.
    """
    return packed_pieces.groupBy("sequence_id").agg(
        F.expr("sum(length) AS n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        F.expr("sort_array(collect_list(struct(offset, doc_id, piece))) AS pieces"),
    )
