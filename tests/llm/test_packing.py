import math
import random
import struct
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelmine.llm import packing
from reelmine.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    split_documents,
    pack_pieces,
)
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD_TOKENIZER,
    make_documents_df,
    make_text,
    make_fuzz_texts,
    get_tokenizer_path,
)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    pieces = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk),
                    struct.pack(f"<{len(chunk)}I", *chunk),
                )
            )
    return pieces


def reference_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is None:
            free_space.append(capacity - length)
        else:
            free_space[free_space.index(best_fit)] -= length
    return len(free_space)


def count_valid_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(total <= capacity for total in sequence_lengths.values())
    return len(sequence_lengths)


def pack_lengths(spark, lengths, capacity):
    packed_rows = pack_pieces(
        make_df(spark, zip(lengths), "length INT"), capacity
    ).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    return count_valid_sequences(packed_rows, capacity)


def test_best_fit_picks_tightest_bin_and_breaks_ties_by_oldest():
    bins, offsets = pack_best_fit(np.array([7, 6, 6, 4, 3, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 2, 1, 0, 2, 6]
    assert offsets.tolist() == [0, 0, 0, 6, 7, 6, 0]


def test_sequences_contain_every_document(spark, any_corpus_size):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_fuzz_texts(2, 300),
        make_text(1, 20_000),
        "a " * 63,
        "a " * 64,
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, "no id"), (None, "no id")]
    packed = pack_pieces(
        split_documents(make_documents_df(spark, rows), WORD_TOKENIZER, 0, 64), 64
    )
    packed_rows = packed.collect()
    assert_rows([row[:5] for row in packed_rows], expected_pieces(rows, 64))

    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert len(sequences) == count_valid_sequences(packed_rows, 64)
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert len(sequence.ids) == 4 * sequence.n_tokens
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert (row.offset, row.doc_id, row.piece) in sequence.pieces


def test_single_block_matches_best_fit_decreasing(spark):
    lengths = random.Random(0).choices(range(1, 101), k=500)
    assert pack_lengths(spark, lengths, 100) == reference_best_fit(lengths, 100)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_ITEMS", 200)
    monkeypatch.setattr(packing, "FAN_IN", 4)


def test_tree_merge_combines_underfilled_bins_across_blocks(spark, small_blocks):
    assert pack_lengths(spark, [1] * 4_000, 5_000) == 1


def test_length_sorted_input_packs_near_optimally(spark, small_blocks):
    rng = random.Random(1)
    lengths = sorted(
        min(512, math.ceil(rng.lognormvariate(4, 1))) for _ in range(4_000)
    )
    assert pack_lengths(spark, lengths, 512) <= 1.01 * sum(lengths) / 512


def test_keeps_all_unmergeable_bins(spark, small_blocks):
    assert pack_lengths(spark, [6] * 2_000, 10) == 2_000


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    schema = "item STRING, length INT, bin INT, row STRING, offset STRING, `a.b c` INT"
    packed = pack_pieces(make_df(spark, [("x", 3, None, "y", "old", 1)], schema), 4)
    assert_rows(packed.drop("sequence_id"), [("x", 3, None, "y", 1, 0)])


@pytest.mark.parametrize("length", [None, 0, 5])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(Exception, match="length from 1 to 4"):
        pack_pieces(make_df(spark, [(2,), (length,)], "length INT"), 4)


def test_empty_input(spark):
    packed = pack_pieces(
        split_documents(make_documents_df(spark, []), WORD_TOKENIZER, 0, 8), 8
    )
    assert_rows(assemble_sequences(packed), [])
