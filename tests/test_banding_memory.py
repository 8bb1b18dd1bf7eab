"""Test that a worker holds a bounded number of signature values during an LSH band sweep."""

import pyarrow.compute as pc
import pytest

from reelmine.operators.similarity import banding
from tests.helpers import assert_rows, make_df


@pytest.mark.parametrize("length", [12, 36])
def test_values_per_block_stay_bounded_as_signature_length_grows(
    spark, monkeypatch, length
):
    compare_block = banding._compare_block

    def compare_with_size_check(entries):
        assert len(pc.list_flatten(entries["signature"])) < 6_000
        return compare_block(entries)

    monkeypatch.setattr(banding, "_compare_block", compare_with_size_check)
    monkeypatch.setattr("reelmine.plans.blocks.BLOCK_ROWS", 1_000)
    # Each set shares the first half of its signature with exactly one other set.
    value_expr = f"if(n <= {length // 2}, id DIV 2, id)"
    signatures_df = spark.range(500).selectExpr(
        "id AS set_id",
        f"transform(sequence(1, {length}), n -> {value_expr}) AS signature",
    )
    similar_pairs_df = make_df(
        spark, [(0, 1, 1), (1, 2, 1)], "a BIGINT, b BIGINT, n_pairs BIGINT"
    )
    result_df = banding.sweep_bands(
        signatures_df, similar_pairs_df, [length, 2, 1], length
    )
    assert_rows(result_df, [(length, 250, 1, 0.5), (2, 250, 1, 0.5), (1, 0, 0, 0.0)])
