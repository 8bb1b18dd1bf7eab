"""Tests for per-worker memory usage when processing a table in blocks."""

from reelmine.operators import set_table
from reelmine.operators.similarity import overlap, pairing
from tests.helpers import assert_rows
from tests.litter import GARBAGE_MB, patch_with_memory_probe


def test_large_table_is_collected_in_bounded_blocks(spark, monkeypatch):
    collect_block = set_table._collect_block

    def collect_with_size_check(rows, frequent_elements):
        assert rows.nbytes < 9_000_000
        return collect_block(rows, frequent_elements)

    monkeypatch.setattr(set_table, "_collect_block", collect_with_size_check)
    members_df = spark.range(1_200_000).selectExpr(
        "id DIV 30 AS set_id", "id % 30 AS element"
    )
    assert set_table.SetTable.of(members_df, "set_id", "element").n_members == 1_200_000


def test_oversized_set_is_split_across_blocks(spark, monkeypatch):
    collect_block = set_table._collect_block

    def collect_with_size_check(rows, frequent_elements):
        assert len(rows) <= 250
        return collect_block(rows, frequent_elements)

    monkeypatch.setattr(set_table, "_collect_block", collect_with_size_check)
    monkeypatch.setattr(set_table, "PART_ROWS", 100)
    monkeypatch.setattr("reelmine.plans.blocks.BLOCK_ROWS", 250)
    members_df = spark.range(12_000).selectExpr(
        "if(id < 10000, 0, id) AS set_id", "id AS element"
    )
    table = set_table.SetTable.of(members_df, "set_id", "element")
    assert_rows(table.members(), members_df.collect())
    assert_rows(table.sets.filter("is_split").select("set_id", "size"), [(0, 10_000)])


def test_worker_releases_memory_after_filtering_candidate_pairs(spark, monkeypatch):
    get_retained_mb = patch_with_memory_probe(spark, monkeypatch, pairing, "_screen")
    members_df = spark.range(6).selectExpr("id DIV 3 AS set_id", "id % 3 AS element")
    table = set_table.SetTable.of(members_df, "set_id", "element")
    assert_rows(overlap.cooccurrence_graph(table, 3), [(0, 1, 3)])
    assert get_retained_mb() < GARBAGE_MB / 2
