"""Tests for the tables that streaming jobs write to."""

import pytest

from reelmine.sources.filesystem import matching_paths
from reelmine.streaming import tables
from reelmine.streaming.tables import (
    SNAPSHOT_INTERVAL,
    BatchTable,
    UpsertTable,
    SparseTable,
    SnapshotTable,
)
from tests.helpers import assert_rows


def list_committed_attempts(table_dir):
    return sorted(marker.parent.stem for marker in table_dir.rglob("_SUCCESS"))


def append_batches(spark, table, batch_ids):
    for batch_id in batch_ids:
        table.append(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))


def test_history_excludes_uncommitted_writes(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id BIGINT")
    table.append(0, spark.range(2))
    table.append(1, spark.range(5))
    next(tmp_path.rglob("1-1.*/_SUCCESS")).unlink()
    assert_rows(table.history(), [(0, 0), (0, 1)])
    table.append(1, spark.range(1))
    assert_rows(table.history(), [(0, 0), (0, 1), (1, 0)])


def test_table_rejects_mismatched_checkpoint(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id BIGINT", "id")
    with pytest.raises(RuntimeError, match="lacks earlier batches"):
        table.read(before=3)
    table.upsert(0, spark.range(1))
    table.upsert(1, spark.range(2))
    with pytest.raises(RuntimeError, match="is past batch 0"):
        table.upsert(0, spark.range(3))


def test_superseded_state_is_removed(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id BIGINT, n INT", "id")
    dir_counts = []
    for batch_id in range(50):
        updates_df = spark.range(batch_id % 7, batch_id % 7 + 1, numPartitions=1)
        table.upsert(batch_id, updates_df.selectExpr("id", f"{batch_id} AS n"))
        dir_counts.append(len(list_committed_attempts(tmp_path)))
    assert max(dir_counts) <= SNAPSHOT_INTERVAL + 1

    restarted = UpsertTable(spark, str(tmp_path), "id BIGINT, n INT", "id")
    assert_rows(restarted.read(), [(n % 7, n) for n in range(43, 50)])
    assert_rows(restarted.read(before=49), [(n % 7, n) for n in range(42, 49)])
    with pytest.raises(RuntimeError, match="is past batch 0"):
        restarted.upsert(0, restarted.read())


def test_state_from_previous_run_is_preserved(spark, tmp_path):
    SnapshotTable(spark, str(tmp_path), "id BIGINT").append(0, spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), "id BIGINT")
    for batch_id in range(5):
        table.append(batch_id, spark.range(batch_id))
    assert list_committed_attempts(tmp_path) == ["0-0", "3-3", "4-4"]


def test_file_listing_is_bounded_on_restart_after_200_batches(
    spark, tmp_path, monkeypatch
):
    append_batches(spark, BatchTable(spark, str(tmp_path), "id BIGINT"), range(200))
    assert len(list_committed_attempts(tmp_path)) == 12 + 16 + 8
    listed_paths = set()

    def record_listed_paths(spark, pattern):
        listed_paths.update(
            path.removesuffix("/_SUCCESS") for path in matching_paths(spark, pattern)
        )
        return matching_paths(spark, pattern)

    monkeypatch.setattr(tables, "matching_paths", record_listed_paths)
    restarted = BatchTable(spark, str(tmp_path), "id BIGINT")
    append_batches(spark, restarted, [199, 200])
    recent_df = restarted.history(since=190)
    assert_rows(recent_df, [(n, n) for n in range(190, 201)])
    assert len(recent_df.inputFiles()) == 1 + 9
    assert_rows(restarted.read(before=21), [(20,)])
    assert_rows(restarted.history(), [(n, n) for n in range(201)])
    assert len(listed_paths) <= 3 + 14 + 10


def test_interrupted_compaction_is_retried_and_preserves_previous_run(spark, tmp_path):
    append_batches(spark, BatchTable(spark, str(tmp_path), "id BIGINT"), range(17))
    next(tmp_path.rglob("0-15.*/_SUCCESS")).unlink()
    restarted = BatchTable(spark, str(tmp_path), "id BIGINT")
    assert restarted.history().count() == 17
    append_batches(spark, restarted, [16, 16, *range(17, 33)])
    assert {"0-15", "16-31", "3-3"} <= set(list_committed_attempts(tmp_path))
    assert_rows(restarted.history(), [(n, n) for n in range(33)])


def test_compaction_skips_ranges_over_size_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACTED_BYTES", 100)
    append_batches(
        spark, table := BatchTable(spark, str(tmp_path), "id BIGINT"), range(33)
    )
    assert len(list_committed_attempts(tmp_path)) == table.history().count() == 33


def test_sparse_table_leaves_no_directory_for_empty_batches(spark, tmp_path):
    table = SparseTable(spark, str(tmp_path), "id BIGINT")
    for batch_id in range(34):
        table.append(
            batch_id, spark.range(int(batch_id in (2, 9, 33)), numPartitions=1)
        )
    assert list_committed_attempts(tmp_path) == ["0-15", "33-33"]
    assert_rows(table.history(), [(2, 0), (9, 0), (33, 0)])
