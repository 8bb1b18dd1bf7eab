"""Tests for the broadcast size limit during Louvain sweeps."""

from reelmine.operators.graph import moves
from reelmine.plans.skew import fits_broadcast
from tests.helpers import assert_rows, make_df


def test_multi_megabyte_table_is_not_broadcast_during_sweeps(spark, monkeypatch):
    large_df = spark.range(250_000)
    original_wavering = moves._DistributedLevel._wavering
    broadcast_decisions = set()

    def record_broadcast_decision(level, examined):
        broadcast_decisions.add(fits_broadcast(large_df))
        return original_wavering(level, examined)

    monkeypatch.setattr(moves._DistributedLevel, "_wavering", record_broadcast_decision)
    edges_df = make_df(
        spark, [(1, 1, 2, 1)], "component BIGINT, a BIGINT, b BIGINT, weight BIGINT"
    )
    community_by_node = dict(moves.move_with_joins(edges_df, 2, 0).collect())
    assert_rows(community_by_node.items(), [(1, 1), (2, 1)])
    assert broadcast_decisions == {False} and fits_broadcast(large_df)
