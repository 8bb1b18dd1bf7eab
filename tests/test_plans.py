import random
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from reelmine.plans import skew
from reelmine.plans.ordering import sample_by_hash, running_totals, top_per_group
from reelmine.plans.staging import (
    IterationCheckpoints,
    scratch_path,
    scratch_scope,
    stage,
    stage_with_count,
    tidy,
    write_table,
)
from tests.helpers import assert_rows, make_df


def make_skewed_rows(seed, n_rows):
    rng = random.Random(seed)
    return [(rng.choice([7, 7, None, rng.randrange(12)]), i) for i in range(n_rows)]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(spark, any_size, how):
    df = make_df(spark, make_skewed_rows(1, 90) * 2, "key INT, value INT")
    lookup_df = make_df(
        spark, [(7, "x"), (7, "y"), (3, "z"), (None, "n")], "key INT, label STRING"
    )
    assert_rows(
        skew.lookup_join(df, how, key=lookup_df),
        df.join(lookup_df, "key", how).collect(),
    )


def test_tiled_join_matches_plain_join(spark, any_size):
    left = make_df(spark, make_skewed_rows(2, 80) * 2, "key INT, x INT")
    right = make_df(spark, make_skewed_rows(3, 150), "key INT, y INT")
    assert_rows(skew.tiled_join(left, right, "key"), left.join(right, "key").collect())


def test_tiled_join_spreads_hot_key_across_partitions(spark, beyond_limits):
    df = stage(spark.range(60).selectExpr("0 AS key", "id"))
    joined = skew.tiled_join(df, df.toDF("key", "other"), "key")
    partition_sizes = Counter(
        row[0] for row in joined.selectExpr("spark_partition_id()").collect()
    )
    assert partition_sizes.total() == 3600
    assert max(partition_sizes.values()) < 3600 / 3


def test_running_totals_accumulate_across_partitions(spark, any_size):
    rng = random.Random(4)
    data = sorted(
        (rng.choice([5, 5, rng.randrange(9)]), n, rng.randrange(-3, 9))
        for n in range(400)
    )
    expected = []
    for _, group in groupby(data, key=lambda row: row[0]):
        group = list(group)
        sums = list(accumulate(value for *_, value in group))
        expected += [(*row, total, sums[-1]) for row, total in zip(group, sums)]
    df = make_df(spark, rng.sample(data, len(data)), "key INT, place INT, value INT")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert_rows(running_totals(df, "key", "place", running="value"), expected)
        global_totals = running_totals(df, None, "place", n="1").select(
            "place", "n", "n_total"
        )
        assert_rows(global_totals, [(n, n + 1, 400) for n in range(400)])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_top_per_group_limits_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(50).selectExpr("id % 2 AS key", "id"), "key", "id DESC", 2
    )
    assert "Partial" in get_physical_plan(top_df)
    assert_rows(top_df, [(0, 48, 1), (0, 46, 2), (1, 49, 1), (1, 47, 2)])


def test_sample_by_hash_approximates_requested_size(spark):
    df = spark.range(20_000)
    hash_col = F.xxhash64("id")
    assert 900 < sample_by_hash(df, hash_col, 1_000).count() < 1_100
    assert sample_by_hash(df, hash_col, 20_000).count() == 20_000


def test_stage_with_count_handles_empty_table(spark):
    staged, n_rows = stage_with_count(spark.range(5).filter("id < 0"))
    assert (n_rows, staged.columns, staged.count()) == (0, ["id"], 0)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = stage(spark.range(3))
    with scratch_scope(spark):
        files = [
            Path(name.removeprefix("file:"))
            for name in stage(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert outer_df.count() == 3


@pytest.mark.parametrize("through_subquery", [False, True])
def test_tidy_removes_intermediate_tables(
    spark, tmp_path, monkeypatch, through_subquery
):
    @tidy
    def query(spark):
        total = stage(stage(spark.range(4)).selectExpr("sum(id) AS total"))
        write_table(total, scratch_path(spark, "output"))
        return (
            spark.range(1).select(total.scalar().alias("total"))
            if through_subquery
            else total
        )

    monkeypatch.setattr(
        "reelmine.plans.staging._shared_folder", lambda _: str(tmp_path)
    )
    assert_rows(query(spark), [(6,)])
    assert sorted(path.name.split("-")[1] for path in tmp_path.iterdir()) == [
        "output",
        "result",
    ]


def test_only_latest_iteration_checkpoint_is_retained(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "reelmine.plans.staging._shared_folder", lambda _: str(tmp_path)
    )
    checkpoints = IterationCheckpoints(spark)
    df = spark.range(1)
    for _ in range(3):
        with checkpoints.next():
            df = stage(df.selectExpr("id + 1 AS id"))
    assert_rows(df, [(3,)])
    assert len(list(tmp_path.iterdir())) == 1


def test_repeated_joins_do_not_shuffle_cached_side(spark, any_size):
    rows = make_skewed_rows(5, 60)
    with skew.repeated_joins(
        stage(make_df(spark, rows, "key INT, n INT")), "key"
    ) as join:
        joined = join(make_df(spark, [(7, "hot"), (3, "cold")], "key INT, name STRING"))
        names = {7: "hot", 3: "cold"}
        assert_rows(joined, [(key, n, names[key]) for key, n in rows if key in names])
        assert "Exchange" not in get_physical_plan(joined).split("InMemoryTableScan")[0]


def test_write_table_fails_if_table_exists(spark, tmp_path):
    write_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), f"{tmp_path}/table")


def make_fake_cluster_session(**settings):
    context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_cluster_scratch_path_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_path(session).startswith("hdfs:///shared/reelmine-")


def test_cluster_scratch_path_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(make_fake_cluster_session())
