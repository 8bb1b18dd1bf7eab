"""Limit the peak disk and memory usage of a multi-step job to that of a single step."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelmine.plans.settings import SHUFFLE_CLEANUP_CONF, held_settings
from reelmine.plans.staging import scratch_path, scratch_scope, write_table

# Size of the Arrow batches Spark sends to Python. Several copies of a batch are held off-heap and
# cannot spill. A batch ends after the row that reaches the limit, so rows are never split.
BATCH_BYTES = 6_000_000
# ORC rows decoded per batch. Each row may be an entire document.
ORC_BATCH_ROWS = 64


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[None]:
    """Open a `scratch_scope` with small Arrow batches and shuffle file cleanup after each step."""
    batch_conf = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
        "spark.sql.orc.columnarReaderBatchSize": str(ORC_BATCH_ROWS),
    }
    with held_settings(spark, SHUFFLE_CLEANUP_CONF | batch_conf), scratch_scope(spark):
        yield


def materialize_steps(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """Run ``steps`` within `passing_steps`, materialize the result and delete intermediate data."""
    path = scratch_path(spark, "result")
    with passing_steps(spark):
        return write_table(steps(), path)


def run_stages(
    df: DataFrame, stages: Sequence[Callable[[DataFrame], DataFrame]], output_path: str
) -> DataFrame:
    """Run each stage on the previous stage's Parquet output. The last writes to ``output_path``.

    Each intermediate table is deleted as soon as the next one is complete.
    """
    *upstream_stages, final_stage = stages
    with passing_steps(df.sparkSession):
        if upstream_stages:
            df = run_stages(df, upstream_stages, scratch_path(df.sparkSession, "kept"))
        return write_table(final_stage(df), output_path)
