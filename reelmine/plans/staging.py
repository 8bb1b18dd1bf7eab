"""Staging of intermediate tables in the cluster's shared checkpoint directory.

A result that is read twice, or that feeds the next iteration of a loop, is written as Parquet under
``spark.checkpoint.dir``. This truncates its lineage, survives executor loss, and gives the
optimizer the table's actual size instead of an estimate.
"""

from __future__ import annotations

import atexit
import functools
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmine.sources.filesystem import ManagedFolder

# Without dictionary encoding, IDs are written faster and file size better reflects in-memory size.
_STAGING_OPTIONS = {"parquet.enable.dictionary": "false"}
# By default, Parquet checks buffer sizes only every 100 rows or more. It also reads a whole row
# group at a time, so wide rows need frequent checks and small row groups.
_WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_stage_folder: ContextVar[str | None] = ContextVar("stage_folder", default=None)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="reelmine-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_path(spark: SparkSession, label: str = "stage") -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_scope_folder.get() or _shared_folder(spark)}/reelmine-{label}-{uuid.uuid4().hex}"


def _staging_path(spark: SparkSession) -> str:
    return f"{_stage_folder.get() or _shared_folder(spark)}/reelmine-stage-{uuid.uuid4().hex}"


@contextmanager
def _temporary_folder(spark: SparkSession, *roles: ContextVar) -> Iterator[str]:
    folder = ManagedFolder(spark, scratch_path(spark, "scope"))
    tokens = [context_var.set(folder.path) for context_var in roles]
    try:
        yield folder.path
    finally:
        for context_var, token in zip(roles, tokens):
            context_var.reset(token)
        folder.remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Stage tables in a temporary directory that is deleted on exit.

    DataFrames are lazy, so any result needed after the block must be written elsewhere before
    it exits. Tables staged outside any scope are retained, like Spark's own checkpoints.
    """
    with _temporary_folder(spark, _scope_folder, _stage_folder):
        yield


class IterationCheckpoints:
    """Checkpoints for a loop, where each iteration's staged tables replace the previous ones."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._prefix = _staging_path(spark)
        self._latest: ManagedFolder | None = None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Stage this iteration's tables in a new directory, then delete the previous one."""
        folder = ManagedFolder(self._spark, f"{self._prefix}-{uuid.uuid4().hex}")
        token = _stage_folder.set(folder.path)
        try:
            yield
        finally:
            _stage_folder.reset(token)
        if self._latest:
            self._latest.remove()
        self._latest = folder


def tidy(query: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a query function to clean up its staged tables while keeping its other output.

    The function must take a SparkSession as its first argument. A result that may still depend
    on the staged tables is materialized before they are deleted.
    """

    @functools.wraps(query)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with _temporary_folder(spark, _stage_folder) as folder:
            result = query(spark, *args, **kwargs)
            if _may_read(result, folder.rpartition("/")[2]):
                return write_table(result, scratch_path(spark, "result"))
            return result

    return wrapper


def _may_read(df: DataFrame, folder_name: str) -> bool:
    # inputFiles() omits files read by subqueries.
    has_subqueries = not df._jdf.queryExecution().analyzed().subqueriesAll().isEmpty()
    return has_subqueries or any(folder_name in file for file in df.inputFiles())


def write_table(df: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a staging table and read it back."""
    return write_table(df, _staging_path(df.sparkSession), **_STAGING_OPTIONS)


def stage_wide(df: DataFrame) -> DataFrame:
    """Like `stage`, but for megabyte-sized rows, so that each task buffers only a few at a time."""
    return write_table(
        df, _staging_path(df.sparkSession), **_STAGING_OPTIONS, **_WIDE_ROW_OPTIONS
    )


def stage_partitioned(df: DataFrame, partition_column: str) -> DataFrame:
    """Like `stage`, but partition by ``partition_column`` to enable partition pruning."""
    path = _staging_path(df.sparkSession)
    df.write.options(**_STAGING_OPTIONS).parquet(path, partitionBy=partition_column)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def stage_with_metrics(
    df: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `stage`, but also compute the named SQL aggregates during the same write."""
    observation = Observation()
    aggregates = [
        F.expr(f"{aggregate} AS {name}") for name, aggregate in metrics.items()
    ]
    return stage(df.observe(observation, *aggregates)), observation.get


def stage_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Like `stage`, but also return the row count."""
    staged, metrics = stage_with_metrics(df, n_rows="count(*)")
    return staged, metrics["n_rows"]
