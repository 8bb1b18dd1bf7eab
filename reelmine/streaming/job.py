"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelmine.plans.staging import scratch_scope

# Starting a stream temporarily overrides a session config, so streams must start one at a time.
_STREAM_START_LOCK = Lock()


class StreamJob(ABC):
    """Base class for jobs that transform a stream, write each micro-batch and expose the result.

    Spark replays the batch that was in progress when a job stopped. To stay idempotent, a job
    writes only to `reelmine.streaming.tables` and reads their state from *before* the current batch.
    Restart it with the same output and checkpoint directories to resume.
    """

    output_mode = "append"
    default_interval = "10 seconds"
    # Whether the result depends on which batch a row arrives in.
    needs_order = False

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result over all batches stored so far."""

    def start(
        self,
        stream: DataFrame,
        checkpoint_dir: str,
        interval: str | None = None,
        show: bool = False,
    ) -> StreamingQuery:
        """Start the streaming query in the background, triggering one batch per interval.

        With ``show``, the first rows of the `result` are printed after every batch.
        """
        interval = interval or self.default_interval
        return self._start(stream, checkpoint_dir, show, processingTime=interval)

    def catch_up(self, stream: DataFrame, checkpoint_dir: str) -> DataFrame:
        """Process all new data since the last run, then stop and return the `result`."""
        self._start(
            stream, checkpoint_dir, show=False, availableNow=True
        ).awaitTermination()
        return self.result()

    def _start(
        self, stream: DataFrame, checkpoint_dir: str, show: bool, **trigger
    ) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch.sparkSession):
                self.store(batch, batch_id)
            if show:
                self.result().show(truncate=False)

        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
        )
        with _STREAM_START_LOCK, _default_state_partitions(stream.sparkSession):
            return writer.start()


@contextmanager
def _default_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Set the state partition count while a stream starts, unless the user has configured it.

    AQE never coalesces state partitions, and each of Spark's default 200 commits on every batch.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None):
        yield
        return
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)
