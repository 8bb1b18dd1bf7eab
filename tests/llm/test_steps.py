from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pyarrow as pa
import pytest

from reelmine.llm.steps import BATCH_BYTES, materialize_steps, passing_steps


def test_arrow_batch_size_is_bounded_without_splitting_rows(spark):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [[len(text) for text in batch["text"].to_pylist()]]}
            )

    lengths = [100_000] * 200 + [2 * BATCH_BYTES]
    texts_df = spark.range(0, len(lengths), 1, 1).selectExpr(
        f"repeat('x', if(id < 200, {lengths[0]}, {lengths[-1]})) AS text"
    )
    batches = materialize_steps(
        spark, lambda: texts_df.mapInArrow(get_text_lengths, "lengths ARRAY<LONG>")
    ).collect()
    assert sorted(length for batch in batches for length in batch.lengths) == lengths
    assert max(sum(batch.lengths[:-1]) for batch in batches) <= BATCH_BYTES


def test_session_config_is_restored_after_failure(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    with pytest.raises(ValueError), passing_steps(spark):
        raise ValueError
    assert spark.conf.get(config_key) == original_value


def test_session_config_is_restored_after_last_thread_exits(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    original_value = spark.conf.get(config_key)
    second_entered = Event()
    first_exited = Event()

    def read_config_after_first_exits():
        with passing_steps(spark):
            second_entered.set()
            first_exited.wait(60)
            return spark.conf.get(config_key)

    with ThreadPoolExecutor(1) as pool:
        with passing_steps(spark):
            config_future = pool.submit(read_config_after_first_exits)
            second_entered.wait(60)
        first_exited.set()
    assert config_future.result() == str(BATCH_BYTES)
    assert spark.conf.get(config_key) == original_value
