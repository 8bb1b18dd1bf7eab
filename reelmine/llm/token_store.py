"""ORC storage for the token ids of a corpus, sorted by ascending ``doc_id``.

ORC run-length encodes integers and splits files into stripes that Spark reads in parallel. Each
row group is indexed with min/max statistics and a Bloom filter on ``doc_id``, so individual
documents can be fetched without decoding the rest.

    <path>/tokens   doc_id, shard, offset, n_tokens, ids; one file per shard
    <path>/shards   shard, start, n_tokens, n_documents, first_doc_id, last_doc_id

``offset`` is relative to the start of the shard, so shards can be written independently.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.arrays import to_lists
from reelmine.llm.steps import passing_steps
from reelmine.llm.texts import chunks, select_id_and_text
from reelmine.llm.token_ids import Encoder
from reelmine.llm.tokenizer_files import read_tokenizer_file
from reelmine.llm.workers import WorkerSingleton

_TOKEN_SCHEMA = (
    "doc_id BIGINT, shard INT, offset BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
)


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    stripe_bytes: int = 64 << 20,
    index_rows: int = 1000,
    bloom_error: float = 0.01,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write a new token store at ``path``.

    A null or empty text encodes to just ``end_id``. All rows are written, including duplicates.
    Null ids sort first, and ties on ``doc_id`` are broken by text hash. Empty input produces an
    empty store. Other columns are ignored.
    """
    encoder = WorkerSingleton(Encoder, read_tokenizer_file(tokenizer_file))

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for chunk in chunks(batches):
            ids, offsets = encoder.get().encode(chunk["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": chunk["shard"],
                    "offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_lists(ids, offsets),
                }
            )
            tokens_written += len(ids)

    sort_keys = ("doc_id", F.xxhash64("text"))
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1000,
        "orc.row.index.stride": index_rows,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": bloom_error,
    }
    encoded = sorted_docs.withColumn("shard", F.spark_partition_id()).mapInArrow(
        encode_shard, _TOKEN_SCHEMA
    )
    with passing_steps(docs.sparkSession):
        encoded.write.options(**orc_options).orc(f"{path}/tokens", compression="zstd")
    _summarise_shards(_read_token_rows(docs.sparkSession, path)).write.orc(
        f"{path}/shards"
    )


def _read_token_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKEN_SCHEMA).orc(f"{path}/tokens")


def _summarise_shards(tokens: DataFrame) -> DataFrame:
    shards = tokens.groupBy("shard").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.count("*").alias("n_documents"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )
    return shards.selectExpr(
        "*", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS start"
    )


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` from the store, optionally filtered to ``doc_ids``.

    ``start`` is the document's global token offset. Filters on ``doc_id``, whether passed here or
    applied later, are pushed down to skip files, stripes and row groups.
    """
    tokens = _read_token_rows(spark, path)
    if doc_ids is not None:
        tokens = tokens.filter(F.col("doc_id").isin(list(doc_ids)))
    shard_starts = spark.read.orc(f"{path}/shards").select("shard", "start")
    return tokens.join(shard_starts, "shard").selectExpr(
        "doc_id", "start + offset AS start", "n_tokens", "ids"
    )
