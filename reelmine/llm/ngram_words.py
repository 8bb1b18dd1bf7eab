"""Build a corpus vocabulary and encode each text as a sequence of word ids.

Texts are tokenized once. Each chunk stores its tokens as indices into its distinct words, which are
hash-partitioned into buckets and shuffled as one packet per bucket. Each bucket first aggregates
word counts and later resolves words to ids. Deduplicating words within each chunk avoids hot keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets, to_lists
from reelmine.llm.ngram_layout import FIRST_WORD_ID, UNKNOWN_ID
from reelmine.llm.packets import (
    PACKET_SCHEMA,
    group_by_destination,
    repartition_by_destination,
    encode_keys,
    sort_by_destination,
    unpack,
)
from reelmine.llm.texts import hash_words, map_chunks, spaced_words
from reelmine.llm.workers import disable_huge_pages
from reelmine.plans.blocks import iter_sorted_groups
from reelmine.plans.ordering import running_totals
from reelmine.plans.skew import parallelism
from reelmine.plans.staging import stage

# Bytes of training text per word bucket. This bounds the number of distinct words in a bucket.
BUCKET_BYTES = 16 << 20

END_WORD = b""

_TEXTS_SCHEMA = (
    "texts ARRAY<STRUCT<doc_id: BIGINT, learned: BOOLEAN, n_tokens: BIGINT>>"
)
_ENCODED_SCHEMA = f"{_TEXTS_SCHEMA}, n_keys BIGINT, keys BINARY"
_WORD_LISTS_SCHEMA = "lists ARRAY<STRUCT<destination: BIGINT, words: BINARY, n_keys: BIGINT, keys: BINARY>>"
_TIER_SCHEMA = "destination BIGINT, n BIGINT, n_keys BIGINT, words BINARY"


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(to_lists(words, offsets), b" ")


def _split(word_lists: pa.RecordBatch) -> pa.Array:
    return pc.split_pattern(word_lists["words"], b" ").flatten()


def _tokenize_chunk(n_buckets: int, chunk: pa.RecordBatch) -> dict:
    disable_huge_pages()
    words = spaced_words(chunk["text"])
    distinct = pa.concat_arrays([words.distinct, pa.array([END_WORD])])
    order, buckets, offsets = sort_by_destination(
        (hash_words(distinct) % n_buckets).view(np.int64)
    )
    inverse_order = np.empty(len(order), np.int64)
    lengths = np.diff(words.offsets) + 1
    inverse_order[order] = np.arange(len(order))
    tokens = inverse_order[
        np.insert(words.codes, words.offsets[1:], len(words.distinct))
    ]
    is_training = np.repeat(chunk["learned"].to_numpy(False), lengths)
    counts = np.bincount(tokens[is_training], minlength=len(order))
    word_lists = {
        "destination": buckets,
        "words": _join_words(distinct.take(order), offsets),
    }
    texts = chunk.drop_columns("text").append_column("n_tokens", lengths)
    return {
        "texts": _to_single_list(texts),
        **encode_keys(tokens, lengths_to_offsets([len(tokens)])),
        "lists": _to_single_list(
            pa.record_batch(word_lists | encode_keys(counts, offsets))
        ),
    }


def _to_single_list(rows: pa.RecordBatch) -> pa.Array:
    return to_lists(rows.to_struct_array(), [0, len(rows)])


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket, bucket_batches in group_by_destination(batches):
        words = pa.array([], pa.binary())
        counts = np.zeros(0, np.int64)
        for batch in bucket_batches:
            batch_counts = unpack(batch)
            encoded = pa.concat_arrays(
                [words, _split(batch).filter(batch_counts > 0)]
            ).dictionary_encode()
            sums = np.bincount(
                encoded.indices.to_numpy(),
                np.append(counts, batch_counts[batch_counts > 0]),
            )
            words = encoded.dictionary
            counts = sums.astype(np.int64)
        word_counts = pa.record_batch({"n": counts, "word": words})
        sorted_counts = word_counts.sort_by([("n", "ascending"), ("word", "ascending")])
        tier_offsets = run_offsets(sorted_counts["n"].to_numpy())
        yield pa.record_batch(
            {
                "destination": np.full(len(tier_offsets) - 1, bucket),
                "n": sorted_counts["n"].take(tier_offsets[:-1]),
                "n_keys": np.diff(tier_offsets),
                "words": _join_words(sorted_counts["word"], tier_offsets),
            }
        )


def _resolve_word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each chunk's word list to ids. Vocabulary rows must come first within each bucket."""
    for _, bucket_batches in group_by_destination(batches):
        words = pa.array([], pa.binary())
        ids = np.array([UNKNOWN_ID])
        for batch in bucket_batches:
            vocab, requests = (
                batch[: batch["chunk"].null_count],
                batch[batch["chunk"].null_count :],
            )
            if len(vocab):
                words = pa.concat_arrays([_split(vocab), words])
                ids = np.append(
                    concat_ranges(
                        *(vocab[name].to_numpy() for name in ("first_id", "n_keys"))
                    ),
                    ids,
                )
            resolved_ids = ids[
                pc.index_in(_split(requests), words).fill_null(-1).to_numpy()
            ]
            responses = encode_keys(
                resolved_ids, lengths_to_offsets(requests["n_keys"].to_numpy())
            )
            yield pa.record_batch(
                {name: requests[name] for name in ("chunk", "destination")} | responses
            )


def _encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in iter_sorted_groups(batches, "chunk"):
        ids = unpack(rows[1:])[unpack(rows[:1])]
        yield pa.record_batch(
            {
                "texts": rows["texts"][:1],
                **encode_keys(ids, lengths_to_offsets([len(ids)])),
            }
        )


@dataclass(frozen=True)
class TokenizedTexts:
    """Staged, tokenized chunks of ``doc_id, learned, text`` rows with per-bucket word lists."""

    chunks: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, n_buckets: int) -> TokenizedTexts:
        tokenized = map_chunks(
            texts,
            partial(_tokenize_chunk, n_buckets),
            f"{_ENCODED_SCHEMA}, {_WORD_LISTS_SCHEMA}",
        )
        return cls(
            stage(tokenized.withColumn("chunk", F.monotonically_increasing_id()))
        )

    def number_words(self) -> DataFrame:
        """Build the vocabulary as ``destination, n, n_keys, words, first_id`` rows.

        Each row holds the words in one bucket that occur ``n`` times in the training texts.
        Their ids are consecutive from ``first_id``. The end token is the empty word.
        """
        word_lists = self.chunks.selectExpr("inline(lists)")
        tiers = stage(
            repartition_by_destination(word_lists).mapInArrow(
                _count_buckets, _TIER_SCHEMA
            )
        )
        with_sort_key = tiers.selectExpr(
            "*", "struct(-n AS lack, destination) AS rarity"
        )
        with_totals = running_totals(with_sort_key, None, "rarity", last="n_keys")
        return with_totals.selectExpr(
            *tiers.columns, f"last - n_keys + {FIRST_WORD_ID} AS first_id"
        )

    def encode(self, vocab: DataFrame) -> DataFrame:
        """Encode the chunks with ids from `number_words`. Read them with `iter_encoded_chunks`."""
        requests = self.chunks.selectExpr("chunk", "inline(lists)").drop("keys")
        word_lists = repartition_by_destination(
            requests.unionByName(vocab.drop("n"), allowMissingColumns=True)
        )
        responses = word_lists.sortWithinPartitions("destination", "chunk").mapInArrow(
            _resolve_word_ids, f"chunk BIGINT, {PACKET_SCHEMA}"
        )
        return (
            responses.unionByName(self.chunks.drop("lists"), allowMissingColumns=True)
            .repartition(parallelism(vocab.sparkSession), "chunk")
            .sortWithinPartitions("chunk", "destination")
            .mapInArrow(_encode_chunks, _ENCODED_SCHEMA)
        )


def iter_encoded_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructArray, np.ndarray, np.ndarray]]:
    """Yield the ``doc_id, learned`` rows, token ids and per-text offsets of each encoded chunk."""
    for chunk in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        texts = chunk["texts"].flatten()
        yield texts, unpack(chunk), lengths_to_offsets(
            texts.field("n_tokens").to_numpy()
        )
