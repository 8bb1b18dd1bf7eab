"""Document scoring with a Kneser-Ney trigram model stored in sharded Elias-Fano tries.

Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null or
empty text yields only the end token.

No n-grams are pruned, so the model grows with the training data and is never collected on one
node. Instead, the trigrams to be scored are shuffled to their shards (see `ngram_layout`).

    <path>/words     every training token with its count and id (see `ngram_words`)
    <path>/layout    histogram of word counts, and the shard and wave sizes
    <path>/tries     one file per shard
    <path>/shards    shard, n_bytes
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm import ngram_words
from reelmine.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    to_lists,
)
from reelmine.llm.ngram_layout import (
    UNKNOWN_ID,
    ShardLayout,
    describe_layout,
    build_trigram_keys,
)
from reelmine.llm.ngram_trie import (
    ANY_WORD,
    Trie,
    bigram_totals,
    to_bigram_keys,
    count_continuations,
    distinct_keys,
    encode_trie,
    sum_by_key,
)
from reelmine.llm.ngram_words import TokenizedTexts, iter_encoded_chunks
from reelmine.llm.packets import (
    PACKET_SCHEMA,
    sum_by_id,
    group_by_destination,
    repartition_by_destination,
    pack,
    encode_keys,
    unpack,
)
from reelmine.llm.shared_files import map_words, write_words
from reelmine.llm.steps import materialize_steps, passing_steps
from reelmine.llm.texts import sanitize_text
from reelmine.llm.workers import WorkerSingleton
from reelmine.plans.blocks import block_count
from reelmine.plans.staging import stage, write_table
from reelmine.sources.filesystem import qualified_path

# Lookups for this many adjacent shards are shuffled together and return one sum per text.
SHARDS_PER_BUNDLE = 2
# Kneser-Ney discounts for counts of one, two, and three or more.
DISCOUNTS = (0.9, 1.4, 1.7)

# Log gains are summed as fixed-point integers in this unit, so the sum is order-independent.
_GAIN_UNIT = 2.0**-20
_NGRAM_SCHEMA = f"{PACKET_SCHEMA}, before BINARY, word BINARY"
_NGRAM_COUNT_SCHEMA = f"{_NGRAM_SCHEMA}, n BINARY"
_PACKED_COLUMNS = ("keys", "before", "word", "n")


def _trie_path(model_path: str, shard: int) -> str:
    return f"{model_path}/tries/{shard:08d}.trie"


def _pack(
    destinations: np.ndarray, *arrays: np.ndarray
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Like `pack`, but for the three id arrays of n-gram keys, optionally followed by counts."""
    columns, order, offsets = pack(destinations, arrays[0])
    for name, values in zip(_PACKED_COLUMNS[1:], arrays[1:]):
        columns[name] = encode_keys(values[order], offsets)["keys"]
    return columns, order, offsets


def _unpack(packets: pa.RecordBatch) -> np.ndarray:
    parts = (
        packets.select(["n_keys", name])
        for name in _PACKED_COLUMNS
        if name in packets.schema.names
    )
    return np.stack([unpack(part.rename_columns(["n_keys", "keys"])) for part in parts])


def _unpack_counts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return ((arrays[:-1], arrays[-1]) for arrays in map(_unpack, batches))


def _count_ngrams(
    encoded_df: DataFrame,
    layout: WorkerSingleton,
    wave: range,
    has_skew: bool,
    discounts: Sequence[float],
) -> DataFrame:
    """Return packets of n-gram keys and counts for the shards in a wave.

    Trigrams of skewed (spread) words are first shuffled by bigram, using negative destinations, and
    aggregated. Each bigram is then sent to its own shard and to those of its trigrams, and the
    previous word's totals are replicated to all of that word's shards.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_layout = layout.get()
        for texts, ids, offsets in iter_encoded_chunks(batches):
            keys, offsets = build_trigram_keys(ids, offsets, wave)
            is_train = np.repeat(
                texts.field("learned").to_numpy(False), np.diff(offsets)
            )
            keys, counts = sum_by_key(
                [(keys.compress(is_train, 1), np.ones(is_train.sum(), np.int64))]
            )
            shards = shard_layout.shards(to_bigram_keys(keys))
            destinations = np.where(shard_layout.is_spread(keys[0]), ~shards, shards)
            yield pa.record_batch(_pack(destinations, *keys, counts)[0])

    def redistribute_skewed(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard_layout = layout.get()
        for destination, group in group_by_destination(batches):
            keys, counts = sum_by_key(_unpack_counts(group))
            shards = shard_layout.shards(keys)
            yield pa.record_batch(_pack(shards, *keys, counts)[0])

            bigrams, counts, bigram_idx = count_continuations(keys)
            shards = np.append(shards, np.full(len(counts), ~destination))
            bigram_idx = np.append(bigram_idx, np.arange(len(counts)))
            unique_idx = distinct_keys([shards, bigram_idx])[0]
            shards = shards[unique_idx]
            bigram_idx = bigram_idx[unique_idx]
            yield pa.record_batch(
                _pack(shards, *bigrams.take(bigram_idx, 1), counts[bigram_idx])[0]
            )

            keys, totals = bigram_totals(bigrams, counts, discounts)
            first_shards, n_shards = shard_layout.spans(keys[0])
            replicated = np.repeat(np.vstack([keys, totals]), n_shards, axis=1)
            yield pa.record_batch(
                _pack(concat_ranges(first_shards, n_shards), *replicated)[0]
            )

    packets_df = encoded_df.mapInArrow(count_trigrams, _NGRAM_COUNT_SCHEMA)
    if not has_skew:
        return packets_df
    packets_df = stage(packets_df)
    is_skewed = F.col("destination") < 0
    skewed_df = repartition_by_destination(packets_df.filter(is_skewed)).mapInArrow(
        redistribute_skewed, _NGRAM_COUNT_SCHEMA
    )
    return packets_df.filter(~is_skewed).union(skewed_df)


def _prepare_texts(docs: DataFrame, train_filter: Column | bool) -> DataFrame:
    is_train = F.lit(train_filter).eqNullSafe(True).alias("learned")
    return docs.select(
        F.col("doc_id").cast("long"), is_train, sanitize_text("text").alias("text")
    )


class NgramModel:
    """A trigram model saved at ``path`` by `fit`."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = qualified_path(spark, path)
        metadata = spark.read.parquet(f"{path}/layout").toArrow()
        self._totals = ShardLayout(metadata)
        self._layout = WorkerSingleton(ShardLayout, metadata)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        path: str,
        discounts: Sequence[float] = DISCOUNTS,
        bits: int = 10,
    ) -> NgramModel:
        """Train on every ``text``, including duplicates, and write the model to a new directory.

        ``bits`` is the width of each quantised logarithm; 10 bits are accurate to within 2%.
        """
        with passing_steps(docs.sparkSession):
            return cls._learn(_prepare_texts(docs, True), path, discounts, bits)[0]

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        train_filter: Column,
        path: str,
        discounts: Sequence[float] = DISCOUNTS,
        bits: int = 10,
    ) -> DataFrame:
        """Fit on rows matching ``train_filter``, then score all rows, encoding each text once."""

        def train_and_score() -> DataFrame:
            model, encoded_df = cls._learn(
                _prepare_texts(docs, train_filter), path, discounts, bits
            )
            return model._scores(encoded_df)

        return materialize_steps(docs.sparkSession, train_and_score)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, train_tokens, base_score, score, perplexity`` per id.

        ``score`` is the log10 probability of the whole text. ``base_score`` is the same under the
        unigram model ``(count + 0.5) / (train_tokens + 0.5 * (distinct tokens + 1))``, which the
        tries back off to. ``n_known`` counts the in-vocabulary tokens. Rows with the same
        ``doc_id``, including null, are scored separately and summed. A model trained on no data
        scores every text as 0. Other columns are ignored, and empty input gives an empty result.
        """

        def encode() -> DataFrame:
            words_df = self._spark.read.parquet(f"{self._path}/words")
            return TokenizedTexts.of(
                _prepare_texts(docs, False), self._totals.n_buckets
            ).encode(words_df)

        return materialize_steps(
            self._spark, lambda: self._scores(materialize_steps(self._spark, encode))
        )

    @classmethod
    def _learn(
        cls, texts_df: DataFrame, path: str, discounts: Sequence[float], bits: int
    ) -> tuple[NgramModel, DataFrame]:
        if not all(
            0 < discount <= count for count, discount in enumerate(discounts, 1)
        ):
            raise ValueError(
                "A discount must be positive and at most the count it is taken off."
            )
        spark = texts_df.sparkSession
        size_exprs = ("count(*)", "coalesce(sum(octet_length(text)), 0)")

        def encode() -> DataFrame:
            n_texts, n_bytes = (
                texts_df.filter("learned").selectExpr(*size_exprs).first()
            )
            n_buckets = block_count(spark, n_bytes, ngram_words.BUCKET_BYTES)
            tokenized = TokenizedTexts.of(texts_df, n_buckets)
            words_df = write_table(tokenized.number_words(), f"{path}/words")
            describe_layout(words_df, n_texts, n_buckets).write.parquet(
                f"{path}/layout"
            )
            return tokenized.encode(words_df)

        encoded_df = materialize_steps(spark, encode)
        model = cls(spark, path)
        for wave in model._totals.waves():
            with passing_steps(spark):
                shards_df = model._build_tries(encoded_df, wave, discounts, bits)
                shards_df.write.parquet(f"{path}/shards", mode="append")
        return model, encoded_df

    def _build_tries(
        self, encoded_df: DataFrame, wave: range, discounts: Sequence[float], bits: int
    ) -> DataFrame:
        layout, model_path = self._layout, self._path

        def write_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard, group in group_by_destination(batches):
                trie_data = encode_trie(
                    _unpack_counts(group), layout.get().unigrams, discounts, bits
                )
                write_words(_trie_path(model_path, shard), trie_data)
                yield pa.record_batch({"shard": [shard], "n_bytes": [trie_data.nbytes]})

        packets_df = _count_ngrams(
            encoded_df, layout, wave, self._totals.any_spread(wave), discounts
        )
        return repartition_by_destination(packets_df).mapInArrow(
            write_tries, "shard BIGINT, n_bytes BIGINT"
        )

    def _unigram_scores(self, encoded_df: DataFrame) -> DataFrame:
        layout = self._layout

        def score_unigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for texts, ids, offsets in iter_encoded_chunks(batches):
                yield pa.record_batch(
                    {
                        "doc_id": texts.field("doc_id"),
                        "n_tokens": np.diff(offsets),
                        "n_known": np.add.reduceat(
                            ids != UNKNOWN_ID, offsets[:-1], dtype=np.int64
                        ),
                        "base_score": np.add.reduceat(
                            layout.get().log_unigrams(ids), offsets[:-1]
                        ),
                    }
                )

        schema = "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE"
        return encoded_df.mapInArrow(score_unigrams, schema)

    def _context_gains(self, encoded_df: DataFrame, wave: range) -> DataFrame:
        layout, model_path = self._layout, self._path

        def build_lookups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for texts, ids, offsets in iter_encoded_chunks(batches):
                # A skewed (spread) word needs a separate lookup for its bigram.
                keys, offsets = build_trigram_keys(ids, offsets, wave)
                n_lookups = 1 + layout.get().is_spread(keys[0])
                starts = lengths_to_offsets(n_lookups)
                keys = np.repeat(keys, n_lookups, axis=1)
                bigram_idx = starts[:-1][n_lookups == 2] + 1
                keys[1, bigram_idx] = ANY_WORD
                columns, order, packet_offsets = _pack(
                    layout.get().shards(keys) // SHARDS_PER_BUNDLE, *keys
                )
                text_idx = offsets_to_row_indices(starts[offsets])[order]
                runs = run_offsets(
                    offsets_to_row_indices(packet_offsets) << 32 | text_idx
                )
                list_offsets = np.searchsorted(runs, packet_offsets)
                doc_ids = texts.field("doc_id")
                columns["doc_ids"] = to_lists(
                    doc_ids.take(text_idx[runs[:-1]]), list_offsets
                )
                columns["run_lengths"] = to_lists(
                    np.diff(runs).astype(np.int32), list_offsets
                )
                yield pa.record_batch(columns)

        def look_up_gains(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[pa.Array, np.ndarray]]:
            @lru_cache(SHARDS_PER_BUNDLE)
            def load_trie(shard: int) -> Trie:
                return Trie(map_words(_trie_path(model_path, shard)))

            for batch in (
                batch for _, group in group_by_destination(batches) for batch in group
            ):
                keys, shard_layout = _unpack(batch), layout.get()
                shards = shard_layout.shards(keys)
                is_skewed = shard_layout.is_spread(keys[0])
                gains = np.zeros(len(shards))
                for shard in pa.array(shards).unique().to_pylist():
                    idx = np.flatnonzero(shards == shard)
                    shard_keys = keys.take(idx, 1)
                    gains[idx] = load_trie(shard).log_gains(
                        shard_keys, shard_layout.log_unigrams, is_skewed[idx]
                    )
                runs = lengths_to_offsets(from_lists(batch["run_lengths"])[0])[:-1]
                sums = np.add.reduceat(
                    np.rint(gains / _GAIN_UNIT).astype(np.int64), runs
                )
                yield batch["doc_ids"].flatten(), sums

        schema = f"{_NGRAM_SCHEMA}, doc_ids ARRAY<BIGINT>, run_lengths ARRAY<INT>"
        packets_df = encoded_df.mapInArrow(build_lookups, schema)
        # Any task can open any shard, so rebalance to split a hot shard's packets across tasks.
        rebalanced_df = packets_df.hint(
            "rebalance", "destination"
        ).sortWithinPartitions("destination")
        return sum_by_id(rebalanced_df, look_up_gains).toDF("doc_id", "gain")

    def _scores(self, encoded_df: DataFrame) -> DataFrame:
        gain_dfs = [
            materialize_steps(
                self._spark, partial(self._context_gains, encoded_df, wave)
            )
            for wave in self._totals.waves()
        ]
        union = partial(DataFrame.unionByName, allowMissingColumns=True)
        partials_df = reduce(
            union,
            gain_dfs,
            self._unigram_scores(encoded_df).withColumn("gain", F.lit(0)),
        )
        totals_df = partials_df.groupBy("doc_id").agg(
            *(F.sum(name).alias(name) for name in partials_df.columns[1:])
        )
        return totals_df.selectExpr(
            "doc_id",
            "n_tokens",
            "n_known",
            f"{self._totals.n_tokens}L AS train_tokens",
            "base_score",
            f"base_score + gain * {_GAIN_UNIT!r}D AS score",
            "pow(10, -score / n_tokens) AS perplexity",
        )
