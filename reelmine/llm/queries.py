"""Queries that run the operators with production settings on a directory of Parquet tables.

    documents    doc_id, text, lang, source
    labels       doc_id, toxic
    benchmark    item_id, text
    embeddings   vec_id, embedding

Queries that train a model reserve a fixed fraction of the documents, flagged ``held_out``, for
evaluation. Tokenizer files are loaded from ``$TOKENIZER_DIR``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.arrays import from_lists
from reelmine.llm.clustering import k_means, quantise
from reelmine.llm.decontamination import score_contamination
from reelmine.llm.divergence import SourceProfiles
from reelmine.llm.jaccard_join import find_similarity_groups
from reelmine.llm.language import fit_language_models
from reelmine.llm.ngram_model import NgramModel
from reelmine.llm.packing import split_documents, pack_pieces
from reelmine.llm.pieces import round_trip
from reelmine.llm.prefix_counts import (
    max_chars_within_budget,
    prefix_token_counts,
    total_tokens,
)
from reelmine.llm.sharding import build_shard_manifest, assign_shard
from reelmine.llm.steps import materialize_steps
from reelmine.llm.texts import sanitize_text
from reelmine.llm.token_store import read_tokens, write_tokens
from reelmine.llm.toxicity import fit_toxicity_model
from reelmine.llm.vector_search import BitSlicedIndex
from reelmine.plans.staging import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
PACKED_END_ID = 0
CONTEXT_TOKENS = 2048
N_SHARDS = 24
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag documents assigned to ``fold`` by the CRC32 of their id. Null ids are in no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold).alias("held_out")


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = from_lists(batch["ids"])
        checksums = map(
            zlib.crc32, np.split(ids.astype("<i4", copy=False), offsets[1:])[:-1]
        )
        yield batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, then read back each one's offset, length and checksum."""
    store_path = scratch_path(spark, "tokens")
    write_tokens(
        read_table(spark, data_dir, "documents"), store_path, BYTE_TOKENIZER, END_ID
    )
    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
    return materialize_steps(
        spark,
        lambda: read_tokens(spark, store_path).mapInArrow(_with_checksums, schema),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return find_similarity_groups(read_table(spark, data_dir, "documents"), 4, 0.85)


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model fit on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(5, 1)

    def fit_and_score() -> DataFrame:
        return NgramModel.fit_and_score(
            docs, ~held_out, scratch_path(spark, "trigrams")
        )

    scores = materialize_steps(spark, fit_and_score)
    return scores.select("doc_id", held_out, *scores.columns[1:])


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a copy of a benchmark item, and its best match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return score_contamination(docs, benchmark)


NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT DISTINCT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id,
           list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM usable AS asked JOIN usable AS other ON asked.vec_id != other.vec_id
    WHERE asked.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every twentieth vector, by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    query_vectors = vectors.filter("vec_id % 20 = 0")
    return materialize_steps(
        spark,
        lambda: BitSlicedIndex.build(vectors, scale=64).search(query_vectors, k=20),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    docs = read_table(spark, data_dir, "documents")
    return materialize_steps(
        spark, lambda: build_shard_manifest(docs, N_SHARDS)
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        assign_shard("doc_id", N_SHARDS + 1).alias("grown_shard"),
        "offset",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on two thirds of the corpus."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _is_held_out(3, 1)
    model = fit_toxicity_model(docs.filter(~held_out), labels.filter(~held_out))
    scores = docs.select("doc_id", held_out, model.score("text").alias("score"))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return materialize_steps(spark, lambda: scores).withColumn("predicted", predicted)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and how many characters fit in a 2,048-token context."""
    counts_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        F.octet_length(sanitize_text("text")).cast("long").alias("n_bytes"),
        prefix_token_counts("text", WORD_TOKENIZER).alias("counts"),
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        total_tokens("counts").cast("long").alias("n_tokens"),
        (total_tokens("counts") > CONTEXT_TOKENS).alias("over_limit"),
        max_chars_within_budget("counts", CONTEXT_TOKENS)
        .cast("long")
        .alias("chars_within_limit"),
    )


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text, and its byte span."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", round_trip("text", PIECE_MODEL).alias("trip")
    ).selectExpr(
        "doc_id",
        "length(trip.packed_ids) DIV 4 AS n_tokens",
        "sha2(trip.packed_ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
        "bigint(element_at(trip.offsets, -1) - trip.offsets[0]) AS spanned_bytes",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    prediction = fit_language_models(docs.filter(~held_out), PIECE_MODEL).identify(
        "text"
    )
    return docs.select("doc_id", held_out, prediction.alias("guess")).selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its checksum and position in a 2,048-token sequence."""
    docs = read_table(spark, data_dir, "documents")
    pieces = split_documents(docs, WORD_TOKENIZER, PACKED_END_ID, CONTEXT_TOKENS)
    checksummed_pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return materialize_steps(
        spark, lambda: pack_pieces(checksummed_pieces, CONTEXT_TOKENS)
    )


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
uses AS MATERIALIZED (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30),
usual AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER (PARTITION BY lang) AS q
    FROM kept),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, q, count(doc) AS n
    FROM sources JOIN usual USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL),
shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p
    FROM counts),
gaps AS (
    SELECT lang, x.source, y.source AS item, abs(x.p - y.p) AS gap
    FROM shares x JOIN shares y USING (lang, term)
    UNION ALL
    SELECT lang, x.source, y.source, 0 FROM sources x JOIN sources y USING (lang)),
parts AS (
    SELECT lang, source, 'pair' AS part, item, sum(gap)::BIGINT AS value
    FROM gaps WHERE source != item GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 50"""


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source distances and each source's top 50 overused terms, per language."""

    def compute_divergence() -> DataFrame:
        profiles = SourceProfiles.of(
            read_table(spark, data_dir, "documents"), 30, smoothing=5
        )
        pairs = profiles.distances().selectExpr(
            "lang",
            "source",
            "'pair' AS part",
            "other AS item",
            "distance AS value",
            "rank",
        )
        terms = profiles.overused_terms(50)
        return pairs.union(
            terms.selectExpr("lang", "source", "'term'", "term", "excess", "rank")
        )

    return materialize_steps(spark, compute_divergence)


def _assignment_sql(number: int) -> str:
    return f"""nearest_{number} AS MATERIALIZED (
    SELECT vec_id, cluster, sum((x - c) * (x - c))::BIGINT AS distance
    FROM cells JOIN centroids_{number} USING (place) GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1)"""


def _kmeans_iteration_sql(number: int) -> str:
    return f"""{_assignment_sql(number)},
centroids_{number + 1} AS MATERIALIZED (
    SELECT cluster, place, coalesce(floor(sum(x) / count(x))::BIGINT, c) AS c
    FROM centroids_{number} LEFT JOIN nearest_{number} USING (cluster)
    LEFT JOIN cells USING (vec_id, place) GROUP BY cluster, place, c)"""


VECTOR_CLUSTERS_SQL = f"""
WITH kept AS (
    SELECT * FROM embeddings
    WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda x: isfinite(x))) = 64),
cells AS MATERIALIZED (
    SELECT vec_id, unnest(range(64)) AS place, floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
    FROM kept),
drawn AS (
    SELECT vec_id, row_number() OVER (ORDER BY sha256('2:' || vec_id))::INT - 1 AS cluster
    FROM kept QUALIFY cluster < 40),
centroids_0 AS (SELECT cluster, place, x AS c FROM drawn JOIN cells USING (vec_id)),
{", ".join(map(_kmeans_iteration_sql, range(5)))}, {_assignment_sql(5)},
digests AS (
    SELECT cluster, sha256(string_agg(c, ',' ORDER BY place)) AS centroid_sha256
    FROM centroids_5 GROUP BY cluster)
SELECT vec_id, cluster, distance,
       sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia, centroid_sha256
FROM nearest_5 JOIN digests USING (cluster)"""


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster assignments and inertia after five iterations of k-means with k = 40."""

    def cluster_vectors() -> DataFrame:
        vectors = quantise(
            read_table(spark, data_dir, "embeddings"), dimensions=64, scale=256
        )
        clustering = k_means(vectors, k=40, rounds=5, seed=2)
        centroid_csv = F.array_join(F.col("centroid").cast("ARRAY<STRING>"), ",")
        clusters = clustering.clusters.select(
            "cluster",
            F.col("inertia").alias("cluster_inertia"),
            clustering.clusters.agg(F.sum("inertia")).scalar().alias("inertia"),
            F.sha2(centroid_csv, 256).alias("centroid_sha256"),
        )
        joined = clustering.members.join(F.broadcast(clusters), "cluster")
        return joined.select(*clustering.members.columns, *clusters.columns[1:])

    return materialize_steps(spark, cluster_vectors)
