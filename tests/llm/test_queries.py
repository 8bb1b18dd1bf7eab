"""Check the named queries against independent reference results on the sample tables."""

import hashlib
import os
import re
import struct
import zlib
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from statistics import mean

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelmine.llm import queries
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import (
    BYTE_TOKENIZER,
    CONFLICTING_COLUMNS,
    SENTENCEPIECE_MODEL,
    WORD_TOKENIZER,
    get_tokenizer_path,
)
from tests.llm.test_decontamination import find_leaks_brute_force
from tests.llm.test_jaccard_join import compare_all_pairs
from tests.llm.test_ngram_model import ReferenceKneserNey
from tests.llm.test_packing import (
    count_valid_sequences,
    expected_pieces,
    reference_best_fit,
)
from tests.llm.test_prefix_counts import make_token_counter
from tests.llm.test_token_store import expected_store

QUERIES = [
    queries.near_duplicate_groups,
    queries.trigram_scores,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.document_languages,
    queries.stored_token_ids,
    queries.nearest_vectors,
    queries.document_shards,
    queries.token_counts,
    queries.piece_round_trips,
    queries.packed_pieces,
    queries.source_divergence,
    queries.vector_clusters,
]


@pytest.fixture(scope="module")
def results(spark, data_dir):
    with ThreadPoolExecutor(3) as pool:
        return dict(
            zip(
                QUERIES,
                pool.map(lambda query: query(spark, data_dir).collect(), QUERIES),
            )
        )


@pytest.fixture(scope="module")
def column(data_dir):
    def read_column_by_id(table, column_name):
        rows = pq.read_table(f"{data_dir}/{table}.parquet")
        return dict(sorted(zip(rows[0].to_pylist(), rows[column_name].to_pylist())))

    return read_column_by_id


@pytest.fixture(scope="module")
def texts(column):
    return {doc_id: text or "" for doc_id, text in column("documents", "text").items()}


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def assert_folds(rows, texts, n_folds, held_out_fold):
    expected = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % n_folds == held_out_fold)
        for doc_id in texts
    ]
    assert_rows([(row.doc_id, row.held_out) for row in rows], expected)


def test_stored_token_ids(results, texts):
    store = expected_store(list(texts.items()), BYTE_TOKENIZER)
    expected = [(*row[:3], zlib.crc32(pack_token_ids(row[3]))) for row in store]
    assert_rows(results[queries.stored_token_ids], expected)


def test_near_duplicate_groups(results, texts):
    groups, _ = compare_all_pairs(texts.items(), 4, 0.85)
    assert_rows(results[queries.near_duplicate_groups], groups)


def test_trigram_scores(results, texts):
    rows = results[queries.trigram_scores]
    assert_folds(rows, texts, 5, 1)
    reference = ReferenceKneserNey(
        [texts[row.doc_id] for row in rows if not row.held_out]
    )
    assert_rows(
        [row[2:6] for row in rows],
        [reference.exact_columns(text) for text in texts.values()],
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_benchmark_contamination(results, texts, column):
    def tokenize(texts_by_id):
        words_by_id = {
            key: re.findall(r"[^\W_]+", text.lower())
            for key, text in texts_by_id.items()
        }
        return {key: words for key, words in words_by_id.items() if words}

    leaks = find_leaks_brute_force(
        tokenize(texts), tokenize(column("benchmark", "text"))
    )
    matches = defaultdict(list)
    for (doc_id, item_id), score in leaks.items():
        matches[doc_id].append((-score, item_id))
    expected = []
    for doc_id in texts:
        neg_score, item_id = min(matches[doc_id], default=(0, None))
        expected.append(
            (doc_id, neg_score < 0, len(matches[doc_id]), item_id, -neg_score)
        )
    assert any(row[1] for row in expected)
    assert_rows([row[:5] for row in results[queries.benchmark_contamination]], expected)


@pytest.mark.parametrize(
    "query, table, statement",
    [
        (queries.nearest_vectors, "embeddings", queries.NEAREST_VECTORS_SQL),
        (queries.vector_clusters, "embeddings", queries.VECTOR_CLUSTERS_SQL),
        (queries.source_divergence, "documents", queries.SOURCE_DIVERGENCE_SQL),
    ],
    ids=["nearest_vectors", "vector_clusters", "source_divergence"],
)
def test_query_matches_reference_sql(results, data_dir, query, table, statement):
    conn = duckdb.connect()
    conn.register(table, pq.read_table(f"{data_dir}/{table}.parquet"))
    assert results[query]
    assert_rows(results[query], conn.sql(statement).fetchall())


def test_packed_pieces(results, texts):
    rows = results[queries.packed_pieces]
    pieces = expected_pieces(texts.items(), 2048)
    assert_rows(
        [row[:5] for row in rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    reference_count = reference_best_fit([row.length for row in rows], 2048)
    assert count_valid_sequences(rows, 2048) <= 1.001 * reference_count


def test_document_shards(results, texts):
    rows = results[queries.document_shards]
    slots_by_shard = defaultdict(list)
    contents = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(content) + 8, zlib.crc32(content), "key")
        for doc_id, content in contents.items()
    ]
    assert_rows([row[:4] for row in rows], expected)
    for row in rows:
        assert 0 <= row.shard < 24 and row.grown_shard in (row.shard, 24)
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_toxicity_scores(results, texts, column):
    rows = results[queries.toxicity_scores]
    labels = column("labels", "toxic")
    assert_folds(rows, texts, 3, 1)
    assert all(row.predicted == (row.score >= 0.7) for row in rows)
    eval_rows = [
        row for row in rows if row.held_out and labels.get(row.doc_id) is not None
    ]
    assert mean(row.predicted == labels[row.doc_id] for row in eval_rows) >= 0.9


def test_toxicity_held_out_recall_and_precision_with_sufficient_labels(spark):
    dataset_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores_df = queries.toxicity_scores(spark, dataset_dir).filter("held_out")
    eval_rows = scores_df.join(
        queries.read_table(spark, dataset_dir, "labels"), "doc_id"
    ).collect()
    assert mean(row.predicted for row in eval_rows if row.toxic) >= 0.9
    assert mean(row.toxic for row in eval_rows if row.predicted) >= 0.95


def test_token_counts(results, texts):
    count_tokens = make_token_counter(WORD_TOKENIZER)
    rows = results[queries.token_counts]
    expected = [
        (doc_id, len(text.encode()), count_tokens(text), count_tokens(text) > 2048)
        for doc_id, text in texts.items()
    ]
    assert_rows([row[:4] for row in rows], expected)
    for row in rows:
        assert (
            not row.over_limit
            or count_tokens(texts[row.doc_id][: row.chars_within_limit]) <= 2048
        )


def test_piece_round_trips(results, texts):
    processor = SentencePieceProcessor(get_tokenizer_path(SENTENCEPIECE_MODEL))
    expected = []
    for doc_id, text in texts.items():
        ids = processor.encode(text, add_bos=True, add_eos=True)
        digests = (
            hashlib.sha256(data)
            for data in (pack_token_ids(ids), processor.decode(ids).encode())
        )
        expected.append((doc_id, len(ids), *(digest.hexdigest() for digest in digests)))
    assert_rows([row[:4] for row in results[queries.piece_round_trips]], expected)


def test_document_languages(results, texts, column):
    rows = results[queries.document_languages]
    languages = column("documents", "lang")
    assert_folds(rows, texts, 4, 2)
    assert (
        mean(row.lang_pred == languages[row.doc_id] for row in rows if row.held_out)
        >= 0.93
    )


def test_queries_handle_null_and_blank_inputs(spark, tmp_path):
    tables = {
        "documents": (
            "doc_id LONG, text STRING, lang STRING",
            [(1, None, None), (None, "", "x")],
        ),
        "labels": ("doc_id BIGINT, toxic INT", [(1, 1), (1, None), (None, 0)]),
        "benchmark": ("item_id BIGINT, text STRING", [(None, None), (1, " ")]),
        "embeddings": (
            "vec_id BIGINT, embedding ARRAY<FLOAT>",
            [(0, []), (20, []), (None, None)],
        ),
    }
    extra_cols = [
        F.lit("kept").alias(name)
        for name in (*CONFLICTING_COLUMNS, "held_out", "counts")
    ]
    for name, (schema, rows) in tables.items():
        make_df(spark, rows, schema).select("*", *extra_cols).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    with ThreadPoolExecutor(3) as pool:
        counts = list(
            pool.map(lambda query: len(query(spark, str(tmp_path)).collect()), QUERIES)
        )
    empty_result_queries = (queries.source_divergence, queries.vector_clusters)
    assert counts == [0 if query in empty_result_queries else 2 for query in QUERIES]
