import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmine.llm.elias_fano import EliasFano, PackedInts
from reelmine.llm.ngram_layout import UNKNOWN_ID, ShardLayout
from reelmine.llm.ngram_model import DISCOUNTS, NgramModel
from reelmine.llm.ngram_trie import Trie, encode_trie
from tests.helpers import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_text

BEGIN, END = "begin", "end"


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


def extract_trigrams(text):
    words = [BEGIN, BEGIN, *tokens(text)]
    return list(zip(words, words[1:], words[2:]))


class ReferenceKneserNey:
    def __init__(self, texts):
        self.counts = Counter(token for text in texts for token in tokens(text))
        self.total = self.counts.total()
        self.followers = defaultdict(Counter)
        for (u, v, w), n in Counter(
            trigram for text in texts for trigram in extract_trigrams(text)
        ).items():
            self.followers[u, v][w] = n
            self.followers[(v,)][w] += 1

    def chance(self, context, word):
        if not context:
            return (self.counts[word] + 0.5) / (
                self.total + 0.5 * (len(self.counts) + 1)
            )
        backoff_prob = self.chance(context[1:], word)
        next_counts = self.followers.get(context)
        if not next_counts:
            return backoff_prob
        discount = {token: DISCOUNTS[min(n, 3) - 1] for token, n in next_counts.items()}
        return (
            next_counts[word]
            - discount.get(word, 0)
            + sum(discount.values()) * backoff_prob
        ) / next_counts.total()

    def exact_columns(self, text):
        n_known = sum(token in self.counts for token in tokens(text))
        base_score = sum(math.log10(self.chance((), token)) for token in tokens(text))
        return len(tokens(text)), n_known, self.total, base_score

    def score(self, text):
        return sum(
            math.log10(self.chance((u, v), w)) for u, v, w in extract_trigrams(text)
        )


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *(make_text(seed, 80, 60) for seed in [0, *range(20)]),
    "la " * 500,
    "z" * 99,
]
EVAL_TEXTS = [
    *TRAINING_TEXTS,
    *(make_text(seed, 50, 200) for seed in range(100, 110)),
    "never seen before",
]


@pytest.mark.parametrize(
    "length, largest", [(0, 1), (1, 1), (500, 30), (500, 10**4), (99, 2**45)]
)
def test_elias_fano_indexing_and_search_match_numpy(length, largest):
    rng = np.random.default_rng(length)
    values = np.sort((largest * rng.random(length) ** 4).astype(np.int64))
    encoded = EliasFano.encode(values)
    sequence = EliasFano(encoded)
    assert sequence[np.arange(length)].tolist() == values.tolist()
    queries = np.concatenate([values, values + 1, rng.integers(0, 2 * largest, 300)])
    positions, is_match = sequence.successor(queries)
    assert positions.tolist() == np.searchsorted(values, queries).tolist()
    assert is_match.tolist() == np.isin(queries, values).tolist()
    begin, end = length // 4, length // 2
    bounded_positions, is_match = sequence.successor(queries, begin, end)
    assert bounded_positions.tolist() == positions.clip(begin, end).tolist()
    assert is_match.tolist() == np.isin(queries, values[begin:end]).tolist()
    unbatched_positions = [
        sequence.successor(value)[0].item() for value in queries[:, None]
    ]
    assert unbatched_positions == positions.tolist()
    assert [
        sequence[np.array([index])].item() for index in range(length)
    ] == values.tolist()
    assert 64 * (len(encoded) - 7) <= length * (
        2 + math.log2(1 + largest / max(1, length))
    )


@pytest.mark.parametrize("width", [0, 1, 10, 56])
def test_packed_integers_round_trip(width):
    values = np.random.default_rng(width).integers(0, 1 << width, 200)
    assert (
        PackedInts(PackedInts.encode(values, width))[np.arange(200)].tolist()
        == values.tolist()
    )


@pytest.mark.parametrize("bits", [10, 24])
def test_scores_match_kneser_ney_within_quantisation_error(
    spark, tmp_path, any_corpus_size, bits
):
    NgramModel.fit(
        make_documents_df(spark, enumerate(TRAINING_TEXTS)), str(tmp_path), bits=bits
    )
    scored = (
        NgramModel(spark, str(tmp_path))
        .score(make_documents_df(spark, enumerate(EVAL_TEXTS)))
        .collect()
    )
    reference = ReferenceKneserNey(TRAINING_TEXTS)
    expected = [
        (doc_id, *reference.exact_columns(text))
        for doc_id, text in enumerate(EVAL_TEXTS)
    ]
    assert_rows([row[:5] for row in scored], expected)
    for row in scored:
        tolerance = row.n_tokens * (16 / 2**bits + 1e-6)
        assert row.score == pytest.approx(
            reference.score(EVAL_TEXTS[row.doc_id]), abs=tolerance
        )


@pytest.mark.parametrize("n_ids", [1, 50])
def test_rare_words_keep_distinct_contexts(
    spark, tmp_path, any_corpus_size, monkeypatch, n_ids
):
    monkeypatch.setattr("reelmine.llm.ngram_layout.TABLED_IDS", n_ids)
    training = [
        *TRAINING_TEXTS,
        *(" ".join(f"r{n}x{m} la" for m in range(100)) for n in range(20)),
    ]
    texts = [*training, *EVAL_TEXTS, " ".join(f"unseen{n} la" for n in range(500))]
    model = NgramModel.fit(
        make_documents_df(spark, enumerate(training)), str(tmp_path), bits=24
    )
    scored = model.score(make_documents_df(spark, enumerate(texts))).collect()
    reference = ReferenceKneserNey(training)
    assert len(scored) == len(texts)
    for row in scored:
        assert row.score == pytest.approx(
            reference.score(texts[row.doc_id]), abs=row.n_tokens * 2e-6
        )


def test_fit_and_score_trains_on_subset_and_scores_all_rows(
    spark, tmp_path, any_corpus_size
):
    is_training = F.when(F.col("doc_id") < len(TRAINING_TEXTS), True)
    docs = make_documents_df(spark, enumerate(EVAL_TEXTS))
    scored = NgramModel.fit_and_score(
        docs, is_training, str(tmp_path), bits=24
    ).collect()
    reference = ReferenceKneserNey(TRAINING_TEXTS)
    for row in scored:
        assert row.score == pytest.approx(
            reference.score(EVAL_TEXTS[row.doc_id]), abs=row.n_tokens * 2e-6
        )
    assert_rows(NgramModel(spark, str(tmp_path)).score(docs), scored)


@pytest.mark.parametrize("wave_tokens", [1, 70, 333, 10**6])
def test_batches_cover_all_words_with_disjoint_shards(wave_tokens):
    tiers = pa.table(
        {"n": [500, 90, 40, 7, 1], "n_words": [1, 2, 1, 9, 200]}
    ).to_pylist()
    sizes = {
        "n_texts": 40,
        "n_buckets": 1,
        "shard_tokens": 30,
        "wave_tokens": wave_tokens,
    }
    layout = ShardLayout(pa.Table.from_pylist([{"tiers": tiers} | sizes]))
    batches = layout.waves()
    assert [word_id for batch in batches for word_id in batch] == list(
        range(UNKNOWN_ID + 1, layout.n_ids)
    )
    assert (len(batches) > 1) == (wave_tokens < layout.n_tokens)
    spans = [layout.spans(np.array(batch)) for batch in batches]
    for (shard_starts, n_shards), (next_shard_starts, _) in zip(spans, spans[1:]):
        assert (shard_starts + n_shards).max() <= next_shard_starts.min()


def test_trie_log_gains_are_independent_of_id_width():
    rng = np.random.default_rng(0)
    training_trigrams, query_trigrams = rng.integers(2, 12, (2, 3, 400))

    def compute_log_gains(id_scale):
        trigram_counts = [(training_trigrams * id_scale, np.ones(400, np.int64))]
        trie = Trie(
            encode_trie(trigram_counts, lambda ids: ids / id_scale / 65, DISCOUNTS, 24)
        )
        return trie.log_gains(
            query_trigrams * id_scale, np.zeros_like, np.zeros(400, bool)
        ).tolist()

    assert compute_log_gains(2**33) == compute_log_gains(1)


def test_rare_words_keep_exact_counts(spark, tmp_path, beyond_limits, monkeypatch):
    monkeypatch.setattr("reelmine.llm.ngram_layout.TABLED_IDS", 50)
    texts = [*EVAL_TEXTS, make_text(7, 200_000)]
    model = NgramModel.fit(
        make_documents_df(spark, enumerate(TRAINING_TEXTS)), str(tmp_path)
    )
    scored = {
        row.doc_id: row
        for row in model.score(make_documents_df(spark, enumerate(texts))).collect()
    }
    reference = ReferenceKneserNey(TRAINING_TEXTS)
    expected = [
        (doc_id, *reference.exact_columns(text)) for doc_id, text in enumerate(texts)
    ]
    assert_rows([row[:5] for row in scored.values()], expected)
    training_rows = [scored[len(EDGE_CASE_TEXTS) + i] for i in range(20)]
    assert all(row.base_score < row.score < 0 for row in training_rows)


def test_empty_tables_and_duplicate_doc_ids(spark, tmp_path):
    model = NgramModel.fit(make_documents_df(spark, []), str(tmp_path))
    assert_rows(model.score(make_documents_df(spark, [])), [])
    scored = model.score(make_documents_df(spark, [(None, "a b"), (1, "c"), (1, "c")]))
    assert_rows(scored, [(None, 3, 0, 0, 0.0, 0.0, 1.0), (1, 4, 0, 0, 0.0, 0.0, 1.0)])
