import json
import random
import time
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from reelmine.llm.prefix_counts import (
    max_chars_within_budget,
    prefix_token_counts,
    tokens_in_prefix,
    total_tokens,
    truncate,
)
from tests.helpers import assert_rows
from tests.llm.corpus import (
    BYTE_TOKENIZER,
    EDGE_CASE_TEXTS,
    WORD_TOKENIZER,
    make_documents_df,
    make_text,
    make_fuzz_texts,
    get_tokenizer_path,
)

parametrize_tokenizers = pytest.mark.parametrize(
    "tokenizer_file", [WORD_TOKENIZER, BYTE_TOKENIZER]
)


def make_token_counter(tokenizer_file):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def make_counts_df(spark, texts, tokenizer_file):
    counts = prefix_token_counts("text", tokenizer_file).alias("counts")
    return make_documents_df(spark, enumerate(texts)).select("text", counts)


@parametrize_tokenizers
def test_counts_match_tokenizing_each_prefix(spark, any_corpus_size, tokenizer_file):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *make_fuzz_texts(2, 1_500),
        "İ̖x",
        "unbelievabilities" * 9,
    ]
    count_tokens = make_token_counter(tokenizer_file)
    rows = make_counts_df(spark, texts, tokenizer_file).collect()
    assert len(rows) == len(texts)
    for text, counts in rows:
        text = text or ""
        assert counts == [
            count_tokens(text[:length]) for length in range(len(text) + 1)
        ], ascii(text)


@parametrize_tokenizers
def test_very_long_texts_and_words(spark, tokenizer_file):
    texts = [
        make_text(3, 50_000),
        "ab" * 30_000,
        "é" * 8_000,
        "\n" * 30_000,
        "a" + "́" * 8_000,
    ]
    count_tokens = make_token_counter(tokenizer_file)
    for text, counts in make_counts_df(spark, texts, tokenizer_file).collect():
        for length in (1, 4_000, 4_001, len(text)):
            assert counts[length] == count_tokens(text[:length])


# Diacritics from many combining classes, including decomposable ones, plus non-Latin marks.
COMBINING_MARKS = [
    *map(chr, range(0x300, 0x34F)),
    *"\u0f73\u094d\u093c\u0e48\u0e38\u064e\u0651\u3099",
]


def test_prefix_counts_in_long_combining_mark_sequences(spark):
    rng = random.Random(3)
    count_tokens = make_token_counter(WORD_TOKENIZER)
    texts = []
    for _ in range(120):
        marks = rng.sample([*COMBINING_MARKS, "\u1ac1"], rng.choice([1, 2, 3, 40]))
        bases = rng.choices(
            ["", "a", "Hello", "İ", "ᾳ", "?!", "it'", "7", " ", "か", "क"], k=3
        )
        runs = ("".join(rng.choices(marks, k=rng.randrange(45))) for _ in bases)
        texts.append("".join(base + run for base, run in zip(bases, runs)))
    for text, counts in make_counts_df(spark, texts, WORD_TOKENIZER).collect():
        assert counts == [
            count_tokens(text[:length]) for length in range(len(text) + 1)
        ], ascii(text)


def test_counts_50k_combining_marks_within_time_limit(spark):
    text = "a" + "".join(random.Random(4).choices(COMBINING_MARKS, k=50_000))
    count_tokens = make_token_counter(WORD_TOKENIZER)
    start_time = time.perf_counter()
    counts = make_counts_df(spark, [text], WORD_TOKENIZER).first().counts
    assert time.perf_counter() - start_time < 60
    assert all(
        counts[length] == count_tokens(text[:length])
        for length in (999, 25_000, 50_000, 50_001)
    )


def test_count_lookups_and_truncation_to_token_budget(spark):
    texts = ["It is unquestionably international", "Hi", "", None]
    count_tokens = make_token_counter(WORD_TOKENIZER)
    result_df = make_counts_df(spark, texts, WORD_TOKENIZER).select(
        total_tokens("counts"),
        tokens_in_prefix("counts", 9),
        max_chars_within_budget("counts", -1),
        *(truncate("text", "counts", budget) for budget in range(8)),
    )
    expected = []
    for text in (text or "" for text in texts):
        prefixes = [text[:length] for length in range(len(text) + 1)]
        longest = [
            max(p for p in prefixes if count_tokens(p) <= budget) for budget in range(8)
        ]
        expected.append((count_tokens(text), count_tokens(text[:9]), None, *longest))
    assert_rows(result_df, expected)


def test_empty_input(spark):
    assert_rows(make_counts_df(spark, [], WORD_TOKENIZER), [])


def test_rejects_tokenizer_without_whitespace_splitting(spark, tmp_path):
    config = json.loads(Path(get_tokenizer_path(BYTE_TOKENIZER)).read_text()) | {
        "pre_tokenizer": None
    }
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="splits at spaces"):
        prefix_token_counts("text", f"{tmp_path}/unsplit.json")
