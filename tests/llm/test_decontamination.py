import random

import numpy as np
import pytest

from reelmine.llm import decontamination
from reelmine.llm.alignment import align
from reelmine.llm.decontamination import (
    ContaminationRule,
    score_contamination,
    drop_contaminated,
    find_leaks,
)
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_text

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING, score STRING"
# Synthetic benchmark items.
QUESTION = [f"q{i}" for i in range(20)]
ESSAY = [f"e{i}" for i in range(300)]
BENCHMARK_ITEMS = [
    (1, " ".join(QUESTION)),
    (1, " ".join(QUESTION)),
    (2, " ".join(ESSAY)),
    (3, "Wer schrieb „Faust“ zuerst?"),
    (4, "Quux zorblat"),
    (5, None),
    (None, ""),
]


def local_alignment_score(item, passage):
    table = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = table[i, j] + (2 if item[i] == passage[j] else -1)
        table[i + 1, j + 1] = max(0, diagonal, table[i, j + 1] - 1, table[i + 1, j] - 1)
    return table.max()


def test_alignment_matches_reference_smith_waterman():
    rng = np.random.default_rng(0)
    items = rng.integers(0, 6, (150, 9))
    passages = rng.integers(2, 12, (150, 31))
    for item, passage, score, start, end in zip(
        items, passages, *align(items, passages)
    ):
        assert score == local_alignment_score(item, passage)
        assert score == local_alignment_score(item, passage[start:end])
        assert score == 0 or local_alignment_score(item, passage[: end - 1]) < score


def find_leaks_brute_force(texts, items):
    """Align every full text with every benchmark item. Both arguments map IDs to word lists."""
    word_ids = {}
    encoded = [
        {
            key: [word_ids.setdefault(word, len(word_ids)) for word in tokens]
            for key, tokens in corpus.items()
        }
        for corpus in (texts, items)
    ]
    max_length = max(map(len, items.values()))
    matrix = np.array(
        [ids + [-1] * (max_length - len(ids)) for ids in encoded[1].values()]
    )
    return {
        (doc_id, item_id): score
        for doc_id, words in encoded[0].items()
        for item_id, score in zip(
            items, align(matrix, np.tile(words, (len(items), 1)))[0].tolist()
        )
        if score >= min(26, max(len(items[item_id]), 2 * min(6, len(items[item_id]))))
    }


def embed_in_text(words, offset):
    return f"{make_text(offset, offset)} {' '.join(words)} {make_text(0, 30)}"


def test_finds_leaks_with_scores_and_positions(spark, any_corpus_size):
    reworded = [
        "other" if position % 5 == 2 else word for position, word in enumerate(QUESTION)
    ]
    spliced = [*QUESTION[:6], "well", "then", *QUESTION[6:12], *QUESTION[13:]]
    contaminated = [
        (1, embed_in_text(QUESTION, 250)),
        (2, embed_in_text([f"{word.upper()},\n" for word in QUESTION], 100_000)),
        (3, embed_in_text(reworded, 120)),
        (4, embed_in_text(spliced, 7)),
        (5, embed_in_text(ESSAY[55:70], 9)),
        (None, "wer schrieb faust zuerst"),
    ]
    clean = [
        embed_in_text(QUESTION[:5], 9),
        embed_in_text(QUESTION[::-1], 9),
        "wer schrieb faust",
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents_df(
        spark, [*contaminated, contaminated[0], *enumerate(clean, 10)]
    )
    assert_rows(
        find_leaks(docs, make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)),
        [
            (1, 1, 40, 1.0, 250, 20),
            (2, 1, 40, 1.0, 100_000, 20),
            (3, 1, 28, 0.7, 120, 20),
            (4, 1, 35, 0.875, 7, 21),
            (5, 2, 30, 30 / 128, 9, 15),
            (None, 3, 8, 1.0, 0, 4),
        ],
    )


def test_finds_leak_whose_only_intact_trigram_is_common(spark):
    edit_positions = {3, 6, 9, 12, 15, 18}
    edited = [
        "other" if position in edit_positions else word
        for position, word in enumerate(QUESTION)
    ]
    common_trigram_rows = [
        (doc_id, embed_in_text(QUESTION[:3], doc_id)) for doc_id in range(1, 30)
    ]
    docs = make_documents_df(
        spark, [(0, embed_in_text(edited, 5)), *common_trigram_rows]
    )
    leaks = find_leaks(docs, make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)).select(
        "doc_id", "item_id", "score"
    )
    assert_rows(leaks, [(0, 1, int(local_alignment_score(QUESTION, edited)))])


EDITS = {
    "a third at random": lambda rng, _, word: rng.choice(
        [[word]] * 6 + [[], ["x"], [word, "x"]]
    ),
    "every third changed": lambda _, position, word: (
        ["x"] if position % 3 == 2 else [word]
    ),
    "every third left out": lambda _, position, word: (
        [] if position % 3 == 2 else [word]
    ),
    "one added after two": lambda _, position, word: (
        [word, "x"] if position % 2 else [word]
    ),
}


@pytest.mark.parametrize("rare_uses", [32, 0], ids=["rare_pairs", "no_pair_is_rare"])
def test_recall_against_brute_force_alignment(spark, monkeypatch, rare_uses):
    monkeypatch.setattr("reelmine.llm.seeds.RARE_USES", rare_uses)
    rng, texts = random.Random(0), {}
    items = {
        item_id: make_text(-1 - item_id, rng.randrange(15, 60)).split()
        for item_id in range(60)
    }
    for edit_index, edit in enumerate(EDITS.values()):
        for item_id, item in items.items():
            edited = [
                token
                for position, word in enumerate(item)
                for token in edit(rng, position, word)
            ]
            texts[100 * edit_index + item_id] = embed_in_text(
                edited, rng.randrange(200)
            ).split()
    docs = make_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in texts.items()]
    )
    benchmark = make_df(
        spark,
        [(key, " ".join(words)) for key, words in items.items()],
        BENCHMARK_SCHEMA,
    )
    actual = {row[:2]: row.score for row in find_leaks(docs, benchmark).collect()}
    expected = find_leaks_brute_force(texts, items)
    assert actual.items() <= expected.items()
    for edit_index, name in enumerate(EDITS):
        hits = [pair in actual for pair in expected if pair[0] // 100 == edit_index]
        assert len(hits) > 40 and np.mean(hits) >= 0.97, name


@pytest.mark.parametrize(
    "phrase", ["of the following", "which one of the following is not true"]
)
def test_phrase_shared_by_all_texts_adds_no_candidate_pairs(spark, phrase):
    def make_text_with_phrase(prefix, index):
        unique_words = [f"{prefix}{index}x{position}" for position in range(30)]
        return " ".join([*unique_words[:15], phrase, *unique_words[15:]])

    for n_items in (50, 100):
        items = [(i, make_text_with_phrase("item", i)) for i in range(n_items)]
        rows = [
            (i, make_text_with_phrase("doc", i)) for i in range(2 * n_items)
        ] + items[::10]
        parts = decontamination._parts(
            make_df(spark, items, BENCHMARK_SCHEMA), ContaminationRule()
        )
        pairs = decontamination._candidates(
            make_documents_df(spark, rows), parts, ContaminationRule()
        )
        assert pairs.count() == n_items // 10


def test_finds_edited_leak_repeated_across_many_documents(spark):
    edited = [
        "other" if position % 3 == 2 else word for position, word in enumerate(QUESTION)
    ]
    docs = make_documents_df(
        spark, [(doc_id, embed_in_text(edited, doc_id)) for doc_id in range(200)]
    )
    assert (
        find_leaks(docs, make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)).count()
        == 200
    )


def test_finds_short_items_and_items_without_whitespace(spark, any_corpus_size):
    chinese = "下列哪一项是光合作用在叶绿体中产生的主要产物？"
    items = [
        (1, chinese),
        (2, "Quux zorblat"),
        (3, "Xyzzy!"),
        (4, "ดวงอาทิตย์ขึ้นทางทิศใด"),
    ]
    rows = [
        (1, chinese),
        (2, f"今天天气很好。{chinese.replace('哪一项', '哪个')}答案是氧气。"),
        (3, embed_in_text(["QUUX,", "zorblat"], 300)),
        (4, embed_in_text(["xyzzy"], 5)),
        (5, f"คำถาม{items[3][1]}ครับ"),
        (6, "下列哪一项是正确的？ quux and zorblat, zorblat quux, xyzzyx ดวงอาทิตย์"),
    ]
    rows += [(7, f"{i} xyzzy") for i in range(50)]
    leaks = find_leaks(
        make_documents_df(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA)
    )
    expected = [(1, 1), (2, 1), (3, 2), (4, 3), (5, 4), *[(7, 3)] * 50]
    assert_rows(leaks.select("doc_id", "item_id"), expected)


def test_breaks_score_ties_by_smallest_item_id(spark):
    items = [
        (9, " ".join(QUESTION)),
        (7, " ".join(ESSAY[:20])),
        (8, " ".join(QUESTION)),
    ]
    docs = make_documents_df(
        spark,
        [(1, embed_in_text(QUESTION + ESSAY[:20], 9)), (2, embed_in_text(QUESTION, 9))],
    )
    report = score_contamination(docs, make_df(spark, items, BENCHMARK_SCHEMA))
    assert_rows(report, [(1, True, 3, 7, 40, 1.0), (2, True, 2, 8, 40, 1.0)])


def test_finds_item_present_in_most_documents(spark):
    rows = [
        (doc_id, embed_in_text(QUESTION * (doc_id % 4 > 0), doc_id))
        for doc_id in range(60)
    ]
    rows += [rows[1], (None, None)]
    report = score_contamination(
        make_documents_df(spark, rows),
        make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
    )
    contaminated = (True, 1, 1, 40, 1.0)
    clean = (False, 0, None, 0, 0.0)
    assert_rows(
        report,
        [
            (doc_id, *(contaminated if doc_id and doc_id % 4 else clean))
            for doc_id, _ in rows
        ],
    )


def test_drops_contaminated_rows_by_text_not_doc_id(spark):
    clean = [(1, make_text(1, 50)), (1, make_text(1, 50)), (None, None)]
    docs = make_documents_df(
        spark,
        [*clean, (1, embed_in_text(QUESTION, 5)), (None, embed_in_text(ESSAY, 5))],
    )
    decontaminated = drop_contaminated(
        docs, make_df(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    assert_rows(decontaminated, make_documents_df(spark, clean).collect())


@pytest.mark.parametrize(
    "rows, items", [([], BENCHMARK_ITEMS), ([(1, " ".join(QUESTION))], [])]
)
def test_empty_tables(spark, rows, items):
    assert_rows(
        find_leaks(
            make_documents_df(spark, rows), make_df(spark, items, BENCHMARK_SCHEMA)
        ),
        [],
    )
