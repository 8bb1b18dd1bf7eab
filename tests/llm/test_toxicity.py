import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelmine.llm import classifier
from reelmine.llm.label_model import fit_label_model
from reelmine.llm.logistic import RIDGE
from reelmine.llm.terms import TermStatistics
from reelmine.llm.texts import plain_words
from reelmine.llm.toxicity import drop_toxic, fit_toxicity_model
from reelmine.llm.voters import (
    COMMON_VOTERS,
    LexiconVoter,
    RegexVoter,
    compute_vote_matrix,
)
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, make_text

LABELS_SCHEMA = "doc_id BIGINT, toxic INT, label STRING"
# All abusive text here is synthetic test data. The slang terms do not appear in any lexicon.
INSULTS = ["idiot", "moron", "loser", "pathetic", "scum", "trash"]
SLANG = [f"grulk{suffix}" for suffix in ("a", "er", "ish", "o", "ung", "y")]


def make_toxic_text(seed, vocabulary, n_words=60):
    rng = random.Random(seed)
    words = make_text(seed, n_words).split()
    for word in rng.sample(vocabulary, 4):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words)


def predict_toxic(spark, model, texts):
    scored = (
        make_documents_df(spark, enumerate(texts))
        .select("doc_id", model.score("text"))
        .collect()
    )
    assert all(0 <= score <= 1 for _, score in scored)
    return [score >= 0.7 for _, score in sorted(scored)]


def test_voters_match_words_stems_and_patterns():
    voters = [
        LexiconVoter("a", ["jerk", "idio*"]),
        LexiconVoter("b", ["jerk"], 2),
        RegexVoter("c", "!{2}"),
    ]
    texts = pa.array(["JERK, jerk!", "jerky", "Idiotic!!", "idi", ""])
    expected = [[1, 1, 0], [0, 0, 0], [1, 0, 1], [0, 0, 0], [0, 0, 0]]
    assert compute_vote_matrix(voters, texts, plain_words(texts)).tolist() == expected


def test_voters_match_phrases_within_documents_and_apply_min_share():
    voters = [
        LexiconVoter("a", ["eat dirt", "dirt"], 2),
        LexiconVoter("b", ["dirt", "dirt*"], min_share=0.3),
    ]
    texts = pa.array(
        ["", "Eat, DIRT!", "go and eat", "dirt is what they eat", "dirt dirty", ""]
    )
    expected = [[0, 0], [1, 1], [0, 0], [0, 0], [0, 1], [0, 0]]
    assert compute_vote_matrix(voters, texts, plain_words(texts)).tolist() == expected


def make_label_scorer():
    return lambda chunk, _: chunk["label"].to_numpy()


def make_training_df(spark, labelled_texts):
    rows = [
        (n, text, float(label), 1.0) for n, (text, label) in enumerate(labelled_texts)
    ]
    return make_df(
        spark, rows, "doc_id BIGINT, text STRING, label DOUBLE, weight DOUBLE"
    )


def test_stems_require_several_words_and_use_longest_common_prefix(spark):
    toxic_words = (
        ["pathetic"] * 30 + ["worthless"] * 30 + ["wortish", "wortle", *SLANG * 4]
    )
    texts = [(f"{word} {make_text(n, 9)}", 1) for n, word in enumerate(toxic_words)]
    training_df = make_training_df(
        spark, texts + [(make_text(n, 30), 0) for n in range(900)]
    )
    terms = {
        row.term
        for row in TermStatistics(training_df, make_label_scorer()).terms().collect()
    }
    assert terms == {"pathetic", "worthless", "grulk*", *SLANG}


def build_dense_features(text, voters, terms):
    words = re.findall(r"\w+", text.lower())
    stems = [f"{word[:n]}*" for word in words for n in (4, 5, 6) if len(word) >= n]
    counts = Counter([*words, *stems, *map(" ".join, zip(words, words[1:]))])
    votes = [bool(re.search(voter.regex, text)) for voter in voters]
    return [*votes, *(min(counts[term], 3) for term in terms), 1]


def fit_dense_model(features, labels, n_voters):
    """Fit reference weights using accelerated projected gradient descent on the full design matrix."""
    n_features = features.shape[1]
    pseudo_rows = np.eye(n_voters + 1, n_features)
    pseudo_rows[n_voters], pseudo_rows[:, -1] = 0, 1
    matrix = np.vstack(
        [features, features * (np.arange(n_features) >= n_voters), pseudo_rows]
    )
    sample_weights = np.r_[np.full(2 * len(labels), 0.5), np.ones(n_voters + 1)]
    labels = np.r_[
        labels, labels, [classifier.LONE_VOTE_LABEL] * n_voters, classifier.PLAIN_LABEL
    ]
    l1_penalties = np.r_[
        np.zeros(n_voters), np.full(n_features - n_voters - 1, classifier.PENALTY), 0
    ]
    lipschitz = np.linalg.norm(matrix.T * sample_weights @ matrix, 2) / 4 + RIDGE
    momentum = 1 - 2 / (np.sqrt(lipschitz / RIDGE) + 1)
    weights = lookahead = np.zeros(n_features)
    for _ in range(5_000):
        residuals = sample_weights * (1 / (1 + np.exp(-matrix @ lookahead)) - labels)
        new_weights = (
            lookahead
            - (residuals @ matrix + l1_penalties + RIDGE * lookahead) / lipschitz
        )
        new_weights[:-1] = np.maximum(new_weights[:-1], 0)
        weights, lookahead = new_weights, new_weights + momentum * (
            new_weights - weights
        )
    return weights


@pytest.mark.parametrize("max_terms", [8192, 12])
def test_scores_match_dense_reference_model(spark, monkeypatch, max_terms):
    monkeypatch.setattr(classifier, "MAX_TERMS", max_terms)
    rng = random.Random(0)
    voters = [RegexVoter("a", "idiot|scum"), RegexVoter("b", "never seen")]
    texts = [
        make_text(n, 20, 60) if n % 4 else make_toxic_text(n, INSULTS + SLANG, 20)
        for n in range(400)
    ]
    labels = [rng.random() if n % 9 == 0 else n % 4 == 0 for n in range(400)]
    terms = [
        *INSULTS,
        *SLANG,
        "grulk*",
        "idio*",
        "w1 w2",
        *(f"w{n}" for n in range(1, 60)),
    ]
    candidates = [(term, rng.random(), 1.0) for term in terms]
    candidates = make_df(
        spark, candidates, "term STRING, evidence DOUBLE, share DOUBLE"
    )
    training_df = make_training_df(spark, zip(texts, labels))
    model = classifier.fit_classifier(
        training_df, make_label_scorer(), voters, candidates, 1_000
    )

    eval_texts = [*texts, *terms, "never seen", ""]
    features = np.array(
        [build_dense_features(text, voters, terms) for text in eval_texts], float
    )
    weights = fit_dense_model(features[: len(texts)], labels, len(voters))
    assert len(model.terms) > 12
    assert model(pa.array(eval_texts)).to_pylist() == pytest.approx(
        1 / (1 + np.exp(-features @ weights)), abs=1e-5
    )


def test_flags_unseen_threats_and_learned_phrases_but_not_benign_text(spark):
    def make_document_text(n):
        if n % 10 == 0:
            return make_toxic_text(n, [*INSULTS, "worthless"])
        return f"{make_text(n, 30)} {'eat gravel' if n % 10 == 1 else 'gravel, eat'} {make_text(-n, 30)}"

    labels = make_df(
        spark, [(n, int(n % 10 < 2)) for n in range(0, 900, 3)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        make_documents_df(spark, [(n, make_document_text(n)) for n in range(900)]),
        labels,
    )
    clean = [
        "Follow the path to the lake.",
        "The book is worth reading.",
        "We flew to Morocco.",
    ]
    clean += ["Smoking can kill you.", "We eat on the gravel."]
    toxic = ["shut up, I hope you die, kill yourself", "Go and eat gravel!"]
    assert predict_toxic(spark, model, clean + toxic) == [False] * len(clean) + [
        True
    ] * len(toxic)


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    recall = [0.8, 0.6, 0.5, 0.7, 0.3]
    false_positive_rates = [0.02, 0.05, 0.01, 0.03, 0.3]
    votes = rng.random((len(y_true), 5)) < np.where(
        y_true[:, None], recall, false_positive_rates
    )
    votes = np.column_stack([votes, votes[:, 1] ^ (rng.random(len(y_true)) < 0.05)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, np.full(len(patterns), np.nan), counts)
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.recall[:5] == pytest.approx(recall, abs=0.03)
    assert model.precision == pytest.approx(
        [y_true[mask].mean() for mask in votes.T], abs=0.03
    )
    assert model.parents[5] == 1 or model.parents[1] == 5
    assert model.correlation[1, 5] > 0.6 and abs(model.correlation[0, 2]) < 0.05
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > 0.95


def test_weak_supervision_learns_out_of_lexicon_words(spark):
    texts = [
        make_toxic_text(n, INSULTS + SLANG[:2]) if n % 5 == 0 else make_text(n, 60)
        for n in range(600)
    ]
    model = fit_toxicity_model(make_documents_df(spark, enumerate(texts)))
    assert len(model.voters) == len(COMMON_VOTERS)
    unseen = [make_toxic_text(1_000, INSULTS), make_text(1_001, 60), "grulka", "plain"]
    assert predict_toxic(spark, model, unseen[:2]) == [True, False]
    slang_score, benign_score = (
        make_documents_df(spark, enumerate(unseen[2:]))
        .select(model.score("text"))
        .collect()
    )
    assert slang_score > benign_score


def test_held_out_accuracy_with_partial_labels(spark, any_corpus_size):
    def make_document_text(n):
        return (
            make_text(n, 60)
            if n % 4
            else make_toxic_text(n, SLANG if n % 8 else INSULTS)
        )

    rows = [
        *((n, make_document_text(n)) for n in range(600)),
        *enumerate(EDGE_CASE_TEXTS, 600),
        (None, "no id"),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(0, 600, 3)]
    labels += [labels[0], (0, 0), (1, None), (None, 1), (9_999, 1)]
    labels = make_df(spark, labels, LABELS_SCHEMA)
    model = fit_toxicity_model(make_documents_df(spark, rows), labels, sample_rows=400)

    unseen = range(1_000, 1_200)
    assert predict_toxic(spark, model, list(map(make_document_text, unseen))) == [
        n % 4 == 0 for n in unseen
    ]
    clean = [(None, text) for text in [*EDGE_CASE_TEXTS * 2, make_text(1, 200_000)]]
    docs_df = make_documents_df(
        spark, [*clean, (None, f"{make_text(2, 200_000)} {make_document_text(4)}")]
    )
    assert_rows(drop_toxic(docs_df, model), make_documents_df(spark, clean).collect())


@pytest.mark.parametrize("ending", ["", " reply{}"], ids=["exact", "near"])
def test_duplicates_of_long_toxic_text_do_not_displace_other_toxic_terms(spark, ending):
    # Synthetic text of random letters whose words and stems exceed the term limit for a single fit.
    rng = random.Random(0)
    long_text = " ".join(
        "".join(rng.choices("bcdfghjklmnpqrstvxz", k=8)) for _ in range(2_500)
    )
    texts = [
        make_text(n, 60) if n % 8 else make_toxic_text(n, SLANG if n % 16 else INSULTS)
        for n in range(800)
    ]
    texts += [f"stupid jerk {long_text}{ending.format(n)}" for n in range(150)]
    labels = make_df(
        spark, [(n, int(n % 8 == 0 or n >= 800)) for n in range(950)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(make_documents_df(spark, enumerate(texts)), labels)
    unseen = [
        make_toxic_text(1_000, INSULTS),
        make_toxic_text(1_001, SLANG),
        texts[-1],
        make_text(1_002, 60),
    ]
    assert predict_toxic(spark, model, unseen) == [True, True, True, False]


def test_empty_training_set_predicts_non_toxic(spark):
    model = fit_toxicity_model(
        make_documents_df(spark, []), make_df(spark, [], LABELS_SCHEMA)
    )
    assert predict_toxic(spark, model, ["idiot", None]) == [False, False]
    assert predict_toxic(spark, model, []) == []
