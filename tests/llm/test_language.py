import math
import random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from reelmine.llm.language import fit_language_models, filter_by_language_confidence
from reelmine.llm.lattice import ForwardBackward, Vocabulary
from tests.helpers import assert_rows, make_df
from tests.llm.corpus import SENTENCEPIECE_MODEL, make_documents_df

LABELLED_SCHEMA = "lang STRING, text STRING"
# Three synthetic languages.
SYLLABLES = {
    "north": "sch ung keit ein ach ö".split(),
    "south": "ción os ñ ado la que".split(),
    "east": "ст ов ни ка ж".split(),
}
PIECES = [b"a", b"b", b"ab", b"ba", b"aba", b"bbbb"]
WORDS = [b"a", b"abab", b"babbbbaba", b"bb"]


def make_language_text(language, seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def test_forward_backward_sums_over_all_segmentations():
    probs = np.random.default_rng(0).random((len(PIECES), 2))
    lattice = ForwardBackward(Vocabulary(PIECES), pa.array(WORDS))
    likelihoods = [
        sum(probs[path].prod(0) for path in enumerate_segmentations(word))
        for word in WORDS
    ]
    assert np.allclose(lattice.log_likelihoods(probs, 100), np.log(likelihoods))

    models = np.array([0, 1, 1, 0])
    weights = np.array([1, 2, 3, 4])
    expected_counts = np.zeros(probs.shape)
    for word, likelihood, model, weight in zip(WORDS, likelihoods, models, weights):
        for path in enumerate_segmentations(word):
            np.add.at(
                expected_counts[:, model],
                path,
                weight * probs[path, model].prod() / likelihood[model],
            )
    assert np.allclose(lattice.expected_uses(probs, models, weights), expected_counts)


def log_forward(word, pieces, probs):
    log_probs = dict(zip(pieces, np.log(probs)))
    log_alpha = [np.zeros(probs.shape[1])]
    for end in range(1, len(word) + 1):
        path_scores = [
            log_alpha[n] + log_probs[word[n:end]]
            for n in range(end)[-50:]
            if word[n:end] in log_probs
        ]
        log_alpha.append(np.logaddexp.reduce(path_scores))
    return log_alpha[-1]


@pytest.mark.parametrize("n_cells", [1, 100_000])
def test_long_words_match_reference_forward_pass(n_cells):
    rng = np.random.default_rng(1)
    pieces = [*PIECES, b"ab" * 20]
    probs = rng.random((len(pieces), 2)) * 1e-4
    words = [
        bytes(rng.choice(list(b"abb"), n).tolist())
        for n in (1, 35, 36, 37, 38, 72, 73, 500)
    ]
    words += [b"ab" * 250, b"b" * 111]
    lattice = ForwardBackward(Vocabulary(pieces), pa.array(words))
    expected = [log_forward(word, pieces, probs) for word in words]
    assert np.allclose(lattice.log_likelihoods(probs, n_cells), expected, rtol=1e-12)

    # A piece's expected count is the derivative of the log likelihood with respect to its log probability.
    counts = lattice.expected_uses(probs, np.ones(len(words), int), np.ones(len(words)))
    for piece_id, perturbation in enumerate(np.exp(1e-6 * np.eye(len(pieces)))):
        perturbed = sum(
            log_forward(word, pieces, probs * perturbation[:, None]) for word in words
        )
        assert counts[piece_id] == pytest.approx(
            [0, (perturbed - sum(expected))[1] / 1e-6], abs=1e-3
        )


def test_score_matches_posterior_under_fitted_models(spark):
    training = [(lang, make_language_text(lang, 0, 50)) for lang in SYLLABLES]
    models = fit_language_models(
        make_df(spark, training, LABELLED_SCHEMA), SENTENCEPIECE_MODEL
    )
    words = ["quela" * 20 + "einach" * 17, "os", "ach"]
    posterior = np.ones(3)
    for word in words:
        log_probs = log_forward(
            f" {word}".encode(), models.pieces, models.probabilities
        )
        posterior *= (
            0.99 * np.exp(log_probs - log_probs.max())
            + 0.01 * np.exp(log_probs - log_probs.max()).mean()
        )
    (prediction,) = (
        make_documents_df(spark, [(1, " ".join(words))])
        .select(models.identify("text"))
        .first()
    )
    assert prediction.score == pytest.approx(
        posterior.max() / posterior.sum(), abs=2e-3
    )


def test_identifies_language_of_unseen_texts(spark, any_corpus_size):
    training = [
        (lang, make_language_text(lang, seed, 30))
        for lang in SYLLABLES
        for seed in range(10)
    ]
    training += [training[0], (None, "no language"), ("north", None), ("mute", "123")]
    models = fit_language_models(
        make_df(spark, training, LABELLED_SCHEMA), SENTENCEPIECE_MODEL
    )
    assert models.languages == sorted(SYLLABLES)
    assert np.allclose(models.probabilities.sum(0), 1)

    cases = [
        (make_language_text(lang, seed, 4), lang)
        for lang in SYLLABLES
        for seed in range(50, 70)
    ]
    cases += [(text, "und") for text in (None, "", " 12 ... 🎮", "́")]
    cases += [
        (make_language_text("south", 1, 5).upper(), "south"),
        (make_language_text("east", 1, 20_000).replace(" ", ""), "east"),
        (
            f"{make_language_text('south', 2, 5_000)} {make_language_text('north', 3, 50_000)}",
            "north",
        ),
    ]
    docs = make_documents_df(spark, ((None, text) for text, _ in cases))
    predictions = docs.select("text", models.identify("text")).collect()
    assert_rows([(text, prediction.lang) for text, prediction in predictions], cases)
    assert all(
        math.isclose(prediction.score, prediction.lang != "und", abs_tol=0.01)
        for _, prediction in predictions
    )

    filtered = filter_by_language_confidence(docs, models)
    assert filtered.columns == docs.columns
    assert_rows(
        filtered.select("text"), [(text,) for text, lang in cases if lang != "und"]
    )


@pytest.mark.parametrize("learned", [["north"], ["north", "south"]])
def test_drops_out_of_distribution_texts(spark, learned):
    training = [
        (lang, make_language_text(lang, seed, 30))
        for lang in learned
        for seed in range(10)
    ]
    models = fit_language_models(
        make_df(spark, training, LABELLED_SCHEMA), SENTENCEPIECE_MODEL
    )
    # Synthetic noise made of random letters.
    rng = random.Random(0)
    noise = " ".join("".join(rng.choices(ascii_lowercase, k=7)) for _ in range(30))
    outliers = [
        noise,
        make_language_text("east", 1, 30),
        "the weather would be brighter without this fog",
    ]
    clean = [
        *(make_language_text(lang, 50, 5) for lang in learned),
        f"{make_language_text('north', 51, 90)} {noise}",
    ]
    # The hex key is dummy test data.
    clean.append(f"{make_language_text('north', 52, 3)} {'d1f2b3' * 7}")
    filtered = filter_by_language_confidence(
        make_documents_df(spark, enumerate([*outliers, *clean])), models
    )
    assert_rows(filtered.select("text"), [(text,) for text in clean])


def test_breaks_language_ties_alphabetically(spark):
    training = make_df(spark, [("b", "same"), ("a", "same")], LABELLED_SCHEMA)
    models = fit_language_models(training, SENTENCEPIECE_MODEL)
    assert_rows(
        make_documents_df(spark, [(1, "same")]).select(models.identify("text")),
        [(("a", 0.5),)],
    )


def test_empty_training_set_predicts_undetermined(spark):
    models = fit_language_models(
        make_df(spark, [], LABELLED_SCHEMA), SENTENCEPIECE_MODEL
    )
    docs = make_documents_df(spark, [(1, "words"), (2, None)])
    assert_rows(docs.select(models.identify("text")), [(("und", 0.0),)] * 2)
    assert_rows(filter_by_language_confidence(docs, models).select("doc_id"), [(1,)])


def test_rejects_too_many_distinct_languages(spark, monkeypatch):
    monkeypatch.setattr("reelmine.llm.language.MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="distinct values"):
        fit_language_models(
            make_df(spark, [("a", "x"), ("b", "y")], LABELLED_SCHEMA),
            SENTENCEPIECE_MODEL,
        )
