"""Language identification using unigram models marginalised over all segmentations.

Each language has its own distribution over the pieces of one fixed, pretrained vocabulary. A word's
likelihood is summed over all of its segmentations, so no language is penalised by a segmentation
that favours another. The probabilities are fitted by expectation-maximisation on the word counts
of all labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.llm.arrays import (
    from_binary,
    offsets_to_row_indices,
    value_counts,
    to_binary,
)
from reelmine.llm.lattice import ForwardBackward, Vocabulary
from reelmine.llm.piece_model import NORMAL, PieceModel
from reelmine.llm.steps import passing_steps
from reelmine.llm.texts import map_chunks, map_text_column, plain_words, sanitize_text
from reelmine.llm.tokenizer_files import read_tokenizer_file
from reelmine.llm.workers import WorkerSingleton, WordCache
from reelmine.plans.memory import with_memory_release
from reelmine.plans.skew import parallelism
from reelmine.plans.staging import stage

UNDETERMINED = "und"
# The model is a broadcast (pieces, languages) matrix, so the number of languages is capped.
MAX_LANGUAGES = 500
# Fraction of each model's probability mass that is spread uniformly over all pieces.
SMOOTHING = 0.01
# Fraction of a text's words that may come from any language. Limits the influence of a single word.
FOREIGN_FRACTION = 0.01
# Size of one forward pass, in word bytes times languages.
LATTICE_CELLS = 600_000

_LETTERS_AND_MARKS = "LM"
_RANDOM_BYTES = b" abcdefghijklmnopqrstuvwxyz"
# Keys and checksums split into many runs of random letters, which would dominate a short text.
_ALPHANUMERIC_ID_PATTERN = r"\b(?=[A-Za-z_]*+\d)\w{20,}"


def _pieces(model_file: str) -> list[bytes]:
    """Load the pieces that can occur in lowercase text, plus single bytes as a fallback."""
    model_pieces = PieceModel.parse(read_tokenizer_file(model_file)).of_kind(NORMAL)
    lowercase_pieces = {
        piece for piece in model_pieces if piece.decode() == piece.decode().lower()
    }
    single_bytes = {bytes([byte]) for byte in range(256)}
    return sorted(piece for piece in lowercase_pieces | single_bytes if 0 not in piece)


def _prepend_space(words: pa.Array) -> pa.Array:
    data, offsets = from_binary(words)
    return to_binary(
        np.insert(data, offsets[:-1], ord(" ")), offsets + np.arange(len(offsets))
    )


class _LanguageScorer:
    def __init__(
        self, languages: list[str], pieces: list[bytes], probabilities: np.ndarray
    ):
        self._names = pa.array([*languages, UNDETERMINED])
        self._vocabulary = Vocabulary(pieces)
        self._probabilities = probabilities
        self._memo = WordCache()

    def _log_odds(self, words: pa.Array) -> pa.Array:
        """Return each word's log-likelihood per language, relative to its most likely language."""
        log_probs = np.empty((len(words), self._probabilities.shape[1]))
        n_bytes = 1 + LATTICE_CELLS // log_probs.shape[1]
        for rows, lattice in ForwardBackward.batches(
            self._vocabulary, _prepend_space(words), n_bytes
        ):
            log_probs[rows] = lattice.log_likelihoods(
                self._probabilities, LATTICE_CELLS
            )
        ratios = np.exp(log_probs - log_probs.max(1, keepdims=True))
        mixture = (1 - FOREIGN_FRACTION) * ratios + FOREIGN_FRACTION * ratios.mean(
            1, keepdims=True
        )
        rows = mixture.shape[1] * np.arange(len(words) + 1)
        return to_binary(np.log(mixture).astype(np.float16).ravel(), rows)

    def __call__(self, texts: pa.Array) -> pa.Array:
        n_languages = self._probabilities.shape[1]
        lang_ids = np.full(len(texts), n_languages)
        scores = np.zeros(len(texts))
        if n_languages:
            words = plain_words(texts, _LETTERS_AND_MARKS)
            packed = self._memo.results(words.distinct, self._log_odds)
            log_odds = from_binary(packed, np.float16)[0]
            rows = offsets_to_row_indices(words.offsets)
            totals = np.column_stack(
                [
                    np.bincount(
                        rows, lang_log_odds.astype(float)[words.codes], len(texts)
                    )
                    for lang_log_odds in log_odds.reshape(-1, n_languages).T
                ]
            )
            has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(False)
            posterior = 1 / np.exp(totals - totals.max(1, keepdims=True)).sum(1)
            lang_ids = np.where(has_letter, totals.argmax(1), lang_ids)
            scores = posterior * has_letter
        return pa.StructArray.from_arrays(
            [self._names.take(lang_ids), scores], ["lang", "score"]
        )


@dataclass(frozen=True)
class LanguageModels:
    """Unigram language models. ``probabilities`` has a row per piece and a column per language."""

    languages: list[str]
    pieces: list[bytes]
    probabilities: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the whole text's most likely ``lang`` and its posterior, ``score``.

        The prior over languages is uniform and ties are broken alphabetically. Returns ``und`` with
        score 0 if the text is null or has no letters, or if no languages were fitted.
        """
        scorer = WorkerSingleton(
            _LanguageScorer, self.languages, self.pieces, self.probabilities
        )
        return_type = "STRUCT<lang: STRING, score: DOUBLE>"
        return map_text_column(text, lambda texts: scorer.get()(texts), return_type)


def _count_words(chunk: pa.RecordBatch) -> dict:
    words = plain_words(chunk["text"], _LETTERS_AND_MARKS)
    languages = chunk["lang"].dictionary_encode()
    lang_ids = languages.indices.to_numpy().astype(np.int64)[
        offsets_to_row_indices(words.offsets)
    ]
    pairs, counts = value_counts(lang_ids << 32 | words.codes)
    return {
        "lang": languages.dictionary.take(pairs >> 32),
        "word": words.distinct.take(pairs & 0xFFFFFFFF),
        "n": counts,
    }


def _run_em_step(word_counts: DataFrame, models: LanguageModels) -> LanguageModels:
    """Run one EM iteration. Tasks return only the expected counts per piece and language."""
    state = WorkerSingleton(
        lambda languages, pieces, probs: (
            pa.array(languages),
            Vocabulary(pieces),
            probs,
        ),
        models.languages,
        models.pieces,
        models.probabilities,
    )

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, vocabulary, probabilities = state.get()
        piece_counts = np.zeros(probabilities.shape)
        for batch in batches:
            lang_ids = pc.index_in(batch["lang"], languages).to_numpy()
            counts = batch["n"].to_numpy()
            words = _prepend_space(batch["word"])
            for rows, lattice in ForwardBackward.batches(
                vocabulary, words, LATTICE_CELLS
            ):
                piece_counts += lattice.expected_uses(
                    probabilities, lang_ids[rows], counts[rows]
                )
        cells = np.flatnonzero(piece_counts)
        yield pa.record_batch({"cell": cells, "uses": piece_counts.ravel()[cells]})

    partial_counts = word_counts.mapInArrow(
        with_memory_release(run_e_step), "cell BIGINT, uses DOUBLE"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.zeros(models.probabilities.shape)
    piece_counts.ravel()[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    smoothed = (1 - SMOOTHING) * piece_counts / piece_counts.sum(0) + SMOOTHING / len(
        piece_counts
    )
    return LanguageModels(models.languages, models.pieces, smoothed)


def fit_language_models(
    labelled_docs: DataFrame, model_file: str, n_iterations: int = 3
) -> LanguageModels:
    """Fit a unigram model for each distinct ``lang`` on all of its ``text``.

    ``model_file`` is the SentencePiece model that supplies the vocabulary. Rows with a null
    ``lang`` or no letters are skipped, and duplicate rows are counted each time. Other columns are
    ignored, and empty input yields no languages. Raises `ValueError` above `MAX_LANGUAGES`.
    """
    spark = labelled_docs.sparkSession
    pieces = _pieces(model_file)
    rows = labelled_docs.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    with passing_steps(spark):
        partial_counts = map_chunks(
            rows.dropna(), _count_words, "lang STRING, word BINARY, n BIGINT"
        )
        word_counts = stage(
            partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        )
        lang_rows = (
            word_counts.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_rows) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} distinct values.")
        uniform = np.full((len(pieces), len(lang_rows)), 1 / len(pieces))
        models = LanguageModels(sorted(row.lang for row in lang_rows), pieces, uniform)
        for _ in range(n_iterations if lang_rows else 0):
            models = _run_em_step(
                word_counts.repartition(parallelism(spark), "word"), models
            )
    return models


def _with_background_models(models: LanguageModels) -> LanguageModels:
    """Add two unnamed background models: uniform over all pieces, and over a to z plus space."""
    is_letter = np.array(
        [len(piece) == 1 and piece in _RANDOM_BYTES for piece in models.pieces]
    )
    backgrounds = (
        np.full(len(is_letter), 1 / len(is_letter)),
        is_letter / is_letter.sum(),
    )
    smoothed = [
        (1 - SMOOTHING) * probs + SMOOTHING / len(probs) for probs in backgrounds
    ]
    probabilities = np.column_stack([models.probabilities, *smoothed])
    return LanguageModels([*models.languages, None, None], models.pieces, probabilities)


def filter_by_language_confidence(
    docs: DataFrame, models: LanguageModels, min_score: float = 0.5
) -> DataFrame:
    """Keep the full rows whose text is in a known language with a score of at least ``min_score``.

    Background models of random pieces and random letters filter out gibberish and unknown scripts.
    An unseen language may still pass if its spelling resembles a known one. Keys and checksums,
    defined as 20 or more word characters including a digit, are excluded from scoring.

    If no languages were fitted, texts cannot be scored and only those without letters are dropped.
    """
    if not models.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = _with_background_models(models).identify(
        F.regexp_replace(sanitize_text("text"), _ALPHANUMERIC_ID_PATTERN, " ")
    )
    is_confident = (
        prediction["score"] >= min_score if min_score > 0 else prediction["score"] > 0
    )
    return docs.filter(prediction["lang"].isNotNull() & is_confident)
