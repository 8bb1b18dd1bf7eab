"""Match terms in texts and select those that are predictive of a label.

A term is a lower-case word, a stem (the first four, five or six letters of a word, followed by
``*``), or a phrase (two words separated by a space).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.llm.arrays import offsets_to_row_indices, value_counts
from reelmine.llm.hash_filter import HashFilter
from reelmine.llm.texts import Words, hash_words, map_chunks, plain_words
from reelmine.plans.staging import stage_with_count, stage_with_metrics

STEM_LENGTHS = (4, 5, 6)
MAX_TERM_LENGTH = 40
# Thresholds for a predictive term: the minimum positive rate among texts containing it, and the
# minimum log-likelihood ratio of that rate against the corpus base rate.
MIN_SHARE = 0.6
MIN_EVIDENCE = 7.0
# Minimum number of words supporting a stem, or of texts supporting a phrase.
MIN_SUPPORT = 3
# Maximum fraction of a stem's positive examples that may come from a single word.
MAX_WORD_SHARE = 0.75
# Up to this many terms are sent to tasks as an exact list. Larger sets use a Bloom filter.
LISTED_TERMS = 50_000

Labeller = Callable[[pa.RecordBatch, Words], np.ndarray]

_TERM_TOTALS_SCHEMA = "term STRING, n DOUBLE, labelled DOUBLE"


def _phrase_starts(words: Words) -> np.ndarray:
    """Return the positions of all words except the last in each text."""
    is_last = np.zeros(len(words.codes) + 1, bool)
    is_last[words.offsets - 1] = True
    return np.flatnonzero(~is_last)


def _phrases_at(words: Words, starts: np.ndarray) -> pa.Array:
    vocab = words.distinct.cast(pa.string())
    phrase_words = (vocab.take(words.codes[starts + offset]) for offset in (0, 1))
    return pc.binary_join_element_wise(*phrase_words, " ")


def _stems(vocab: pa.Array, stem_length: int) -> pa.DictionaryArray:
    """Return each word's stem of ``stem_length`` letters, or null if the word is too short."""
    prefixes = pc.utf8_slice_codeunits(vocab, 0, stem_length).dictionary_encode()
    patterns = pc.binary_join_element_wise(prefixes.dictionary, "*", "")
    stems = pc.if_else(
        pc.equal(pc.utf8_length(patterns), stem_length + 1), patterns, None
    )
    return pa.DictionaryArray.from_arrays(prefixes.indices, stems, safe=False)


def find_term_matches(
    words: Words, terms: Sequence[str] | pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word position and term index of each match. ``terms`` must be distinct."""
    terms, vocab = pa.array(terms, pa.string()), words.distinct.cast(pa.string())

    def lookup_term_ids(forms: pa.Array) -> np.ndarray:
        return pc.index_in(forms, terms).fill_null(-1).to_numpy()

    # Prefilter to words that share a prefix with at least one term.
    prefixes = (
        pc.binary_slice(values.cast(pa.binary()), 0, STEM_LENGTHS[0])
        for values in (vocab, terms)
    )
    candidate_ids = np.flatnonzero(pc.is_in(*prefixes).to_numpy(False))
    matches = np.full((1 + len(STEM_LENGTHS), len(vocab)), -1)
    candidates = vocab.take(candidate_ids)
    matches[0, candidate_ids] = lookup_term_ids(candidates)
    for stem_matches, stem_length in zip(matches[1:], STEM_LENGTHS):
        stems = _stems(candidates, stem_length)
        stem_matches[candidate_ids] = lookup_term_ids(stems.dictionary)[
            stems.indices.to_numpy()
        ]
    match_positions = np.flatnonzero((matches >= 0).any(0)[words.codes])
    positions = np.tile(match_positions, len(matches))
    term_ids = matches[:, words.codes[match_positions]].ravel()

    phrase_words = pc.split_pattern(
        terms.filter(pc.match_substring(terms, " ")), " "
    ).flatten()
    if len(phrase_words):
        starts = _phrase_starts(words)
        in_phrase = pc.is_in(vocab, phrase_words).to_numpy(False)
        starts = starts[
            in_phrase[words.codes[starts]] & in_phrase[words.codes[starts + 1]]
        ]
        positions = np.append(positions, starts)
        term_ids = np.append(term_ids, lookup_term_ids(_phrases_at(words, starts)))
    return positions[term_ids >= 0], term_ids[term_ids >= 0]


def count_terms(
    words: Words, terms: Sequence[str] | pa.Array
) -> tuple[np.ndarray, ...]:
    """Return text indices, term indices and counts for the terms that occur, sorted by text."""
    positions, term_ids = find_term_matches(words, terms)
    pairs, counts = value_counts(
        (np.searchsorted(words.offsets, positions, "right") - 1) << 32 | term_ids
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


class TermFilter:
    """Membership filter over the distinct ``term`` values of a materialized table of any size.

    May produce a few false positives.
    """

    def __init__(self, terms: DataFrame):
        self._listed = (
            terms.select("term").limit(LISTED_TERMS + 1).toArrow()[0].combine_chunks()
        )
        if len(self._listed) > LISTED_TERMS:
            first_hash, last_hash = (
                f"xxhash64(substring_index(term, ' ', {side}))" for side in (1, -1)
            )
            key_expr = f"if(contains(term, ' '), {first_hash} ^ ({last_hash} << 1), xxhash64(term))"
            self._listed = None
            self._filter = HashFilter(terms.selectExpr(key_expr))

    def among(self, words: Words) -> pa.Array:
        """Return distinct candidate terms, a superset of the table's terms found in these texts."""
        if self._listed is not None:
            return self._listed
        vocab = words.distinct.cast(pa.string())
        forms = pa.concat_arrays(
            [vocab, *(_stems(vocab, n).dictionary for n in STEM_LENGTHS)]
        )
        forms = forms.drop_null()
        forms = forms.take(self._filter.passing(hash_words(forms.cast(pa.binary()))))
        starts = _phrase_starts(words)
        hashes = hash_words(words.distinct)[words.codes]
        starts = starts[self._filter.passing(hashes[starts] ^ hashes[starts + 1] << 1)]
        return pa.concat_arrays([forms, _phrases_at(words, starts).unique()])


def _aggregate_term_weights(
    rows: DataFrame,
    label: Labeller,
    select_terms: Callable[[Words], pa.Array],
    all_words: bool = False,
) -> DataFrame:
    """Sum the total and positive-label ``weight`` of the texts containing each selected term.

    If ``all_words`` is set, every word is also counted as a term.
    """

    def aggregate_chunk(chunk: pa.RecordBatch) -> dict:
        words = plain_words(chunk["text"])
        weights = chunk["weight"].to_numpy()
        terms = select_terms(words)
        positive_weights = weights * label(chunk, words)
        text_ids, term_ids, _ = count_terms(words, terms)
        if all_words:
            pairs = value_counts(
                offsets_to_row_indices(words.offsets) << 32 | words.codes + len(terms)
            )[0]
            text_ids = np.append(text_ids, pairs >> 32)
            term_ids = np.append(term_ids, pairs & 0xFFFFFFFF)
            terms = pa.concat_arrays([terms, words.distinct.cast(pa.string())])
        return {
            "term": terms,
            "n": np.bincount(term_ids, weights[text_ids], len(terms)).astype(float),
            "labelled": np.bincount(
                term_ids, positive_weights[text_ids], len(terms)
            ).astype(float),
        }

    partial_sums = map_chunks(rows, aggregate_chunk, _TERM_TOTALS_SCHEMA)
    return partial_sums.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("labelled").alias("labelled")
    )


class TermStatistics:
    """Association of words and ``extra_terms`` with a label in [0, 1], over ``text, weight`` rows.

    Methods return ``term, evidence, share`` rows. ``share`` is the positive rate, smoothed with a
    pseudocount of 0.5 negative examples so that small samples do not look conclusive.
    """

    def __init__(
        self, rows: DataFrame, label: Labeller, extra_terms: Sequence[str] = ()
    ):
        phrases = pa.array({term for term in extra_terms if " " in term}, pa.string())
        # Near-duplicates of a long text inflate the micro-averaged positive rate (over all word
        # occurrences), but not the macro-average (the mean of the per-word rates).
        self._words, base_rates = stage_with_metrics(
            _aggregate_term_weights(
                rows, label, lambda _: phrases, all_words=True
            ).filter("n > 0"),
            by_use="(coalesce(sum(labelled), 0) + 1) / (coalesce(sum(n), 0) + 2)",
            by_word="(coalesce(sum(labelled / n), 0) + 1) / (count(*) + 2)",
        )
        self._rows = rows
        self._label = label
        self._listed = list(extra_terms)
        self._usual = min(base_rates.values())

    def _evidence(self, excluded_positives: Column | int = 0) -> Column:
        """Return the log-likelihood ratio without ``excluded_positives``; null if not predictive."""
        n = F.col("n") - excluded_positives
        positive_rate = F.try_divide(F.col("labelled") - excluded_positives, n)
        llr = n * (
            positive_rate * F.log((positive_rate + 1e-9) / self._usual)
            + (1 - positive_rate)
            * F.log((1 + 1e-9 - positive_rate) / (1 - self._usual))
        )
        is_predictive = (positive_rate >= max(MIN_SHARE, self._usual)) & (
            llr >= MIN_EVIDENCE
        )
        return F.when(is_predictive, F.round(llr, 3))

    def _described(self, term_totals: DataFrame) -> DataFrame:
        evidence = F.coalesce(self._evidence(), F.lit(0)).alias("evidence")
        return term_totals.select(
            "term", evidence, F.expr("labelled / (n + 0.5) AS share")
        )

    def terms(self) -> DataFrame:
        """Return the predictive words and stems, plus any ``extra_terms`` that occur.

        Stems generalize to unseen words, so their criteria are stricter. A stem must be supported
        by several words with none dominating, it must remain predictive without the most frequent
        one, and no longer stem may cover them all.
        """
        form_exprs = [f"if(length(term) <= {MAX_TERM_LENGTH}, term, NULL), 0"]
        for n in STEM_LENGTHS:
            suffix = f"substring(term, {n + 1}{', 1' if n < max(STEM_LENGTHS) else ''})"
            has_stem = f"length(term) >= {n} AND NOT contains(term, ' ')"
            form_exprs.append(
                f"if({has_stem}, left(term, {n}) || '*', NULL), hash({suffix})"
            )
        support_filter = f"FILTER (WHERE labelled >= {MIN_SHARE} * n)"
        term_totals = (
            self._words.selectExpr(
                f"stack({len(form_exprs)}, {', '.join(form_exprs)}) AS (form, ending)",
                "n",
                "labelled",
            )
            .dropna()
            .groupBy(F.col("form").alias("term"))
            .agg(
                F.expr("sum(n) AS n"),
                F.expr("sum(labelled) AS labelled"),
                F.expr("max(labelled) AS commonest"),
                F.expr(f"count(*) {support_filter} >= {MIN_SUPPORT} AS is_attested"),
                F.expr(
                    f"min(ending) {support_filter} < max(ending) {support_filter} AS branches"
                ),
            )
        )
        is_diverse = F.expr(
            f"is_attested AND branches AND commonest <= {MAX_WORD_SHARE} * labelled"
        )
        is_valid_stem = is_diverse & self._evidence(F.col("commonest")).isNotNull()
        is_predictive = self._evidence().isNotNull() & (
            ~F.col("term").endswith("*") | is_valid_stem
        )
        return self._described(
            term_totals.filter(is_predictive | F.col("term").isin(self._listed))
        )

    def phrases(self, hard_examples: DataFrame) -> DataFrame:
        """Return the predictive phrases among those that occur in several ``hard_examples``."""

        def extract_phrases(words: Words) -> pa.Array:
            return _phrases_at(words, _phrase_starts(words)).unique()

        candidates = _aggregate_term_weights(
            hard_examples, self._label, extract_phrases
        ).filter(f"n > {MIN_SUPPORT - 0.5} AND length(term) <= {MAX_TERM_LENGTH}")
        candidates, n_candidates = stage_with_count(candidates)
        if n_candidates:
            corpus_totals = _aggregate_term_weights(
                self._rows, self._label, TermFilter(candidates).among
            )
            candidates = corpus_totals.join(candidates.select("term"), "term")
        return self._described(candidates.filter(self._evidence().isNotNull()))
