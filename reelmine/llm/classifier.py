"""Logistic regression toxicity classifier over term counts and labelling function (voter) votes.

Term and vote weights are non-negative and scores are not normalised by length, so one abusive line
makes a long document toxic. Training is regularised in two additional ways:

- Each trusted voter has a prior: a pseudo-example with label 0.5 on which only that voter fires. A
  voter that never fires on the corpus therefore keeps a weight: one such vote makes a text
  borderline, and two make it toxic. Real examples override the prior.
- Every text is used twice, with and without its votes. Posterior labels are derived from the
  votes, so there would otherwise be no residual for the terms to explain.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.arrays import to_lists
from reelmine.llm.logistic import SparseEntries, fit_logistic, sigmoid
from reelmine.llm.terms import Labeller, TermFilter, count_terms
from reelmine.llm.texts import map_chunks, plain_words
from reelmine.llm.voters import Voter, compute_vote_matrix, unpack_votes, pack_votes
from reelmine.plans.ordering import sample_by_hash
from reelmine.plans.staging import stage, stage_with_count

# Maximum terms added to the fit per iteration. Bounds memory without changing the result.
MAX_TERMS = 8192
# L1 penalty per term, in units of documents.
PENALTY = 0.25
# Per-document term counts are clipped to this value.
MAX_OCCURRENCES = 3
# Labels of the pseudo-examples: one per voter, and one with no terms or votes.
LONE_VOTE_LABEL = 0.5
PLAIN_LABEL = 0.1

# A term enters the active set if its gain exceeds the penalty by more than this many rows.
_ENTRY_MARGIN = 1e-4


@dataclass(frozen=True)
class Classifier:
    """A fitted model that scores texts for toxicity.

    ``shares`` is for inspection only: the toxic fraction of the corpus texts containing each term.
    """

    voters: Sequence[Voter]
    vote_weights: np.ndarray
    terms: list[str]
    term_weights: np.ndarray
    shares: np.ndarray
    bias: float

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = plain_words(texts)
        row_idx, term_idx, counts = count_terms(words, self.terms)
        term_scores = self.term_weights[term_idx] * np.minimum(counts, MAX_OCCURRENCES)
        vote_scores = compute_vote_matrix(self.voters, texts, words) @ self.vote_weights
        return pa.array(
            sigmoid(
                self.bias + vote_scores + np.bincount(row_idx, term_scores, len(texts))
            )
        )


class _TrainingSample:
    """Sampled training rows, with rows that have identical features merged into one example.

    Labels and votes are collected to the driver. Term counts stay in a DataFrame until needed.
    """

    def __init__(
        self,
        rows: DataFrame,
        label: Labeller,
        voters: Sequence[Voter],
        candidates: DataFrame,
        n_rows: int,
    ):
        term_filter = TermFilter(candidates)

        def extract_features(chunk: pa.RecordBatch) -> dict:
            words = plain_words(chunk["text"])
            terms = term_filter.among(words)
            row_idx, term_idx, counts = count_terms(words, terms)
            values = np.minimum(counts, MAX_OCCURRENCES)
            term_counts = pa.StructArray.from_arrays(
                [terms.take(term_idx), values], ["term", "value"]
            )
            return {
                "lot": chunk["lot"],
                "uses": to_lists(
                    term_counts, np.searchsorted(row_idx, np.arange(len(chunk) + 1))
                ),
                "pattern": pack_votes(
                    compute_vote_matrix(voters, chunk["text"], words)
                ),
                "weight": chunk["weight"],
                "label": label(chunk, words),
            }

        sample_key = F.xxhash64("doc_id", "text")
        schema = """lot BIGINT, uses ARRAY<STRUCT<term: STRING, value: BIGINT>>, pattern BIGINT,
                    weight DOUBLE, label DOUBLE"""
        examples = stage(
            map_chunks(
                sample_by_hash(rows, sample_key, n_rows).withColumn("lot", sample_key),
                extract_features,
                schema,
            )
            .orderBy("lot")
            .limit(n_rows)
            .groupBy(F.sort_array("uses").alias("uses"), "pattern")
            .agg(
                F.expr("sum(weight) AS n"),
                F.expr("sum(weight * label) / sum(weight) AS label"),
            )
            .withColumn("example", F.monotonically_increasing_id())
        )
        self._uses = examples.selectExpr("example", "inline(uses)")
        collected = (
            examples.select("example", "pattern", "n", "label")
            .toArrow()
            .sort_by("example")
        )
        self._ids, patterns, n, labels = (
            column.to_numpy() for column in collected.columns
        )
        self._voters = voters
        self._candidates = candidates

        # Row order: examples with votes, the same examples without votes, then pseudo-examples.
        votes = unpack_votes(patterns, len(voters))
        prior_votes = np.eye(len(voters) + 1, len(voters))
        self._votes = np.nonzero(np.vstack([votes, np.zeros_like(votes), prior_votes]))
        self._labels = np.r_[
            labels, labels, [LONE_VOTE_LABEL] * len(voters), PLAIN_LABEL
        ]
        self._counts = np.r_[n / 2, n / 2, [voter.trust for voter in voters], 1]

    def _entries(self, terms: pa.Table) -> SparseEntries:
        terms_df = F.broadcast(
            self._uses.sparkSession.createDataFrame(terms.select(["term"]))
        )
        term_counts = self._uses.join(terms_df, "term").toArrow()
        example_idx = np.searchsorted(self._ids, term_counts["example"].to_numpy())
        feature_idx = (
            len(self._voters)
            + pc.index_in(term_counts["term"], terms["term"]).to_numpy()
        )
        return (
            np.r_[self._votes[0], example_idx, len(self._ids) + example_idx],
            np.r_[self._votes[1], feature_idx, feature_idx],
            np.r_[
                np.ones(len(self._votes[0])),
                np.tile(term_counts["value"].to_numpy(), 2),
            ],
        )

    def fit(self, terms: pa.Table) -> tuple[Classifier, np.ndarray]:
        """Fit on the given ``term, share`` rows and return the classifier and example residuals."""
        example_idx, feature_idx, values = entries = self._entries(terms)
        penalties = np.repeat([0, PENALTY], [len(self._voters), len(terms)])
        weights, bias = fit_logistic(entries, self._labels, self._counts, penalties)
        log_odds = bias + np.bincount(
            example_idx, weights[feature_idx] * values, len(self._labels)
        )
        residuals = (self._counts * (self._labels - sigmoid(log_odds)))[
            : 2 * len(self._ids)
        ]
        vote_weights, term_weights = np.split(weights, [len(self._voters)])
        is_active = term_weights > 0
        active_terms = [*compress(terms["term"].to_pylist(), is_active)]
        shares = terms["share"].to_numpy()
        classifier = Classifier(
            self._voters,
            vote_weights,
            active_terms,
            term_weights[is_active],
            shares[is_active],
            bias,
        )
        return classifier, residuals.reshape(2, -1).sum(0)

    def missed_terms(self, fitted_terms: pa.Table, residuals: np.ndarray) -> pa.Table:
        """Return up to `MAX_TERMS` unfitted candidates that would improve the fit, best first."""
        spark = self._uses.sparkSession
        residuals_df = spark.createDataFrame(
            pa.table({"example": self._ids, "rest": residuals})
        )
        return (
            self._uses.join(F.broadcast(residuals_df), "example")
            .groupBy("term")
            .agg(F.expr("sum(value * rest) AS gain"))
            .filter(F.col("gain") > PENALTY + _ENTRY_MARGIN)
            .join(F.broadcast(spark.createDataFrame(fitted_terms)), "term", "left_anti")
            .join(self._candidates, "term")
            .orderBy(F.desc("gain"), "term")
            .limit(MAX_TERMS)
            .select("term", "share")
            .toArrow()
        )


def fit_classifier(
    rows: DataFrame,
    label: Labeller,
    voters: Sequence[Voter],
    candidates: DataFrame,
    sample_rows: int,
) -> Classifier:
    """Fit a classifier over all ``term, evidence, share`` candidates on a hash-based row sample.

    Uses an active-set method. The terms with the most evidence are fitted first. Spark then scans
    all others, including previously dropped terms, for any that would improve the fit, and this
    repeats until none remain.
    """
    candidates, n_candidates = stage_with_count(candidates)
    sample = _TrainingSample(rows, label, voters, candidates, sample_rows)
    top_candidates = candidates.orderBy(F.desc("evidence"), "term").limit(MAX_TERMS)
    terms = top_candidates.select("term", "share").toArrow()
    while True:
        classifier, residuals = sample.fit(terms)
        if len(terms) == n_candidates or not len(
            new_terms := sample.missed_terms(terms, residuals)
        ):
            return classifier
        active_terms = terms.filter(
            pc.is_in(terms["term"], pa.array(classifier.terms, pa.string()))
        )
        terms = pa.concat_tables([active_terms, new_terms.cast(active_terms.schema)])
