"""A toxicity classifier trained by weak supervision.

1. Learn lexicons from any labelled documents and add them to the supplied voters.
2. Apply every voter to every document. A `label_model` estimates voter accuracies and correlations
   from the vote pattern counts, anchored by the known labels.
3. Use the posterior labels of all documents to select the `terms` associated with toxicity.
4. Fit a linear `classifier` to the posterior labels, with those terms and the votes as features.
   This lets it generalise to terms outside the lexicons.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.llm.classifier import Classifier, fit_classifier
from reelmine.llm.label_model import LabelModel, fit_label_model
from reelmine.llm.steps import passing_steps
from reelmine.llm.terms import TermStatistics
from reelmine.llm.texts import (
    Words,
    select_id_and_text,
    map_chunks,
    map_text_column,
    plain_words,
)
from reelmine.llm.voters import (
    COMMON_VOTERS,
    LexiconVoter,
    Voter,
    compute_vote_matrix,
    unpack_votes,
    pack_votes,
)
from reelmine.plans.ordering import sample_by_hash
from reelmine.plans.skew import lookup_join
from reelmine.plans.staging import stage, stage_with_count

# Capped because distinct vote patterns are collected to the driver. Excludes the four learned voters.
MAX_VOTERS = 16
# Minimum weight for a term to enter a learned lexicon, and minimum share to count as unambiguous.
MIN_LEXICON_WEIGHT = 0.25
UNAMBIGUOUS_SHARE = 0.97
# Learned terms matching at least this fraction of a text's words are unlikely to occur by chance.
DENSE_SHARE = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier, with the voters and label model used to train it kept for inspection."""

    classifier: Classifier
    voters: Sequence[Voter]
    label_model: LabelModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic, scored over the full text.

        Null and empty texts get the minimum score, as does any text with no matching terms or votes.
        """
        return map_text_column(text, self.classifier, "DOUBLE")


def _known_labels(chunk: pa.RecordBatch, _: Words | None = None) -> np.ndarray:
    return chunk["label"].to_numpy(zero_copy_only=False)


def _with_duplicate_weights(df: DataFrame) -> DataFrame:
    """Add a ``weight`` column that sums to 1 across the duplicates of each text."""
    df = df.withColumn("digest", F.xxhash64("text"))
    duplicate_weights = stage(
        df.groupBy("digest").agg(F.expr("1 / count(*) AS weight")).filter("weight < 1")
    )
    return (
        lookup_join(df, "left", digest=duplicate_weights)
        .fillna(1.0, "weight")
        .drop("digest")
    )


def _sample_labels(labels: DataFrame, sample_rows: int) -> DataFrame:
    typed_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(boolean(toxic)) AS label"
    )
    doc_labels = (
        typed_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    sample_key = F.xxhash64("doc_id")
    return stage(
        sample_by_hash(doc_labels, sample_key, sample_rows)
        .orderBy(sample_key)
        .limit(sample_rows)
    )


def _learn_lexicon_voters(labelled: DataFrame, sample_rows: int) -> list[Voter]:
    """Build lexicon voters from the high-weight terms of a classifier fitted to the labelled rows.

    Fitting filters out terms that merely co-occur with toxic ones, such as those in a heavily
    duplicated toxic text. Phrases are mined from the false negatives of the word and stem model.
    """
    statistics = TermStatistics(labelled, _known_labels)
    unigrams = statistics.terms()
    classifier = fit_classifier(labelled, _known_labels, [], unigrams, sample_rows)
    false_negatives = labelled.filter("label = 1").filter(
        map_text_column("text", classifier, "DOUBLE") < 0.5
    )
    # Stage first: two Python steps in one task would double the workers each executor keeps alive.
    phrases, n_phrases = stage_with_count(statistics.phrases(stage(false_negatives)))
    if n_phrases:
        classifier = fit_classifier(
            labelled, _known_labels, [], unigrams.union(phrases), sample_rows
        )
    is_selected = classifier.term_weights >= MIN_LEXICON_WEIGHT
    terms = [*compress(classifier.terms, is_selected)]
    is_unambiguous = classifier.shares >= UNAMBIGUOUS_SHARE
    # These voters are learned from the data, so giving them prior weight would double-count it.
    make_voter = partial(LexiconVoter, trust=0.0)
    return [
        make_voter(
            "learned_abuse", [*compress(classifier.terms, is_selected & is_unambiguous)]
        ),
        make_voter(
            "learned_hints",
            [*compress(classifier.terms, is_selected & ~is_unambiguous)],
        ),
        make_voter("learned_twice", terms, min_hits=2),
        make_voter("learned_densely", terms, min_share=DENSE_SHARE),
    ]


def _fit_to_votes(df: DataFrame, voters: Sequence[Voter]) -> LabelModel:
    def compute_patterns(chunk: pa.RecordBatch) -> dict:
        votes = compute_vote_matrix(voters, chunk["text"], plain_words(chunk["text"]))
        return {
            "pattern": pack_votes(votes),
            "label": chunk["label"],
            "weight": chunk["weight"],
        }

    doc_patterns = map_chunks(
        df, compute_patterns, "pattern BIGINT, label DOUBLE, weight DOUBLE"
    )
    pattern_counts = (
        doc_patterns.groupBy("pattern", "label")
        .agg(F.round(F.sum("weight"), 6))
        .toArrow()
    )
    pattern_counts = pattern_counts.sort_by(
        [("pattern", "ascending"), ("label", "ascending")]
    )
    patterns, labels, counts = (column.to_numpy() for column in pattern_counts.columns)
    return fit_label_model(unpack_votes(patterns, len(voters)), labels, counts)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    voters: Sequence[Voter] = COMMON_VOTERS,
    sample_rows: int = 100_000,
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, with optional ``doc_id, toxic`` labels.

    ``sample_rows`` caps the number of labels used and the number of rows used to fit weights; both
    are sampled by hash. Votes and term statistics always cover all rows. Duplicate texts count
    once. Null labels and labels with a null id are ignored, and conflicting labels resolve to
    toxic. Other columns are ignored. Empty input produces a model that relies on votes alone.
    """
    if not 0 < len(voters) <= MAX_VOTERS:
        raise ValueError(f"Give from 1 to {MAX_VOTERS} voters.")
    df = select_id_and_text(docs)
    with passing_steps(docs.sparkSession):
        if labels is None:
            df = df.withColumn("label", F.lit(None).cast("double"))
        else:
            df = df.join(
                F.broadcast(_sample_labels(labels, sample_rows)), "doc_id", "left"
            )
            with passing_steps(docs.sparkSession):
                labelled = _with_duplicate_weights(stage(df.dropna(subset="label")))
                voters = [*voters, *_learn_lexicon_voters(labelled, sample_rows)]
        df = _with_duplicate_weights(df)
        label_model = _fit_to_votes(df, voters)

        def compute_soft_labels(chunk: pa.RecordBatch, words: Words) -> np.ndarray:
            known = _known_labels(chunk)
            inferred = label_model.posterior(
                compute_vote_matrix(voters, chunk["text"], words)
            )
            return np.where(np.isnan(known), inferred, known)

        lexicon_terms = [
            term
            for voter in voters
            if isinstance(voter, LexiconVoter)
            for term in voter.terms
        ]
        candidates = TermStatistics(df, compute_soft_labels, lexicon_terms).terms()
        classifier = fit_classifier(
            df, compute_soft_labels, voters, candidates, sample_rows
        )
        return ToxicityModel(classifier, voters, label_model)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, preserving all columns."""
    return docs.filter(model.score("text") < threshold)
