"""From raw documents to training tokens.

The pipeline filters out toxic documents and those in no known language, removes near duplicates,
and drops documents that contain a benchmark item, in that order. The rest are tokenized.

Each stage takes a Spark session, the previous stage's output, and the input table directory. The
four filters preserve their input columns, regardless of name, and return empty output for empty
input. Run it with ``spark-submit corpus_pipeline.py <table directory> <output directory>``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmine.llm.decontamination import drop_contaminated
from reelmine.llm.jaccard_join import drop_near_duplicates
from reelmine.llm.language import fit_language_models, filter_by_language_confidence
from reelmine.llm.pieces import encode_pieces
from reelmine.llm.queries import PIECE_MODEL, TOXICITY_THRESHOLD, read_table
from reelmine.llm.steps import run_stages
from reelmine.llm.toxicity import drop_toxic, fit_toxicity_model
from reelmine.plans.staging import scratch_path


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents and their ``labels``, then drop those it flags as toxic.

    Each row is scored on its own text. Rows with null or empty text are kept.
    """
    model = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is null, has no letters, or matches none of the corpus languages.

    Each row is scored on its own text, so a row with a null or incorrect ``lang`` can still pass.
    Long keys and checksums are ignored during scoring but are not removed from the text.
    """
    return filter_by_language_confidence(docs, fit_language_models(docs, PIECE_MODEL))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ``doc_id`` in each near-duplicate group.

    Documents are grouped at 80% Jaccard similarity of their five-word shingles. One copy of each
    repeated row is kept. Rows with no words or a null id are not grouped and are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text contains an exact or fuzzy match of a ``benchmark`` item.

    Rows with null or empty text are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``doc_id, n_tokens, ids, offsets``; null text yields BOS and EOS."""
    encoded_df = docs.select(
        "doc_id", encode_pieces("text", PIECE_MODEL).alias("pieces")
    )
    return encoded_df.select(
        "doc_id", F.size("pieces.ids").cast("long").alias("n_tokens"), "pieces.*"
    )


STAGES = [
    ("toxicity", toxicity),
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write the result to ``output`` or a scratch path."""
    stages = [
        lambda docs, stage=stage: stage(spark, docs, sf_dir) for _, stage in STAGES
    ]
    documents_df = read_table(spark, sf_dir, "documents")
    return run_stages(documents_df, stages, output or scratch_path(spark, "corpus"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(
        SparkSession.builder.appName("corpus").getOrCreate(),
        arguments.tables,
        arguments.output,
    )
