"""Detect benchmark items in training documents, including edited or reworded copies.

Texts are tokenised into lower-cased runs of letters and digits, or into single characters for
scripts without spaces. Document passages are joined to the items with which they share a rare
n-gram (see `seeds`), and each candidate pair with enough word overlap is scored by Smith-Waterman
alignment: 2 for a match, -1 for a substitution, insertion or deletion.

Verbatim copies are always found. An edited copy is missed only if it retains no seed, for example
when no two of its words remain adjacent.

The benchmark may be of any size. Only filters of bounded size are broadcast, to keep passages
without seeds out of the join. Columns other than ids and texts are ignored, and an empty table on
either side yields no leaks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmine.llm.alignment import MATCH, align
from reelmine.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    to_padded_matrix,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    to_lists,
)
from reelmine.llm.seeds import NgramFinder, SeedIndex, tokenize_and_hash
from reelmine.llm.steps import materialize_steps
from reelmine.llm.texts import (
    UNSPACED_SCRIPT_PATTERN,
    hash_words,
    map_chunks,
    split_words_by_script,
    sanitize_text,
)
from reelmine.plans.memory import with_memory_release
from reelmine.plans.skew import lookup_join, parallelism, tiled_join
from reelmine.plans.staging import stage

# Long items are aligned in parts of this many words, with 50% overlap.
PART_WORDS = 64
# Words of context on each side of a passage's seeds, enough for a part that has doubled in length.
REACH_WORDS = 2 * PART_WORDS
# Number of pairs whose alignment matrices are computed in one batch.
ALIGNED_PAIRS = 256
# In a `ContaminationRule`, this many characters of a script without spaces count as one word.
WORD_CHARACTERS = 2

_WORD_SLOTS = 1 << 12
_SOURCE = "source STRUCT<doc_id: BIGINT, hash: BIGINT>"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for treating an alignment as a copy of a benchmark item.

    An alignment qualifies if it scores at least as much as ``enough_words`` consecutive matches, or
    if it reaches both ``min_similarity`` of an exact copy's score and the score of ``min_words``
    matches. Shorter items, even single words, qualify wherever they appear in full.
    """

    min_similarity: float = 0.5
    min_words: int = 6
    enough_words: int = 13

    def __post_init__(self) -> None:
        if not (
            0 <= self.min_similarity <= 1 and 1 <= self.min_words <= self.enough_words
        ):
            raise ValueError(
                "Need 0 <= min_similarity <= 1 and 1 <= min_words <= enough_words."
            )

    def needed_scores(
        self, lengths: np.ndarray, n_char_tokens: np.ndarray
    ) -> np.ndarray:
        """Return the minimum qualifying alignment score for each item.

        Items have ``lengths`` tokens, of which ``n_char_tokens`` come from scripts without spaces.
        """
        tokens_per_word = lengths / (
            lengths - n_char_tokens + n_char_tokens / WORD_CHARACTERS
        )
        min_tokens = np.minimum(self.min_words * tokens_per_word, lengths)
        return MATCH * np.clip(
            self.min_similarity * lengths,
            min_tokens,
            self.enough_words * tokens_per_word,
        )


def _row_key() -> Column:
    """Build a key from the id and text hash, to distinguish rows with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("hash")
    )


def _split_benchmark_items(rule: ContaminationRule, items: pa.RecordBatch) -> dict:
    words = split_words_by_script(items["text"])
    stride = PART_WORDS // 2
    lengths = np.diff(words.offsets)
    n_parts = -(-np.maximum(lengths - PART_WORDS, 0) // stride) + (lengths > 0)
    rows = np.repeat(np.arange(len(items)), n_parts)
    sizes = np.minimum(lengths[rows], PART_WORDS)
    starts = np.minimum(
        concat_ranges(np.zeros_like(n_parts), n_parts) * stride, lengths[rows] - sizes
    )
    codes = words.codes[concat_ranges(words.offsets[rows] + starts, sizes)]
    offsets = lengths_to_offsets(sizes)
    is_unspaced = pc.match_substring_regex(
        words.distinct.cast(pa.string()), UNSPACED_SCRIPT_PATTERN
    ).to_numpy(False)
    return {
        "item_id": items["item_id"].take(rows),
        "words": to_lists(hash_words(words.distinct).view(np.int64)[codes], offsets),
        "needed": rule.needed_scores(
            sizes, np.diff(lengths_to_offsets(is_unspaced[codes])[offsets])
        ),
    }


def _cut_passages(find_seeds: NgramFinder, chunk: pa.RecordBatch) -> dict:
    """Extract one passage around the seeds that start in each window of `REACH_WORDS` words."""
    words, offsets = tokenize_and_hash(chunk["text"])
    positions, seeds = find_seeds(words, offsets)
    order = np.argsort(positions, kind="stable")
    positions, seeds = positions[order], seeds[order]
    rows = np.searchsorted(offsets, positions, "right") - 1
    seed_offsets = run_offsets(positions - (positions - offsets[rows]) % REACH_WORDS)
    rows = rows[seed_offsets[:-1]]
    starts = np.maximum(positions[seed_offsets[:-1]] - REACH_WORDS, offsets[rows])
    sizes = (
        np.minimum(positions[seed_offsets[1:] - 1] + REACH_WORDS, offsets[rows + 1])
        - starts
    )
    return {
        "source": chunk["source"].take(rows),
        "first_word": starts - offsets[rows],
        "words": to_lists(
            words[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
        ),
        "seeds": to_lists(seeds, seed_offsets),
    }


def _word_overlap_upper_bound(pairs: pa.RecordBatch) -> np.ndarray:
    """Return an upper bound on how many item words occur in each passage, using low hash bits."""
    words, offsets = from_lists(pairs["words"])
    seen = np.zeros((len(pairs), _WORD_SLOTS), bool)
    seen[offsets_to_row_indices(offsets), words & _WORD_SLOTS - 1] = True
    words, offsets = from_lists(pairs["item_words"])
    rows = offsets_to_row_indices(offsets)
    return np.bincount(rows, seen[rows, words & _WORD_SLOTS - 1], len(pairs))


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch[start : start + ALIGNED_PAIRS]
        for start in range(0, len(batch), ALIGNED_PAIRS)
    )


def _align_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align the pairs that share enough words to reach the ``needed`` score."""
    for batch in filter(len, batches):
        max_scores = MATCH * np.concatenate(
            [*map(_word_overlap_upper_bound, _split_batch(batch))]
        )
        for pairs in _split_batch(
            batch.filter(max_scores >= batch["needed"].to_numpy())
        ):
            scores, starts, ends = align(
                to_padded_matrix(*from_lists(pairs["item_words"]), 0),
                to_padded_matrix(*from_lists(pairs["words"]), 1),
            )
            yield pa.record_batch(
                {
                    "source": pairs["source"],
                    "part": pairs["part"],
                    "part_words": pairs["item_words"].value_lengths().cast(pa.int64()),
                    "score": scores,
                    "first_word": pairs["first_word"].to_numpy() + starts,
                    "n_words": ends - starts,
                    "needed": pairs["needed"],
                }
            )


def _parts(benchmark: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Split benchmark items into ``item_id, words, needed, part`` rows.

    Identical parts share a ``part`` hash, so they are aligned only once.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitize_text("text").alias("text")
    )
    schema = "item_id BIGINT, words ARRAY<BIGINT>, needed DOUBLE"
    parts = map_chunks(items, partial(_split_benchmark_items, rule), schema)
    return stage(parts.withColumn("part", F.xxhash64("words")))


def _candidates(
    docs: DataFrame, parts: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Join each passage, including its ``words``, to every part with which it shares a seed."""
    texts = docs.select(_row_key().alias("source"), sanitize_text("text").alias("text"))
    parts = stage(parts.drop("item_id").distinct())
    with_min_matches = parts.withColumn("proof", F.ceil(F.col("needed") / MATCH))
    seed_index = SeedIndex.choose(
        with_min_matches, texts, rule.enough_words * WORD_CHARACTERS
    )

    schema = f"{_SOURCE}, first_word BIGINT, words ARRAY<BIGINT>, seeds ARRAY<BIGINT>"
    extracted = map_chunks(texts, partial(_cut_passages, seed_index.find), schema)
    passages = stage(extracted.withColumn("passage", F.monotonically_increasing_id()))
    seed_hits = passages.selectExpr(
        "passage", "explode(array_distinct(seeds)) AS ngram"
    )
    candidate_pairs = stage(
        tiled_join(seed_hits, seed_index.table, "ngram")
        .select("passage", "part")
        .distinct()
    )
    return lookup_join(
        candidate_pairs.repartition(parallelism(docs.sparkSession), "passage", "part"),
        part=parts.withColumnRenamed("words", "item_words"),
        passage=passages.drop("seeds"),
    )


def _find_leaks_with_row_key(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Find leaks as `find_leaks` does, identifying documents by `_row_key` in ``source``."""

    def compute_leaks() -> DataFrame:
        parts = _parts(benchmark, rule)
        aligned = _candidates(docs, parts, rule).mapInArrow(
            with_memory_release(_align_pairs),
            f"""{_SOURCE}, part BIGINT, part_words BIGINT,
                score BIGINT, first_word BIGINT, n_words BIGINT, needed DOUBLE""",
        )
        part_matches = stage(aligned.filter("score >= needed"))
        item_matches = tiled_join(part_matches, parts.select("part", "item_id"), "part")
        match_sql = f"struct(score, score / ({MATCH} * part_words) AS similarity, first_word, n_words)"
        best_match = F.expr(
            f"min_by({match_sql}, struct(-score, first_word, n_words, part_words)) AS best"
        )
        return (
            item_matches.groupBy("source", "item_id")
            .agg(best_match)
            .select("source", "item_id", "best.*")
        )

    return materialize_steps(docs.sparkSession, compute_leaks)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Find the benchmark items contained in each document.

    ``benchmark`` has ``item_id, text``. Returns ``doc_id, item_id, score, similarity, first_word,
    n_words``: the best alignment per document and item, with its word span in the document. Ties go
    to the earliest alignment. Null and empty texts match nothing, and duplicate rows in either
    table count once.
    """
    leaks = _find_leaks_with_row_key(docs, benchmark, rule)
    return leaks.select("source.doc_id", *leaks.columns[1:])


def score_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items, item_id, score, similarity`` per row of ``docs``.

    The last three columns describe the row's best match, with ties going to the lowest item id.
    They are null, 0 and 0 if there is no match.
    """
    leaks_by_doc = _find_leaks_with_row_key(docs, benchmark, rule).groupBy("source")
    best_match_sql = "min_by(struct(item_id, score, similarity), struct(-score, item_id, -similarity))"
    summary = leaks_by_doc.agg(
        F.expr("count(*) AS n_items"), F.expr(f"{best_match_sql} AS best")
    )
    return (
        docs.select(_row_key().alias("source"))
        .join(summary, "source", "left")
        .selectExpr(
            "source.doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id",
            "coalesce(best.score, 0) AS score",
            "coalesce(best.similarity, 0) AS similarity",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all columns."""
    keyed_docs = docs.select(_row_key().alias("source"), F.struct("*").alias("row"))
    contaminated_keys = _find_leaks_with_row_key(docs, benchmark, rule).select("source")
    return keyed_docs.join(contaminated_keys, "source", "left_anti").select("row.*")
