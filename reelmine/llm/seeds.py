"""Select rare n-grams from benchmark items as seeds and match them in texts.

Every bigram of an item starts a seed. A common seed is extended one word at a time until it is rare
or long enough to confirm a copy on its own. Seeds are never discarded, so every exact match long
enough to confirm a copy contains one. Common bigrams are also extended across a one-word gap
(skip-grams), which detects copies that have no intact trigram.

An n-gram is rare if it occurs at most `RARE_USES` times in the corpus, or if it has at least
`DISTINCTIVE_WORDS` words and occurs in at most `RARE_NGRAM_MAX_PARTS` item parts, so heavily
duplicated leaks are still detected. In both cases one side of its join is small, and the number of
candidates grows with the sum of the corpus and benchmark sizes rather than their product.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.functions.hashing import splitmix64_hash
from reelmine.llm.arrays import from_lists, offsets_to_row_indices, value_counts
from reelmine.llm.hash_filter import HashFilter
from reelmine.llm.texts import hash_words, map_chunks, split_words_by_script
from reelmine.plans.skew import lookup_join
from reelmine.plans.staging import stage

RARE_USES = 32
RARE_NGRAM_MAX_PARTS = 8
DISTINCTIVE_WORDS = 4
# Number of item parts to extract n-grams from per batch.
LISTED_PARTS = 500

_PrefixFilter = Callable[[int, np.ndarray, np.ndarray], np.ndarray]


def tokenize_and_hash(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize with `split_words_by_script` and return the word hashes and per-text offsets."""
    words = split_words_by_script(texts)
    return hash_words(words.distinct).view(np.int64)[words.codes], words.offsets


def _prefix_hash(ngrams: np.ndarray) -> np.ndarray:
    """Hash n-grams as prefixes. Adding the next word's hash gives the extended n-gram's hash."""
    return splitmix64_hash(ngrams.view(np.uint64)).view(np.int64)


def _iter_ngram_levels(
    words: np.ndarray, offsets: np.ndarray, longest: int, prefix_filter: _PrefixFilter
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the start positions, prefix hashes and hashes of the n-grams for n = 1, 2, ...

    ``prefix_filter(n, starts, prefixes)`` returns the indices of the n-grams to extend.
    """
    starts = last_positions = np.arange(len(words))
    text_ends = np.repeat(offsets[1:], np.diff(offsets))
    prefixes = np.zeros_like(words)
    for n in range(1, longest + 1):
        ngrams = prefixes + words[last_positions]
        yield starts, prefixes, ngrams
        prefixes = _prefix_hash(ngrams)
        to_extend = prefix_filter(n, starts, prefixes)
        steps = 1
        if not len(to_extend):
            return
        if n == 2:
            to_extend, steps = np.tile(to_extend, 2), np.repeat([1, 2], len(to_extend))
        elif n == DISTINCTIVE_WORDS:
            to_extend = to_extend[last_positions[to_extend] - starts[to_extend] < n]
        last_positions = last_positions[to_extend] + steps
        in_bounds = last_positions < text_ends[starts[to_extend]]
        starts = starts[to_extend[in_bounds]]
        last_positions = last_positions[in_bounds]
        prefixes = prefixes[to_extend[in_bounds]]


class NgramFinder:
    """Matches texts against a materialized ``prefix, ngram`` table, with a few false positives.

    Only prefixes of target n-grams are extended, so the table must include prefixes of every
    length. Prefix-only rows have a null ``ngram``.
    """

    def __init__(self, ngrams: DataFrame, longest: int):
        self._filter = HashFilter(
            ngrams.selectExpr("explode(array(prefix, ngram))").dropna()
        )
        self._longest = longest

    def __call__(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of matches in the `tokenize_and_hash` output."""
        probe_filter = self._filter.passing
        positions = []
        hashes = []
        for starts, _, ngrams in _iter_ngram_levels(
            words, offsets, self._longest, lambda *args: probe_filter(args[2])
        ):
            matches = probe_filter(ngrams)
            positions.append(starts[matches])
            hashes.append(ngrams[matches])
        return np.concatenate(positions), np.concatenate(hashes)


def _list_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), LISTED_PARTS):
            yield from _extract_ngrams(batch[start : start + LISTED_PARTS])


def _extract_ngrams(parts: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words, offsets = from_lists(parts["words"])
    part_ids, match_lengths = (
        parts[name].to_numpy()[offsets_to_row_indices(offsets)]
        for name in ("part", "proof")
    )
    levels = _iter_ngram_levels(
        words,
        offsets,
        match_lengths.max(),
        lambda n, pos, _: np.flatnonzero(n < match_lengths[pos]),
    )
    for n, (starts, prefixes, ngrams) in enumerate(levels, 1):
        yield pa.record_batch(
            {
                "part": part_ids[starts],
                "n": np.full(len(starts), n),
                "prefix": prefixes,
                "ngram": ngrams,
                "as_prefix": _prefix_hash(ngrams),
                "proves": match_lengths[starts] == n,
            }
        )


def _find_common_ngrams(texts: DataFrame, ngrams: DataFrame, longest: int) -> DataFrame:
    """Return ``ngram, as_prefix`` for n-grams of two or more words that are not rare."""
    candidates = ngrams.filter(
        f"n > 1 AND (n < {DISTINCTIVE_WORDS} OR n_parts > {RARE_NGRAM_MAX_PARTS})"
    )
    finder = NgramFinder(candidates, longest)

    def count_ngrams(chunk: pa.RecordBatch) -> dict:
        return dict(
            zip(
                ("ngram", "uses"),
                value_counts(finder(*tokenize_and_hash(chunk["text"]))[1]),
            )
        )

    partial_counts = map_chunks(
        texts.select("text"), count_ngrams, "ngram BIGINT, uses BIGINT"
    )
    totals = partial_counts.groupBy("ngram").agg(F.sum("uses").alias("uses"))
    frequent = totals.filter(F.col("uses") > RARE_USES)
    return stage(candidates.join(frequent, "ngram").select("ngram", "as_prefix"))


@dataclass(frozen=True)
class SeedIndex:
    """Seeds as a materialized ``table`` of ``ngram, part`` rows; ``find`` matches them in texts."""

    table: DataFrame
    find: NgramFinder

    @classmethod
    def choose(cls, parts: DataFrame, texts: DataFrame, longest: int) -> SeedIndex:
        """Select seeds from distinct ``part, words, proof`` rows by their frequency in ``texts``.

        ``proof`` is the number of consecutive matching words that confirms a copy, and is at most
        ``longest``.
        """
        schema = (
            "part LONG, n LONG, prefix LONG, ngram LONG, as_prefix LONG, proves BOOLEAN"
        )
        part_ngrams = stage(
            parts.select("part", "words", "proof").mapInArrow(_list_ngrams, schema)
        )
        ngrams = stage(
            part_ngrams.groupBy("n", "prefix", "ngram", "as_prefix").agg(
                F.expr("count(DISTINCT part) AS n_parts"),
                F.expr("bool_or(proves) AS any_proof"),
            )
        )
        common = _find_common_ngrams(texts, ngrams, longest)
        extended = ngrams.filter("n > 2").join(
            common.selectExpr("as_prefix AS prefix"), "prefix"
        )
        reachable = stage(
            ngrams.filter("n <= 2")
            .unionByName(extended)
            .join(common.selectExpr("ngram", "true AS is_common"), "ngram", "left")
            .selectExpr(
                "prefix", "ngram", "any_proof", "n > 1 AND is_common IS NULL AS is_rare"
            )
        )
        candidates = lookup_join(
            part_ngrams, ngram=reachable.select("ngram", "is_rare")
        )
        target_ngrams = reachable.selectExpr(
            "prefix", "if(is_rare OR any_proof, ngram, NULL) AS ngram"
        )
        table = stage(
            candidates.filter("is_rare OR proves").select("ngram", "part").distinct()
        )
        return cls(table, NgramFinder(target_ngrams, longest))
