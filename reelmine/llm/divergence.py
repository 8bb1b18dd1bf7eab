"""Measure how term distributions diverge between the sources of a corpus, per language.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lower-cased. A language's
vocabulary is the ``V`` terms that meet a minimum document frequency. A group is the set of
documents with the same language and source. It gives each vocabulary term the smoothed proportion

    1 + floor(10 ** 9 * (count + smoothing) / (N + smoothing * V))

where ``N`` is the group's total count of vocabulary terms. The same formula applies to a language
as a whole. All arithmetic is exact.

Term ids are assigned by descending frequency, and a group's counts form a segment tree over these
ids. The trees are split at a fixed height, so that a task holds one segment of ids for a bounded
number of groups (see `count_trees`), and Spark aggregates across segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.arrays import from_lists, offsets_to_row_indices, value_counts
from reelmine.llm.count_trees import Forest, dictionary_encode
from reelmine.llm.hash_filter import HashFilter
from reelmine.llm.texts import hash_words, split_letter_words, map_chunks, sanitize_text
from reelmine.plans.blocks import factorise_rows
from reelmine.plans.ordering import running_totals, top_per_group
from reelmine.plans.skew import lookup_join, parallelism
from reelmine.plans.staging import stage

# A segment has 2 ** SEGMENT_LEVELS term ids.
SEGMENT_LEVELS = 12
# A language's sources are split into blocks of this size, and a task compares two blocks.
TEAM_SOURCES = 128
# Total number of leaves in a batch of tree pairs that are traversed together.
BATCH_LEAVES = 1 << 20

# Fixed-point precision of proportions, in base-1,000 digits.
_PROPORTION_DIGITS = 3


def _fixed_point_proportions(
    numerators: np.ndarray, denominators: np.ndarray
) -> np.ndarray:
    """Compute proportions by long division, which fits 64 bits up to 9 * 10 ** 15 words a group."""
    quotients = np.zeros_like(denominators)
    remainders = numerators
    for _ in range(_PROPORTION_DIGITS):
        digits, remainders = np.divmod(1000 * remainders, denominators)
        quotients = 1000 * quotients + digits
    return 1 + quotients


def _proportion_sql(numerator: str, denominator: str) -> str:
    return f"(1 + CAST({numerator} AS DECIMAL(20)) * {1000**_PROPORTION_DIGITS} DIV {denominator})"


def _count_document_frequencies(chunk: pa.RecordBatch) -> dict:
    words = split_letter_words(chunk["text"])
    languages = chunk["lang"].dictionary_encode()
    doc_terms = value_counts(offsets_to_row_indices(words.offsets) << 32 | words.codes)[
        0
    ]
    lang_codes = languages.indices.to_numpy().astype(np.int64)[doc_terms >> 32]
    pairs, counts = value_counts(lang_codes << 32 | doc_terms & 0xFFFFFFFF)
    return {
        "lang": languages.dictionary.take(pairs >> 32),
        "term": words.distinct.cast(pa.string()).take(pairs & 0xFFFFFFFF),
        "n": counts,
    }


def _count_term_frequencies(wanted: HashFilter, chunk: pa.RecordBatch) -> dict:
    words = split_letter_words(chunk["text"])
    passes_filter = np.zeros(len(words.distinct), bool)
    passes_filter[wanted.passing(hash_words(words.distinct))] = True
    key_codes = (
        chunk[name].dictionary_encode().indices.to_numpy()
        for name in ("lang", "source")
    )
    group_ids, distinct_rows = factorise_rows(*key_codes)
    group_terms = group_ids[offsets_to_row_indices(words.offsets)] << 32 | words.codes
    pairs, counts = value_counts(group_terms[passes_filter[words.codes]])
    return {
        "lang": chunk["lang"].take(distinct_rows[pairs >> 32]),
        "source": chunk["source"].take(distinct_rows[pairs >> 32]),
        "term": words.distinct.cast(pa.string()).take(pairs & 0xFFFFFFFF),
        "n": counts,
    }


def _build_vocabulary(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return ``lang, term, term_id``, with ids from 0 per language, most frequent term first."""
    schema = "lang STRING, term STRING, n BIGINT"
    partial_counts = map_chunks(
        docs.drop("source"), _count_document_frequencies, schema
    )
    doc_frequencies = partial_counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    frequent_terms = stage(doc_frequencies.filter(F.col("n") >= min_documents))
    with_sort_key = frequent_terms.selectExpr(
        "lang", "struct(-n AS rarity, term) AS key"
    )
    ranked = running_totals(with_sort_key, "lang", "key", place="1")
    return stage(ranked.selectExpr("lang", "key.term", "place - 1 AS term_id"))


def _compare_source_blocks(smoothing: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield ``lang, a, b, distance``: one segment's partial distances between two source blocks.

    The first segment adds the baseline distance that two groups would have if all their counts were
    zero. The trees sum only the difference from it, so ranges empty in both contribute nothing.
    """
    (rows,) = rows.sort_by("number").combine_chunks().to_batches()
    term_counts = rows["uses"].flatten()
    offsets = from_lists(rows["slots"])[1]
    counts = np.zeros((len(rows), 1 << SEGMENT_LEVELS), np.int64)
    counts[offsets_to_row_indices(offsets), rows["slots"].flatten().to_numpy()] = (
        term_counts.to_numpy()
    )
    forest = Forest(counts)
    has_terms = np.diff(offsets) > 0

    block_ids = rows["team"].to_numpy()
    denominators = rows["denominator"].to_numpy()
    (tile,) = rows.select(["segment", "low_team", "high_team", "n_terms"])[
        :1
    ].to_pylist()
    a, b = np.triu_indices(len(rows), 1)
    in_tile = (block_ids[a] == tile["low_team"]) & (block_ids[b] == tile["high_team"])
    pairs = np.flatnonzero(
        in_tile & (has_terms[a] | has_terms[b] | (tile["segment"] == 0))
    )

    # Group pairs with the same denominators have the same leaf costs, so they share a cost id.
    unique_denoms, denom_codes = dictionary_encode(denominators)
    denom_pairs, cost_ids = dictionary_encode(
        denom_codes[a] * len(unique_denoms) + denom_codes[b]
    )
    denom_a, denom_b = (
        unique_denoms[codes] for codes in np.divmod(denom_pairs, len(unique_denoms))
    )
    baseline = np.abs(
        _fixed_point_proportions(smoothing, denom_a)
        - _fixed_point_proportions(smoothing, denom_b)
    )

    def compute_leaf_cost(
        cost_id: np.ndarray, n_a: np.ndarray, n_b: np.ndarray
    ) -> np.ndarray:
        diffs = _fixed_point_proportions(
            n_a + smoothing, denom_a[cost_id]
        ) - _fixed_point_proportions(n_b + smoothing, denom_b[cost_id])
        return np.abs(diffs) - baseline[cost_id]

    batch_size = max(1, BATCH_LEAVES >> SEGMENT_LEVELS)
    for batch in (
        pairs[start : start + batch_size] for start in range(0, len(pairs), batch_size)
    ):
        distances = forest.prices(
            cost_ids[batch], a[batch], b[batch], compute_leaf_cost
        )
        if tile["segment"] == 0:
            distances += tile["n_terms"] * baseline[cost_ids[batch]]
        sources = {
            "a": rows["source"].take(a[batch]),
            "b": rows["source"].take(b[batch]),
        }
        yield pa.record_batch(
            {"lang": rows["lang"].take(a[batch]), **sources, "distance": distances}
        )


@dataclass(frozen=True)
class SourceProfiles:
    """Materialised term counts for every (language, source) group in a corpus.

    ``groups`` has ``lang, source, n_terms, denominator, lang_denominator``. ``counts`` has ``lang,
    source, term, term_id, n`` for the vocabulary terms that occur in each group.
    """

    groups: DataFrame
    counts: DataFrame
    smoothing: int

    @classmethod
    def of(
        cls, docs: DataFrame, min_documents: int = 30, smoothing: int = 5
    ) -> SourceProfiles:
        """Count terms over the full text of every document, in two passes.

        A null ``text``, ``lang`` or ``source`` is treated as the empty string. Duplicate rows count
        as separate documents. Other columns are ignored, and empty input yields empty results.
        """
        if smoothing < 1:
            raise ValueError("The smoothing must be a positive integer.")
        clean_docs = docs.select(
            *(sanitize_text(name).alias(name) for name in ("lang", "source", "text"))
        )
        vocabulary = _build_vocabulary(clean_docs, min_documents)
        count_terms = partial(
            _count_term_frequencies, HashFilter(vocabulary.select(F.xxhash64("term")))
        )
        counts = stage(
            map_chunks(
                clean_docs,
                count_terms,
                "lang STRING, source STRING, term STRING, n BIGINT",
            )
            .groupBy("lang", "source", "term")
            .agg(F.sum("n").alias("n"))
            .join(vocabulary, ["lang", "term"])
        )

        padded_counts = clean_docs.selectExpr("lang", "source", "0L AS n").union(
            counts["lang", "source", "n"]
        )
        group_totals = stage(
            padded_counts.groupBy("lang", "source").agg(F.sum("n").alias("n_uses"))
        )
        lang_totals = (
            group_totals.selectExpr("lang", "n_uses", "0 AS is_term")
            .union(vocabulary.selectExpr("lang", "0L", "1"))
            .groupBy("lang")
            .agg(F.sum("n_uses").alias("lang_uses"), F.sum("is_term").alias("n_terms"))
        )
        groups = lookup_join(group_totals, lang=stage(lang_totals)).selectExpr(
            "lang",
            "source",
            "n_terms",
            f"greatest(n_uses + {smoothing} * n_terms, 1) AS denominator",
            f"lang_uses + {smoothing} * n_terms AS lang_denominator",
        )
        return cls(stage(groups), counts, smoothing)

    def distances(self) -> DataFrame:
        """Return ``lang, source, other, distance, rank`` for each pair of sources in a language.

        Each pair appears in both directions. ``distance`` is the L1 distance between their term
        proportions over the whole vocabulary. ``rank`` 1 is the most distant other source, with
        ties broken by UTF-8 order.
        """
        segments = self.counts.groupBy(
            "lang", "source", F.expr(f"term_id >> {SEGMENT_LEVELS} AS segment")
        ).agg(
            F.expr(
                f"collect_list(struct(term_id % {1 << SEGMENT_LEVELS} AS slot, n)) AS leaves"
            )
        )
        last_segment = f"greatest(n_terms - 1, 0) >> {SEGMENT_LEVELS}"
        last_block = f"(number_total - 1) DIV {TEAM_SOURCES}"
        tiles = (
            running_totals(self.groups, "lang", "source", number="1")
            .selectExpr("*", f"explode(sequence(0, {last_segment})) AS segment")
            .join(segments.hint("merge"), ["lang", "source", "segment"], "left")
            .selectExpr("*", f"explode(sequence(0, {last_block})) AS rival")
            .selectExpr(
                *("lang", "source", "segment", "number", "n_terms", "denominator"),
                f"(number - 1) DIV {TEAM_SOURCES} AS team",
                "least(team, rival) AS low_team",
                "greatest(team, rival) AS high_team",
                "leaves.slot AS slots",
                "leaves.n AS uses",
            )
        )
        tile_keys = ("lang", "segment", "low_team", "high_team")
        smoothing = self.smoothing

        def compare_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _compare_source_blocks(smoothing, pa.Table.from_batches(batches))

        rank_window = "PARTITION BY lang, source ORDER BY distance DESC, other"
        return (
            tiles.repartition(parallelism(tiles.sparkSession), *tile_keys)
            .groupBy(*tile_keys)
            .applyInArrow(
                compare_blocks, "lang STRING, a STRING, b STRING, distance BIGINT"
            )
            .groupBy("lang", "a", "b")
            .agg(F.sum("distance").alias("distance"))
            .selectExpr("lang", "stack(2, a, b, b, a) AS (source, other)", "distance")
            .selectExpr("*", f"row_number() OVER ({rank_window}) AS rank")
        )

    def overused_terms(self, k: int = 50) -> DataFrame:
        """Return ``lang, source, term, excess, rank`` for each group's top ``k`` overused terms.

        ``excess`` is the term's proportion in the group minus its proportion in the language. Only
        terms that occur in the group and have a positive excess are included. Ties are broken by
        term in UTF-8 order.
        """
        term_counts = self.counts.selectExpr(
            "struct(lang, source) AS owner",
            "struct(lang, term_id) AS word",
            "term",
            "n",
        )
        excess_sql = " - ".join(
            _proportion_sql(f"{prefix}n + {self.smoothing}", f"{prefix}denominator")
            for prefix in ("", "lang_")
        )
        scored_terms = lookup_join(
            term_counts,
            word=stage(term_counts.groupBy("word").agg(F.sum("n").alias("lang_n"))),
            owner=self.groups.selectExpr("struct(lang, source) AS owner", "*"),
        ).selectExpr("lang", "source", "term", f"{excess_sql} AS excess")
        return top_per_group(
            scored_terms.filter("excess > 0"), "lang, source", "excess DESC, term", k
        )
