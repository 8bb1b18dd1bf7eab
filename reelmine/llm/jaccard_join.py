"""Exact Jaccard self-join of documents on their word shingles.

Text is split on ASCII whitespace and A to Z are lowercased. Each document is represented by its set
of n-grams of ``shingle_words`` words, or by a single shingle of all its words if it has fewer. A
text that is null or has no words has the empty set and matches nothing. Shingles are compared by
64-bit hash; no other approximation is made.

1. Group documents with identical sets into duplicate classes and keep the smallest ``doc_id``.
2. Count all segment subsets (see `segments`) and prune sets whose unique subsets cover their whole
   allowance, since they cannot match another set. In most corpora this prunes most sets.
3. Count the shingles of the remaining sets to compute each set's *slack*: the weighted excess of
   its shared shingles over its unique ones. Two sets can match only if their slacks sum to at least
   0, which avoids comparing documents that have only boilerplate in common.
4. Build an inverted index with deletion neighbourhoods and probe the shortest posting lists.
5. Merge posting lists with the same first probing set into a candidate group (``team``), so a set
   is shuffled to a few groups instead of every list. `verification` compares sets within groups.

Rows with a null ``doc_id`` match nothing, and rows with the same ``doc_id`` are one graph vertex.
Columns other than ``doc_id`` and ``text`` are ignored. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmine.llm.arrays import (
    from_binary,
    offsets_to_row_indices,
    run_offsets,
    value_counts,
    to_binary,
)
from reelmine.llm.packets import (
    PACKET_SCHEMA,
    sum_by_id,
    group_by_destination,
    repartition_by_destination,
    pack_values,
    unpack,
)
from reelmine.llm.segments import SizeBands, PostingListLengths, Subsets
from reelmine.llm.steps import materialize_steps
from reelmine.llm.texts import chunks, select_id_and_text, map_chunks, spaced_words
from reelmine.llm.verification import find_similar_pairs, find_spanning_edges
from reelmine.llm.workers import WorkerSingleton
from reelmine.operators.graph.components import connected_components
from reelmine.plans.memory import with_memory_release
from reelmine.plans.skew import find_hot_keys, lookup_join, salted_join
from reelmine.plans.staging import stage, stage_with_metrics

# Allowances are allocated using the broadcast lengths of the longest posting lists. Omitting a list
# can make probing more expensive but never affects correctness.
MIN_COSTED_LENGTH = 8
MAX_COSTED_LISTS = 200_000
# Corpus shingles per counting bucket. A bucket holds at most two subsets per shingle.
BUCKET_SHINGLES = 1_000_000

_MULTIPLE_OWNERS = -1
# Generating subsets takes many times the memory of the input sets, so it uses smaller chunks.
_CHUNK_FRACTION = 0.4
# Merging is also memory-intensive, so each bucket is range-partitioned at these signatures.
_HASH_RANGE_BOUNDS = np.arange(-7, 8) << 60
_OWNER_PACKET_SCHEMA = f"{PACKET_SCHEMA}, values ARRAY<BIGINT>"


def _to_fraction(threshold: float) -> Fraction:
    """Validate the threshold and convert it to the exact fraction of its decimal literal."""
    if not 0.01 <= threshold <= 1:
        raise ValueError("The threshold must be from 0.01 to 1.")
    return Fraction(threshold).limit_denominator(10**6)


def _resolve_signature_owners(
    signatures: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct signature with its owner, or `_MULTIPLE_OWNERS` if it has several."""
    order = np.argsort(signatures)
    signatures = signatures[order]
    owners = owners[order]
    run_starts = run_offsets(signatures)[:-1]
    has_one_owner = np.minimum.reduceat(owners, run_starts) == np.maximum.reduceat(
        owners, run_starts
    )
    return signatures[run_starts], np.where(
        has_one_owner, owners[run_starts], _MULTIPLE_OWNERS
    )


@dataclass(frozen=True)
class _Shingler:
    """Computes set metadata, subset signatures and shingle sets in three passes over the texts."""

    shingle_words: int
    bands: SizeBands

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = spaced_words(texts).ngrams(self.shingle_words)
        for doc_hashes in np.split(hashes, offsets[1:-1]):
            doc_hashes.sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        distinct_indices = np.flatnonzero(is_new)
        return hashes[distinct_indices[:-1]], np.searchsorted(distinct_indices, offsets)

    @staticmethod
    def _digests(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Hash each set to two 64-bit integers, reserving the first's lowest bit as a band flag."""
        digests = b"".join(map(xxhash.xxh3_128_digest, np.split(hashes, offsets[1:-1])))
        return np.frombuffer(digests, np.int64).reshape(-1, 2) & [~1, ~0]

    def describe(self, chunk: pa.RecordBatch) -> dict:
        hashes, offsets = self._sets(chunk["text"])
        digests = self._digests(hashes, offsets)
        allowances = self.bands.allowances(np.diff(offsets))
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": pa.StructArray.from_arrays(list(digests.T), ["owner", "rest"]),
            "allowance": allowances[:, 0],
            "allowance_above": allowances[:, 1],
        }

    def subsets(self, n_buckets: int, chunk: pa.RecordBatch) -> dict:
        hashes, offsets = self._sets(chunk["text"])
        signatures, set_indices, is_upper_band = Subsets(
            self.bands, hashes, offsets, both_bands=True
        ).occupied()
        owners = self._digests(hashes, offsets)[set_indices, 0] | is_upper_band
        signatures, owners = _resolve_signature_owners(signatures, owners)
        return pack_values(signatures % n_buckets, signatures, owners)

    def sets(self, chunk: pa.RecordBatch) -> dict:
        hashes, offsets = self._sets(chunk["text"])
        return {
            "doc_id": chunk["doc_id"],
            "n_shingles": np.diff(offsets),
            "shingles": to_binary(hashes, offsets),
        }


def _assign_classes(texts: DataFrame, shingler: _Shingler) -> DataFrame:
    """Return each row's shingle set metadata and the ``class_id`` of its duplicate class."""
    schema = """doc_id BIGINT, n_shingles BIGINT, digest STRUCT<owner: BIGINT, rest: BIGINT>,
                allowance BIGINT, allowance_above BIGINT"""
    set_metadata = stage(map_chunks(texts, shingler.describe, schema))
    min_ids = set_metadata.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    return lookup_join(set_metadata, digest=stage(min_ids)).selectExpr(
        *set_metadata.columns,
        "if(n_shingles = 0 OR doc_id IS NULL, doc_id, first_id) AS class_id",
    )


def _unique_signature_owners(
    batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Merge ``(signatures, owners)`` batches and return the owner of each unshared signature."""
    partitions = [(np.zeros(0, np.int64),) * 2] * (len(_HASH_RANGE_BOUNDS) + 1)
    for batch in batches:
        batch = _resolve_signature_owners(*batch)
        split_points = np.searchsorted(batch[0], _HASH_RANGE_BOUNDS)
        for i, new_entries in enumerate(
            zip(*(np.split(array, split_points) for array in batch))
        ):
            partitions[i] = _resolve_signature_owners(
                *map(np.append, partitions[i], new_entries)
            )
    partitions = [owners for _, owners in partitions]
    return np.concatenate([owners[owners != _MULTIPLE_OWNERS] for owners in partitions])


def _count_unique_keys(packets: DataFrame) -> DataFrame:
    """Count the keys unique to each owner in `_OWNER_PACKET_SCHEMA` packets, as ``id, total``."""

    def count_by_owner(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        for _, parts in group_by_destination(batches):
            keys_and_owners = (
                (unpack(part), part["values"].flatten().to_numpy()) for part in parts
            )
            owners, counts = value_counts(_unique_signature_owners(keys_and_owners))
            yield pa.array(owners), counts

    return sum_by_id(repartition_by_destination(packets), count_by_owner)


def _count_unique_subsets(
    texts: DataFrame, n_shingles: int, shingler: _Shingler
) -> DataFrame:
    """Count the subsets unique to each set in its two size bands, as ``owner, own, above``."""
    pack_subsets = partial(shingler.subsets, n_shingles // BUCKET_SHINGLES + 1)
    return (
        _count_unique_keys(
            map_chunks(
                texts.select("text"),
                pack_subsets,
                _OWNER_PACKET_SCHEMA,
                _CHUNK_FRACTION,
            )
        )
        .groupBy(F.expr("id & ~1 AS owner"))
        .agg(
            F.expr("sum(total * (~id & 1)) AS own"),
            F.expr("sum(total * (id & 1)) AS above"),
        )
    )


def _find_candidate_sets(
    texts: DataFrame, classes: DataFrame, shingler: _Shingler
) -> DataFrame:
    """Return ``set_no, doc_id, n_shingles, shingles`` for the classes left after subset pruning."""
    n_shingles = classes.selectExpr("coalesce(sum(n_shingles), 0)").first()[0]
    unique_counts = _count_unique_subsets(texts, n_shingles, shingler)
    candidates = (
        classes.filter("doc_id = class_id")
        .withColumn("owner", F.col("digest.owner"))
        .filter("allowance > 0 OR allowance_above > 0")
        .join(unique_counts, "owner", "left")
        .filter("coalesce(own, 0) < allowance OR coalesce(above, 0) < allowance_above")
    )
    candidate_texts = texts.join(
        stage(candidates.select("doc_id")), "doc_id", "left_semi"
    ).distinct()
    sets = map_chunks(
        candidate_texts,
        shingler.sets,
        "doc_id BIGINT, n_shingles BIGINT, shingles BINARY",
    )
    return sets.withColumn("set_no", F.monotonically_increasing_id())


def _compute_overlap_slack(
    sets: DataFrame, n_shingles: int, threshold: Fraction
) -> DataFrame:
    """Return ``set_no, doc_id, n_shingles, slack`` for sets with enough shared shingles to match.

    Sets of sizes ``m`` and ``n`` match if ``(1 + t) * overlap >= t * (m + n)``, and ``overlap`` is
    at most the mean of the number of shingles that each shares with any other set.
    """
    n_buckets = n_shingles // BUCKET_SHINGLES + 1

    def pack_shingles(chunk: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = from_binary(chunk["shingles"], np.int64)
        hashes, owners = _resolve_signature_owners(
            hashes, chunk["set_no"].to_numpy()[offsets_to_row_indices(offsets)]
        )
        return pa.record_batch(pack_values(hashes % n_buckets, hashes, owners))

    packets = sets.select("set_no", "shingles").mapInArrow(
        with_memory_release(
            lambda batches: map(pack_shingles, chunks(batches, "shingles"))
        ),
        _OWNER_PACKET_SCHEMA,
    )
    numerator, denominator = threshold.as_integer_ratio()
    return stage(
        sets.join(
            _count_unique_keys(packets).toDF("set_no", "private"), "set_no", "left"
        )
        .withColumn("shared", F.expr("n_shingles - coalesce(private, 0)"))
        .filter(f"{denominator} * shared >= {numerator} * n_shingles")
        .withColumn(
            "slack",
            F.expr(
                f"{denominator + numerator} * shared - {2 * numerator} * n_shingles"
            ),
        )
        .select("set_no", "doc_id", "n_shingles", "slack")
    )


def _entries(
    sets: DataFrame, bands: SizeBands, lengths: WorkerSingleton | None = None
) -> DataFrame:
    """Return ``signature, set_no`` index entries, or probes if posting list lengths are given."""

    def build_entries(chunk: pa.RecordBatch) -> pa.RecordBatch:
        subsets = Subsets(
            bands, *from_binary(chunk["shingles"], np.uint64), lengths is not None
        )
        signatures, rows = (
            subsets.probes(lengths.get()) if lengths else subsets.index_entries()
        )
        return pa.record_batch(
            {"signature": signatures, "set_no": chunk["set_no"].take(rows)}
        )

    return sets.select("set_no", "shingles").mapInArrow(
        with_memory_release(
            lambda batches: map(
                build_entries, chunks(batches, "shingles", _CHUNK_FRACTION)
            )
        ),
        "signature BIGINT, set_no BIGINT",
    )


def _longest_posting_list_lengths(list_lengths: DataFrame) -> WorkerSingleton:
    """Collect the lengths of the longest posting lists into a `PostingListLengths`.

    The length cutoff is the smallest power of two that keeps at most `MAX_COSTED_LISTS` lists.
    """
    length_bin = F.floor(F.log2("_load"))
    histogram = sorted(list_lengths.groupBy(length_bin).count().collect(), reverse=True)
    totals = accumulate(count for _, count in histogram)
    top_bins = [
        bin_id
        for (bin_id, _), total in zip(histogram, totals)
        if total <= MAX_COSTED_LISTS
    ]
    longest = (
        list_lengths.filter(length_bin.isin(top_bins)).toArrow().sort_by("signature")
    )
    return WorkerSingleton(
        PostingListLengths, *(column.to_numpy() for column in longest.columns)
    )


def _build_candidate_groups(
    sets: DataFrame, slacks: DataFrame, bands: SizeBands
) -> DataFrame:
    """Assign sets to candidate groups, split so that two negative-slack sets are never compared."""
    index = _entries(sets, bands)
    list_lengths = index.groupBy("signature").agg(F.count("*").alias("_load"))
    long_lists = stage(list_lengths.filter(f"_load >= {MIN_COSTED_LENGTH}"))
    probes = stage(_entries(sets, bands, _longest_posting_list_lengths(long_lists)))

    probed_lists = probes.groupBy("signature").agg(
        F.min("set_no").alias("team"), F.max("set_no").alias("last")
    )
    postings = salted_join(
        index, stage(probed_lists), "signature", find_hot_keys(long_lists, "signature")
    )
    matched_postings = stage(
        postings.filter("team != last OR set_no != team").drop("last")
    )
    matched_probes = lookup_join(
        probes, signature=stage(matched_postings.select("signature", "team").distinct())
    )
    roles = matched_postings.selectExpr("team", "set_no", "false AS probes").union(
        matched_probes.selectExpr("team", "set_no", "true")
    )
    members = roles.groupBy("team", "set_no").agg(
        F.expr("bool_or(probes) AS probes"), F.expr("bool_or(NOT probes) AS indexed")
    )
    split_groups = members.join(slacks, "set_no").selectExpr(
        "set_no",
        "doc_id",
        "n_shingles",
        """stack(2, 2 * team, probes AND slack >= 0, indexed,
                   2 * team + 1, probes AND slack < 0, indexed AND slack >= 0)
           AS (team, probes, indexed)""",
    )
    return stage(split_groups.filter("probes OR indexed"))


def _candidates(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the duplicate classes of all rows, the candidate groups and the candidate sets."""
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")
    texts = select_id_and_text(docs)
    shingler = _Shingler(shingle_words, SizeBands(threshold))
    classes = stage(_assign_classes(texts, shingler))
    candidate_sets, metrics = stage_with_metrics(
        _find_candidate_sets(texts, classes, shingler),
        n_shingles="coalesce(sum(n_shingles), 0)",
    )
    slacks = _compute_overlap_slack(candidate_sets, metrics["n_shingles"], threshold)
    sets = candidate_sets.join(slacks, "set_no", "left_semi")
    return (
        classes,
        _build_candidate_groups(sets, slacks, shingler.bands),
        candidate_sets,
    )


def find_duplicate_classes(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """Return ``doc_id, n_shingles, class_id`` for every row.

    ``class_id`` is the smallest ``doc_id`` with an identical shingle set.
    """
    classes = _assign_classes(
        select_id_and_text(docs), _Shingler(shingle_words, SizeBands(Fraction(1)))
    )
    return classes.select("doc_id", "n_shingles", "class_id")


def find_similar_class_pairs(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``a, b, similarity`` (``a < b``) for duplicate class pairs that meet the threshold.

    The output is quadratic in the size of a near-duplicate group, unlike `find_similarity_groups`.
    """

    def build_pairs() -> DataFrame:
        _, groups, sets = _candidates(docs, shingle_words, _to_fraction(threshold))
        return find_similar_pairs(groups, sets, _to_fraction(threshold))

    return materialize_steps(docs.sparkSession, build_pairs)


def find_similarity_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, class_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component of similar
    documents, including its own. ``class_id`` is the smallest with an identical shingle set.
    """

    def assign_components() -> DataFrame:
        classes, groups, sets = _candidates(
            docs, shingle_words, _to_fraction(threshold)
        )
        components = connected_components(
            find_spanning_edges(groups, sets, _to_fraction(threshold))
        )
        class_components = stage(components.toDF("class_id", "component"))
        return lookup_join(classes, "left", class_id=class_components).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, class_id) AS component_id",
            "class_id",
        )

    return materialize_steps(docs.sparkSession, assign_components)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each group from `find_similarity_groups`.

    Ties on ``doc_id`` are broken by the greatest text, then by the greatest row cast to a string.
    Rows with a null ``doc_id`` are always kept.
    """
    groups = find_similarity_groups(docs, shingle_words, threshold).dropna(
        subset="doc_id"
    )
    id_flags = groups.groupBy("doc_id").agg(
        F.expr("bool_or(doc_id != component_id) AS goes"),
        F.expr("count(*) > 1 AS repeats"),
    )
    duplicate_ids, metrics = stage_with_metrics(
        id_flags.filter("goes OR repeats"), ties="count_if(NOT goes)"
    )
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    unique_rows = rows.join(duplicate_ids, "doc_id", "left_anti").select("row.*")
    if not metrics["ties"]:
        return unique_rows
    tiebreak_order = F.desc("row.text"), F.col("row").cast("string").desc()
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(*tiebreak_order)
    )
    tied_rows = rows.join(
        duplicate_ids.filter("NOT goes"), "doc_id", "left_semi"
    ).withColumn("turn", row_number)
    return unique_rows.union(tied_rows.filter("turn = 1").select("row.*"))
