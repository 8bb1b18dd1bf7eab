"""Exact Jaccard verification of candidate sets, without materialising the candidate pairs.

Candidates are ``team, set_no, doc_id, n_shingles, probes, indexed`` rows, where ``team`` identifies
a candidate group. Within a group, every probe set is compared with every indexed set. Each group
is split into tiles of bounded size. A task computes a tile's intersection sizes with bitmaps and
returns only the edges between similar documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.arrays import offsets_to_row_indices, run_offsets
from reelmine.llm.texts import chunks
from reelmine.operators.graph.components import (
    connected_components,
    find_component_roots,
)
from reelmine.plans.memory import with_memory_release
from reelmine.plans.skew import lookup_join, parallelism
from reelmine.plans.staging import stage, stage_with_metrics

# Shingle budget for each side of a tile. The per-set overhead also bounds the number of sets.
TILE_SHINGLES = 500_000
SET_OVERHEAD = 1_000
# When only connectivity is needed, groups with more tiles are first compared with a few pivot sets.
CROWDED_TILES = 16
PIVOTS = 32

_MEMBER_COLUMNS = ("set_no", "doc_id", "n_shingles")


def _build_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set, with a bit for each element that occurs in more than one set."""
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    set_idx = np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]
    runs = run_offsets(elements[order])
    is_shared = np.diff(runs) > 1
    run_idx = offsets_to_row_indices(runs)
    bit_idx = (np.cumsum(is_shared) - 1)[run_idx[is_shared[run_idx]]]
    bitmaps = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.int64)
    word_idx = set_idx[is_shared[run_idx]] * bitmaps.shape[1] + (bit_idx >> 6)
    np.add.at(bitmaps.ravel(), word_idx, 1 << (bit_idx & 63))
    return bitmaps.view(np.uint64)


def _find_tile_edges(
    tile: list[dict], threshold: Fraction, spanning: bool
) -> dict[str, np.ndarray]:
    doc_ids, sizes, is_probe, is_indexed = (
        np.array([member[name] for member in tile])
        for name in ("doc_id", "n_shingles", "probes", "indexed")
    )
    bitmaps = _build_bitmaps(
        [np.frombuffer(member["shingles"], np.uint64) for member in tile]
    )
    left = np.flatnonzero(is_probe)
    right = np.flatnonzero(is_indexed)
    intersection_sizes = np.empty((len(left), len(right)), np.int64)
    indexed_bitmaps = bitmaps[right]
    for i, probe_bitmap in enumerate(bitmaps[left]):
        intersection_sizes[i] = np.bitwise_count(indexed_bitmaps & probe_bitmap).sum(1)
    union_sizes = sizes[left, None] + sizes[right] - intersection_sizes
    is_similar = (
        intersection_sizes * threshold.denominator >= union_sizes * threshold.numerator
    )
    rows, columns = np.nonzero(is_similar & (doc_ids[left, None] != doc_ids[right]))
    if spanning:
        roots = find_component_roots(len(tile), left[rows], right[columns])
        is_non_root = roots != np.arange(len(tile))
        return {"a": doc_ids[roots[is_non_root]], "b": doc_ids[is_non_root]}
    endpoints = np.sort([doc_ids[left[rows]], doc_ids[right[columns]]], axis=0)
    return {
        "a": endpoints[0],
        "b": endpoints[1],
        "similarity": (intersection_sizes / union_sizes)[rows, columns],
    }


def _with_grid_sizes(candidates: DataFrame) -> DataFrame:
    """Add each group's tile grid dimensions, dropping groups that lack probe or indexed sets."""
    weight = f"sum(n_shingles + {SET_OVERHEAD})"
    grids = candidates.groupBy("team").agg(
        F.expr(f"ceil({weight} FILTER (WHERE probes) / {TILE_SHINGLES}) AS n_rows"),
        F.expr(f"ceil({weight} FILTER (WHERE indexed) / {TILE_SHINGLES}) AS n_columns"),
        F.expr("count(*) AS n_sets"),
    )
    return lookup_join(candidates, team=stage(grids.dropna()))


def _compare_candidates(
    sized_candidates: DataFrame, sets: DataFrame, threshold: Fraction, spanning: bool
) -> DataFrame:
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            member
            for chunk in chunks(batches, "shingles")
            for member in chunk.to_pylist()
        )
        for _, tile in groupby(members, itemgetter("team", "tile")):
            edges = _find_tile_edges(list(tile), threshold, spanning)
            if len(edges["a"]):
                yield pa.record_batch(edges)

    row = "pmod(xxhash64(set_no), n_rows)"
    column = "pmod(xxhash64(set_no), n_columns)"
    row_tiles = (
        f"transform(sequence(0, n_columns - 1), other -> {row} * n_columns + other)"
    )
    column_tiles = (
        f"transform(sequence(0, n_rows - 1), other -> other * n_columns + {column})"
    )
    tiles = f"array_union(if(probes, {row_tiles}, array()), if(indexed, {column_tiles}, array()))"
    with_shingles = lookup_join(
        sized_candidates, set_no=sets.select("set_no", "shingles")
    )
    members = with_shingles.selectExpr("*", f"explode({tiles}) AS tile").selectExpr(
        "team",
        "tile",
        "doc_id",
        "n_shingles",
        f"probes AND tile DIV n_columns = {row} AS probes",
        f"indexed AND tile % n_columns = {column} AS indexed",
        "shingles",
    )
    partitioned = members.repartition(parallelism(sets.sparkSession), "team", "tile")
    schema = (
        "a BIGINT, b BIGINT" if spanning else "a BIGINT, b BIGINT, similarity DOUBLE"
    )
    return partitioned.sortWithinPartitions("team", "tile").mapInArrow(
        with_memory_release(compare_tiles), schema
    )


def find_similar_pairs(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``a, b, similarity``, with ``a < b``, for each candidate pair that meets ``threshold``."""
    edges = _compare_candidates(
        stage(_with_grid_sizes(candidates)), sets, threshold, spanning=False
    )
    return edges.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))


def find_spanning_edges(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``a, b`` edges that form the same connected components as `find_similar_pairs`.

    A large group is usually a single cluster of near-duplicates. A few pivots connect most of it in
    linear time, leaving only pairs with an endpoint outside its largest component to compare.
    """
    is_large = f"double(n_rows) * n_columns > {CROWDED_TILES}"
    sized_candidates, metrics = stage_with_metrics(
        _with_grid_sizes(candidates), crowded=f"count_if({is_large})"
    )
    if not metrics["crowded"]:
        return stage(
            _compare_candidates(sized_candidates, sets, threshold, spanning=True)
        )

    large_groups = sized_candidates.filter(is_large)
    with_pivots = large_groups.withColumns(
        {
            "probes": F.expr(f"pmod(xxhash64(team, set_no), n_sets) < {PIVOTS}"),
            "indexed": F.lit(True),
        }
    ).select(candidates.columns)
    first_pass = stage(
        sized_candidates.filter(f"NOT {is_large}").unionByName(
            _with_grid_sizes(with_pivots)
        )
    )
    edges = stage(_compare_candidates(first_pass, sets, threshold, spanning=True))

    components = stage(connected_components(edges).toDF("doc_id", "component"))
    with_components = stage(
        lookup_join(large_groups, "left", doc_id=components).withColumn(
            "component", F.coalesce("component", "doc_id")
        )
    )
    component_sizes = with_components.groupBy("team", "component").count()
    largest_components = component_sizes.groupBy("team").agg(
        F.max(F.struct("count", "component")).alias("core")
    )
    flagged = lookup_join(with_components, team=stage(largest_components)).selectExpr(
        "*", "component != core.component AS outside"
    )
    # Sets outside the largest component probe the whole group. Sets inside it probe only those
    # outside, under a separate group key (~team).
    remaining = flagged.selectExpr(
        *_MEMBER_COLUMNS,
        """stack(2, team, probes AND outside, indexed,
                   ~team, probes AND NOT outside, indexed AND outside)
           AS (team, probes, indexed)""",
    ).filter("probes OR indexed")
    second_pass = stage(_with_grid_sizes(stage(remaining)))
    return edges.union(
        stage(_compare_candidates(second_pass, sets, threshold, spanning=True))
    )
