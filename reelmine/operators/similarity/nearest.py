"""Exact k-nearest-neighbour search by Jaccard similarity, without an all-pairs comparison.

A set's pruning threshold (``bar``) is the similarity of its ``k``-th best neighbour so far. Initial
thresholds come from sets that share a rare element and from cheap seed candidates for the popular
elements. Probing the smallest sets in each popular element's posting list then raises them.
Finally, each set scans the rest of those lists by ascending size, stopping once the sets are too
large to reach its threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.set_table import (
    MASKS,
    POPULAR_BOUND,
    SetTable,
    overlap_bound_sql,
)
from reelmine.operators.sets import symmetrise_pairs
from reelmine.operators.similarity.copies import Copies
from reelmine.operators.similarity.nearby import find_rare_element_neighbours
from reelmine.operators.similarity.overlap import filter_qualifying_pairs
from reelmine.operators.similarity.pairing import BAR, OverlapThreshold, meetings
from reelmine.plans.blocks import block_count, factorise_rows, map_blocks
from reelmine.plans.ordering import running_totals, top_per_group
from reelmine.plans.skew import lookup_join, tiled_join
from reelmine.plans.staging import stage, stage_with_count

# Posting lists are split into slices of 1, 2, 4 ... sets. This many are used to raise thresholds.
FIRST_SLICES = 4
# Sets up to this size receive the posting lists of their rare elements. Larger sets are joined.
SMALL_SIZE = 1_000

_OVERLAP = OverlapThreshold.of_overlap(1)
_DESCRIBED = ("set_id", "size", "popular", *MASKS)


def nearest_sets(table: SetTable, k: int = 5) -> DataFrame:
    """Return each set's ``k`` most similar overlapping sets as ``a, rank, b, similarity``.

    Ties go to the smaller id. In a group of duplicate sets, only the first ``k + 1`` can be
    neighbours of any set, and the remaining duplicates all have the first ``k`` as neighbours.
    """
    duplicates = Copies.of(table)
    if not duplicates.n_groups:
        return _search_neighbours(table, k)
    large_groups = duplicates.groups.filter(f"n_copies > {k + 1}")
    representatives = stage(top_per_group(large_groups, "first", "set_id", k + 1))
    redundant_sets = large_groups.join(representatives, "set_id", "left_anti")
    group_neighbours = representatives.filter(f"rank <= {k}").selectExpr(
        "first", "rank", "set_id AS b"
    )
    return _search_neighbours(table.without(redundant_sets), k).union(
        lookup_join(redundant_sets, first=group_neighbours).selectExpr(
            "set_id", "rank", "b", "1D"
        )
    )


def _search_neighbours(table: SetTable, k: int) -> DataFrame:
    rare_pairs = stage(find_rare_element_neighbours(table, k, SMALL_SIZE))
    lower_bounds = rare_pairs.selectExpr(
        "a", "b", "weight / (size_a + size_b - weight) AS similarity"
    )
    initial_top_k = stage(
        _rank_top_k(lower_bounds.union(_seed_neighbours(table, k)), k)
    )
    unverified = rare_pairs.filter("least(popular_a, popular_b) > 0")
    unverified = _to_candidate_pairs(
        unverified.withColumnsRenamed({"a": "set_id_a", "b": "set_id_b"}), "ab"
    )

    sets = table.parts.withColumn("popular", F.expr(POPULAR_BOUND))
    explode_sql = "posexplode(elements) AS (place, element)"
    # A pair only needs to match on its rarest shared element, and in that case ``most`` is an
    # upper bound on its overlap.
    popular_entries = (
        sets.selectExpr("*", explode_sql)
        .filter("place < n_popular")
        .selectExpr(*_DESCRIBED, "element", "if(is_split, size, place + 1) AS most")
        .filter("most >= 2")
    )
    posting_heads = stage(
        top_per_group(popular_entries, "element", "size, set_id", 2**FIRST_SLICES - 1)
    )
    candidates = unverified.union(
        _probe_candidates(
            _with_thresholds(popular_entries, initial_top_k, k),
            posting_heads,
            "element",
        )
    )
    if table.largest > SMALL_SIZE or table.has_split_sets:
        rare_entries = (
            _with_thresholds(
                sets.filter(f"size > {SMALL_SIZE} OR is_split"), initial_top_k, k
            )
            .selectExpr("*", "size AS n_shareable", explode_sql)
            .filter("place >= n_popular")
            .selectExpr(*_DESCRIBED, *BAR, "element", "true AS as_x", "true AS counts")
        )
        candidates = candidates.union(
            meetings(rare_entries, ["element"], table.n_members, _OVERLAP)
        )
    top_k = stage(_update_top_k(initial_top_k, candidates, table, k))

    probe_inputs = _assign_probe_slices(
        _with_thresholds(popular_entries, top_k, k), table.largest
    )
    remaining, n_remaining = stage_with_count(
        _probe_candidates(*probe_inputs, "element", "slice")
    )
    return _update_top_k(top_k, remaining, table, k) if n_remaining else top_k


def _with_thresholds(rows: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    """Add each set's threshold ``bar`` (0 until it has ``k`` neighbours) and tie-break ``bar_id``."""
    thresholds = top_k.filter(f"rank = {k}").selectExpr(
        "a AS set_id", "similarity AS bar", "b AS bar_id"
    )
    joined = lookup_join(rows, "left", set_id=thresholds).fillna(0, "bar")
    return joined.withColumn("bar_id", F.coalesce("bar_id", "set_id"))


def _assign_probe_slices(
    entries: DataFrame, largest: int
) -> tuple[DataFrame, DataFrame]:
    """Return query entries, one per remaining ``slice`` to probe, and postings in their own slice.

    A stop marker for each entry is sorted into its element's posting list, so counting the
    postings before the marker gives the length of its scan.
    """
    size_limit_sql = (
        f"least(floor(try_divide(most, bar) + 1e-6D) + most - size, {largest}L)"
    )
    # If sets at the size limit can only tie with the threshold, the scan stops at ``bar_id``.
    sort_key_sql = """struct(if(is_stop, limit + int(NOT ties), size) AS size,
                     CASE WHEN NOT is_stop THEN set_id WHEN ties THEN bar_id END AS id, is_stop)"""
    markers = (
        entries.selectExpr(
            "*", f"{size_limit_sql} AS limit", "explode(array(false, true)) AS is_stop"
        )
        .filter("NOT is_stop OR most / size >= bar")
        .selectExpr("*", "try_divide(most, size + limit - most) = bar AS ties")
        .selectExpr(*entries.columns, "is_stop", f"{sort_key_sql} AS mark")
    )
    counted = running_totals(
        stage(markers), "element", "mark", n_holders="int(NOT is_stop)"
    )
    sliced = counted.selectExpr(
        *entries.columns, "is_stop", "length(bin(n_holders)) AS slice"
    )
    sliced = stage(sliced.filter(f"slice > {FIRST_SLICES}"))
    probe_slices = F.explode(F.sequence(F.lit(FIRST_SLICES + 1), "slice"))
    return sliced.filter("is_stop").withColumn("slice", probe_slices), sliced.filter(
        "NOT is_stop"
    )


def _probe_candidates(queries: DataFrame, postings: DataFrame, *keys: str) -> DataFrame:
    """Return zero-weight pairs, as in `meetings`, for sets that may reach a query's threshold."""

    def with_suffix(entries: DataFrame, suffix: str, *extra_columns: str) -> DataFrame:
        renamed = (f"{column} AS {column}_{suffix}" for column in (*_DESCRIBED, "most"))
        return entries.selectExpr(*keys, *extra_columns, *renamed)

    max_overlap_sql = f"least(most_s, most_h, {overlap_bound_sql('s', 'h')}, {overlap_bound_sql('h', 's')})"
    candidates = (
        tiled_join(
            with_suffix(queries, "s", "bar", "bar_id"),
            with_suffix(postings, "h"),
            *keys,
        )
        .selectExpr(
            "*", f"{max_overlap_sql} AS most", "most / (size_s + size_h - most) AS best"
        )
        .filter("set_id_s != set_id_h AND most >= 2")
        .filter("best > bar OR best = bar AND set_id_h <= bar_id")
    )
    return _to_candidate_pairs(candidates.selectExpr("*", "0L AS weight"), "sh")


def _to_candidate_pairs(pairs: DataFrame, suffixes: str) -> DataFrame:
    """Put each pair's smaller set first. ``suffixes`` holds the two one-letter column suffixes."""
    structs_sql = ", ".join(
        f"struct(size_{s} size, set_id_{s} id, popular_{s} popular)" for s in suffixes
    )
    ordered = pairs.selectExpr(
        f"least({structs_sql}) AS small", f"greatest({structs_sql}) AS large", "weight"
    )
    return ordered.selectExpr(
        *(
            "small.id AS x",
            "large.id AS y",
            "small.size AS size_x",
            "large.size AS size_y",
        ),
        *("small.popular AS popular_x", "large.popular AS popular_y", "weight"),
    )


def _update_top_k(
    top_k: DataFrame, candidates: DataFrame, table: SetTable, k: int
) -> DataFrame:
    """Score ``candidates`` and merge them into the current top ``k`` ``a, b, similarity`` rows."""
    pairs = candidates.groupBy(*candidates.drop("weight").columns).agg(
        F.expr("max(weight) AS weight")
    )
    overlaps = table.popular_only().count_shared(pairs, "popular_y")
    scored = symmetrise_pairs(
        filter_qualifying_pairs(overlaps, "weight + n_shared", _OVERLAP).drop(
            "n_common"
        )
    )
    return _rank_top_k(top_k.select("a", "b", "similarity").union(scored), k)


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    """Return the top ``a, rank, b, similarity`` rows by the max of each pair's one or two scores."""
    rank_sql = "dense_rank() OVER (PARTITION BY a ORDER BY similarity DESC, b)"
    candidates = (
        scored.selectExpr("*", f"{rank_sql} AS place")
        .filter(f"place <= {2 * k}")
        .groupBy("a", "b")
        .agg(F.expr("max(similarity) AS similarity"))
    )
    nearest = top_per_group(candidates, "a", "similarity DESC, b", k)
    return nearest.select("a", "rank", "b", "similarity")


def _seed_neighbours(table: SetTable, k: int) -> DataFrame:
    """Return the top ``k`` seed candidates for each set ``a`` as ``a, b, similarity``.

    Each popular element contributes the ``k + 1`` smallest sets containing it, which avoids a full
    self-join. Using the number of times a candidate appears as its overlap gives a lower bound on
    the similarity. The bound is exact for a neighbour whose only shared element is popular, and
    such a neighbour is always a candidate.
    """
    members = table.parts.selectExpr(
        "set_id", "size", "part", "explode(slice(elements, 1, n_popular)) AS element"
    )
    posting_lists = (
        top_per_group(members, "element", "size, set_id", k + 1)
        .groupBy("element")
        .agg(F.expr("collect_list(struct(size, set_id)) AS holders"))
        .filter("size(holders) > 1")
    )
    n_blocks = block_count(posting_lists.sparkSession, table.n_members * k)
    candidates = lookup_join(members, element=stage(posting_lists)).selectExpr(
        "set_id", "size", "holders", f"pmod(hash(set_id, part), {n_blocks}) AS block"
    )
    id_type = dict(candidates.dtypes)["set_id"]
    schema = f"a {id_type}, b {id_type}, similarity DOUBLE"
    top_k = map_blocks(candidates, partial(_keep_top_k, k), schema)
    if not table.has_split_sets:
        return top_k
    return top_k.groupBy("a", "b").agg(F.expr("max(similarity) AS similarity"))


def _keep_top_k(k: int, offers: pa.Table) -> Iterator[pa.Table]:
    candidates = pa.Table.from_struct_array(pc.list_flatten(offers["holders"]))
    query_codes, query_rows = factorise_rows(offers["set_id"].to_numpy())
    candidate_codes, candidate_rows = factorise_rows(candidates["set_id"].to_numpy())
    queries = offers.select(["set_id", "size"]).take(query_rows)
    candidates = candidates.take(candidate_rows)
    parent_codes = query_codes[pc.list_parent_indices(offers["holders"]).to_numpy()]
    pair_codes, overlap = np.unique(
        parent_codes * len(candidates) + candidate_codes, return_counts=True
    )
    a, b = np.divmod(pair_codes, len(candidates))
    similarity = overlap / (
        queries["size"].to_numpy()[a] + candidates["size"].to_numpy()[b] - overlap
    )
    non_self = np.flatnonzero(
        queries["set_id"].to_numpy()[a] != candidates["set_id"].to_numpy()[b]
    )
    ranked = non_self[np.lexsort((-similarity[non_self], a[non_self]))]
    top_indices = ranked[
        np.arange(len(ranked)) - np.searchsorted(a[ranked], a[ranked]) < k
    ]
    yield pa.table(
        {
            "a": queries["set_id"].take(a[top_indices]),
            "b": candidates["set_id"].take(b[top_indices]),
            "similarity": similarity[top_indices],
        }
    )
