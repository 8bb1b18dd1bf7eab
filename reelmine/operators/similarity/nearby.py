"""Nearest-neighbour candidates among sets sharing a rare element, without shuffling all such pairs.

Each block of small sets receives the posting list of each of their rare elements. It therefore sees
every rare element that one of its sets shares with any other set, so only the popular elements'
contribution to the similarity is unknown. Tasks emit only pairs that can still be in a set's top k.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.set_table import POPULAR_BOUND, SetTable
from reelmine.plans import locality
from reelmine.plans.blocks import factorise_rows, concat_ranges, run_starts
from reelmine.plans.staging import stage, stage_with_metrics

# Number of set co-occurrences that a task counts per batch.
BATCH_MEETINGS = 200_000

_SET_COLUMNS = ("set_id", "size", "popular", "is_small")


def find_rare_element_neighbours(
    table: SetTable, k: int, max_small_size: int
) -> DataFrame:
    """Return pairs ``a, b`` with their ``size``, ``popular`` and rare-element overlap ``weight``.

    Includes every ``b`` among the ``k`` nearest neighbours of ``a`` if the two share a rare element
    and either is small, meaning unsplit and with at most ``max_small_size`` elements.
    """
    rare_parts = table.parts.selectExpr(
        "set_id",
        "size",
        f"{POPULAR_BOUND} AS popular",
        f"size <= {max_small_size} AND NOT is_split AS is_small",
        "slice(elements, n_popular + 1, size(elements)) AS elements",
    )
    label_sql = locality.row_label("filter(holders, own -> own.is_small).set_id")
    posting_lists = stage(
        rare_parts.selectExpr(*_SET_COLUMNS, "explode(elements) AS element")
        .repartition("element")
        .groupBy("element")
        .agg(F.expr(f"collect_list(struct({', '.join(_SET_COLUMNS)})) AS holders"))
        .filter("size(holders) > 1")
        .selectExpr(
            "element",
            f"{label_sql} AS label",
            *(f"holders.{n} AS {n}" for n in _SET_COLUMNS),
        )
    )
    explode_sql = "inline(arrays_zip(set_id, is_small))"
    set_loads, metrics = stage_with_metrics(
        posting_lists.selectExpr("element", "label", "size(set_id) AS n", explode_sql)
        .filter("is_small")
        .groupBy("set_id")
        .agg(
            F.expr(f"{locality.key_label('element')} AS label"),
            F.expr("sum(n) AS load"),
        ),
        total="coalesce(sum(load), 0)",
    )
    blocks, n_blocks = locality.assign(set_loads, "set_id", metrics["total"])
    small_sets = table.as_join_side(rare_parts.filter("is_small")).join(
        blocks, "set_id"
    )
    block_elements = small_sets.selectExpr(
        "block", "explode(elements) AS element"
    ).repartition("element")
    block_postings = (
        block_elements.distinct()
        .join(table.as_join_side(posting_lists), "element")
        .select("block", *_SET_COLUMNS)
    )

    id_type = dict(table.parts.dtypes)["set_id"]
    count_columns = "size_a", "size_b", "popular_a", "popular_b", "weight"
    schema = ", ".join(
        [f"a {id_type}, b {id_type}", *(f"{name} BIGINT" for name in count_columns)]
    )
    queries = blocks.selectExpr("set_id AS asker", "block AS block")
    return locality.map_with_rows(
        queries, block_postings, n_blocks, partial(_search_block, k), schema
    )


def _search_block(k: int, askers: pa.Table, lists: pa.Table) -> pa.Table:
    postings = pa.table({name: pc.list_flatten(lists[name]) for name in _SET_COLUMNS})
    set_codes, unique_rows = factorise_rows(postings["set_id"].to_numpy())
    sets = postings.take(unique_rows).combine_chunks()
    is_query = pc.is_in(sets["set_id"], askers["asker"]).to_numpy()
    is_large = ~sets["is_small"].to_numpy()
    lengths = pc.list_value_length(lists["set_id"]).to_numpy()
    fan_out = lengths.repeat(lengths)
    ends = np.cumsum(lengths).repeat(lengths)

    query_rows = np.flatnonzero(is_query[set_codes])
    query_rows = query_rows[np.argsort(set_codes[query_rows])]
    loads = np.bincount(set_codes[query_rows], fan_out[query_rows]).astype(np.int64)
    split_points = run_starts(
        (np.cumsum(loads) // BATCH_MEETINGS)[set_codes[query_rows]]
    )[1:]
    results = []
    for batch in np.split(query_rows, split_points):
        a = set_codes[batch].repeat(fan_out[batch])
        b = set_codes[concat_ranges(ends[batch], fan_out[batch])]
        pair_codes, weight = np.unique((a * len(sets) + b)[a != b], return_counts=True)
        a, b = np.divmod(pair_codes, len(sets))
        # Large sets are not assigned to a block, so emit their pairs from the small sets' blocks.
        mirror = np.flatnonzero(is_large[b])
        a, b, weight = (
            np.append(a, b[mirror]),
            np.append(b, a[mirror]),
            np.append(weight, weight[mirror]),
        )
        results.append(_prune_candidates(k, sets, a, b, weight))
    return pa.concat_tables(results).combine_chunks()


def _prune_candidates(
    k: int, sets: pa.Table, a: np.ndarray, b: np.ndarray, weight: np.ndarray
) -> pa.Table:
    """Keep pairs that can still be in a set's top ``k``. Each set's pairs must be sorted by ``b``."""
    size = sets["size"].to_numpy()
    popular = sets["popular"].to_numpy()
    max_overlap = np.minimum(
        weight + np.minimum(popular[a], popular[b]), np.minimum(size[a], size[b])
    )
    lower_bound, upper_bound = (
        overlap / (size[a] + size[b] - overlap) for overlap in (weight, max_overlap)
    )
    ranked = np.lexsort((-lower_bound, a))
    kth_rows = ranked[
        np.arange(len(a)) - np.searchsorted(a[ranked], a[ranked]) == k - 1
    ]
    threshold = np.zeros(len(sets))
    threshold_id = np.zeros(len(sets), np.int64)
    threshold[a[kth_rows]], threshold_id[a[kth_rows]] = (
        lower_bound[kth_rows],
        b[kth_rows],
    )
    is_candidate = (upper_bound > threshold[a]) | (upper_bound == threshold[a]) & (
        b <= threshold_id[a]
    )

    side_indices = {"a": a[is_candidate], "b": b[is_candidate]}
    columns = {side: sets["set_id"].take(idx) for side, idx in side_indices.items()}
    for name in ("size", "popular"):
        columns |= {
            f"{name}_{side}": sets[name].take(idx) for side, idx in side_indices.items()
        }
    return pa.table(columns | {"weight": weight[is_candidate]})
