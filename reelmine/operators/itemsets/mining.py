"""Exact frequent itemset mining with SON, Apriori or FP-growth."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, islice

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmine.operators.itemsets import chunks, search
from reelmine.operators.itemsets.chunks import item_bitsets
from reelmine.operators.itemsets.search import (
    SearchCriteria,
    mine_depth_first,
    to_record_batches,
)
from reelmine.operators.itemsets.support import (
    basket_rows,
    baskets_holding,
    common_item_threshold,
    frequent_items,
)
from reelmine.operators.set_table import SetTable
from reelmine.operators.similarity.overlap import count_candidate_overlaps
from reelmine.operators.similarity.pairing import OverlapThreshold
from reelmine.plans.blocks import map_blocks
from reelmine.plans.skew import lookup_join, parallelism, tiled_join
from reelmine.plans.staging import stage, stage_with_count, stage_with_metrics

# SON checks every pair of frequent items in every chunk, so the item count must stay small.
SON_MAX_ITEMS = 512
# Below this per-chunk support, too many itemsets are locally frequent by chance.
SON_MIN_LOCAL_SUPPORT = 10
# Above this many candidates, SON falls back to Apriori for the whole job.
SON_MAX_CANDIDATES = 100_000
# MLlib collects the frequent items on the driver and stores each basket as an array.
FP_GROWTH_MAX_ITEMS = 100_000

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _FirstLevel:
    """The frequent ``items``, their count, and the number of basket rows containing them."""

    items: SetTable
    n_items: int
    n_rows: int
    goal: SearchCriteria

    @classmethod
    def of(cls, items: SetTable, criteria: SearchCriteria) -> _FirstLevel:
        if min(criteria.min_support, criteria.max_size) < 1:
            raise ValueError("min_support and max_size must be at least 1")
        supports = frequent_items(items, criteria.min_support)
        n_items, n_rows = supports.selectExpr(
            "count(*)", "coalesce(sum(support), 0)"
        ).first()
        return cls(items.at_least(criteria.min_support), n_items, n_rows, criteria)

    @property
    def min_support(self) -> int:
        return self.goal.min_support

    @property
    def item_type(self) -> str:
        return dict(self.items.parts.dtypes)["set_id"]

    @property
    def rows(self) -> DataFrame:
        return basket_rows(self.items)

    @property
    def supports(self) -> DataFrame:
        return frequent_items(self.items, self.min_support)


def frequent_itemsets(
    items: SetTable, min_support: int, method: str = "son", max_size: int | None = None
) -> DataFrame:
    """Return ``items, support`` for all itemsets of size 1 to ``max_size`` meeting ``min_support``.

    All methods return the same rows:

    - ``son`` (Savasere, Omiecinski and Navathe, 1995) mines each chunk of baskets independently,
      then counts the candidates globally. It takes two passes and suits high support thresholds.
    - ``apriori`` (Agrawal and Srikant, 1994) mines level by level using joins. It handles any
      support threshold, item count and basket size.
    - ``fpgrowth`` (Han, Pei and Yin, 2000) uses the MLlib implementation.

    If the data exceeds the limits of ``son`` or ``fpgrowth``, logs the reason and falls back to
    ``apriori``.
    """
    if method not in _METHODS:
        raise ValueError(f"method must be one of {', '.join(_METHODS)}")
    first = _FirstLevel.of(
        items, SearchCriteria(min_support, math.inf if max_size is None else max_size)
    )
    if min(first.n_items, first.goal.max_size) <= 1:
        return _singletons(first)
    return _METHODS[method](first)


def maximal_frequent_itemsets(items: SetTable, min_support: int) -> DataFrame:
    """Return the `frequent_itemsets` with no frequent superset, without enumerating subsets.

    Each search branch emits the itemsets it cannot extend. Each of these candidates is then
    compared only with the candidates that contain its least common item.
    """
    first = _FirstLevel.of(items, SearchCriteria(min_support, maximal=True))
    candidates = stage(
        _mine_apriori(first) if first.n_items > 1 else _singletons(first)
    )
    exploded = candidates.selectExpr("items AS larger", "explode(items) AS item")
    rarest_items = (
        lookup_join(exploded, item=exploded.groupBy("item").count())
        .groupBy(F.col("larger").alias("items"))
        .agg(F.expr("min(struct(count, item)).item AS item"))
    )
    non_maximal = tiled_join(exploded, stage(rarest_items), "item").where(
        "size(larger) > size(items) AND size(array_except(items, larger)) = 0"
    )
    return candidates.join(non_maximal.select("items").distinct(), "items", "left_anti")


def _fall_back_to_apriori(first: _FirstLevel, reason: str) -> DataFrame:
    _log.info("Mining level by level, because %s.", reason)
    return _mine_apriori(first)


def _singletons(first: _FirstLevel) -> DataFrame:
    return first.supports.selectExpr("array(item) AS items", "support")


def _mine_son(first: _FirstLevel) -> DataFrame:
    n_cores = first.rows.sparkSession.sparkContext.defaultParallelism
    max_chunks = first.min_support // SON_MIN_LOCAL_SUPPORT
    n_chunks = max(
        math.ceil(first.n_rows / chunks.CHUNK_ROWS), min(n_cores, max_chunks), 2
    )
    if first.n_items > SON_MAX_ITEMS or n_chunks > max_chunks:
        return _fall_back_to_apriori(first, "the support is too low for SON")

    # A globally frequent itemset must reach min_support / n_chunks in at least one chunk.
    local_criteria = SearchCriteria(
        math.ceil(first.min_support / n_chunks), first.goal.max_size
    )
    fallback_threshold = SON_MAX_CANDIDATES + 1

    def mine_chunk(rows: pa.Table) -> list[pa.Table]:
        results = mine_depth_first(
            [], list(item_bitsets(rows).items()), local_criteria, math.inf
        )
        itemsets = [row["items"] for row in islice(results, fallback_threshold)]
        return [pa.table({"items": pa.array(itemsets, pa.list_(rows["item"].type))})]

    chunked = first.rows.selectExpr(
        "*", f"{chunks.basket_chunk_sql(n_chunks)} AS block"
    )
    candidates, n_candidates = stage_with_count(
        map_blocks(chunked, mine_chunk, f"items ARRAY<{first.item_type}>").distinct()
    )
    if n_candidates >= fallback_threshold:
        return _fall_back_to_apriori(first, "SON found too many candidates")
    supports = chunks.count_in_chunks(
        first.rows, first.n_rows, candidates, n_candidates
    )
    return supports.where(f"support >= {first.min_support}")


def _mine_fp_growth(first: _FirstLevel) -> DataFrame:
    if first.n_items > FP_GROWTH_MAX_ITEMS or first.goal.max_size < first.n_items:
        return _fall_back_to_apriori(
            first, "FP-growth takes few items and no limit on size"
        )
    baskets, n_baskets = stage_with_count(
        first.rows.groupBy("basket").agg(F.expr("collect_list(item) AS items"))
    )
    # MLlib uses ceil(minSupport * n_baskets). Subtract 0.5 so float error cannot raise that count.
    model = FPGrowth(
        minSupport=(first.min_support - 0.5) / n_baskets,
        numPartitions=parallelism(baskets.sparkSession),
    ).fit(baskets)
    return model.freqItemsets.selectExpr(
        "sort_array(items) AS items", "freq AS support"
    )


def _split_last_item(itemsets: DataFrame) -> DataFrame:
    return itemsets.selectExpr(
        "*",
        "slice(items, 1, size(items) - 1) AS prefix",
        "element_at(items, -1) AS last",
    )


def candidate_itemsets(itemsets: DataFrame) -> DataFrame:
    """Generate candidate ``items`` by joining sorted itemsets that differ only in the last item."""
    split = _split_last_item(itemsets)
    return (
        tiled_join(
            split.select("prefix", "items", "last"),
            split.selectExpr("prefix", "last AS extension"),
            "prefix",
        )
        .where("last < extension")
        .selectExpr("array_append(items, extension) AS items")
    )


def _mine_apriori(first: _FirstLevel) -> DataFrame:
    """Mine level by level, storing each itemset as ``(support, item)`` structs, rarest first.

    This ordering limits the extensions of even the most frequent item. All supersets with a given
    prefix depend only on the baskets containing that prefix. Once those fit in a single task,
    `search` mines the rest of the branch. Only larger branches need another level of joins.
    """
    pairs = _frequent_pairs(first)
    results = [_singletons(first)]
    level = pairs
    for size in count(2):
        results.append(level.selectExpr("sort_array(items.item) AS items", "support"))
        if size >= first.goal.max_size:
            break
        fits_in_task = f"n_rows <= {chunks.CHUNK_ROWS}"
        branches, metrics = stage_with_metrics(
            _find_extendable_branches(level),
            light=f"count_if({fits_in_task})",
            heavy=f"count_if(NOT {fits_in_task})",
        )
        if metrics["light"]:
            results.append(_mine_branches(first, branches.where(fits_in_task)))
        if not metrics["heavy"]:
            break
        level = _mine_next_level(first, branches.where(f"NOT {fits_in_task}"), pairs)
    return reduce(DataFrame.union, results)


def _frequent_pairs(first: _FirstLevel) -> DataFrame:
    pairs = count_candidate_overlaps(
        first.items, OverlapThreshold.of_overlap(first.min_support)
    )
    structs = ", ".join(
        f"struct(size_{side} AS support, {side} AS item)" for side in "xy"
    )
    frequent = pairs.where(f"overlap >= {first.min_support}")
    return stage(
        frequent.selectExpr(
            f"sort_array(array({structs})) AS items", "overlap AS support"
        )
    )


def _find_extendable_branches(level: DataFrame) -> DataFrame:
    """Return itemsets that share a prefix with another itemset, with their branch's ``n_rows``."""
    split = _split_last_item(level)
    branches = (
        split.groupBy("prefix")
        .agg(F.expr("count(*) AS n_sets"), F.expr("sum(support) AS n_rows"))
        .where("n_sets > 1")
    )
    return lookup_join(split, prefix=branches).select("items", "n_rows")


def _find_occurrences(
    first: _FirstLevel,
    itemsets: DataFrame,
    scan_fn: Callable[..., DataFrame],
    col_sql: str,
) -> DataFrame:
    """Match itemsets to baskets, returning ``items`` and the column added by ``scan_fn``.

    A join-based lookup costs one row per item for every basket containing the itemset's rarest
    item, whether or not the basket matches. It is therefore used only for itemsets with a rare
    item; the rest use bitsets via ``scan_fn``. ``col_sql`` is the SQL expression that derives the
    equivalent output column from each ``basket`` row returned by the lookup.
    """
    common_threshold = common_item_threshold(first.n_rows)
    is_common = f"items[0].support >= {common_threshold}"
    itemsets, metrics = stage_with_metrics(
        itemsets.select("items"), n_sets="count(*)", n_common=f"count_if({is_common})"
    )
    rare = itemsets.where(f"NOT {is_common}")
    anchors = rare.selectExpr(
        "items AS set_id", "size(items) AS size", "items[0].item AS item"
    )
    members = rare.selectExpr("items AS set_id", "explode(items.item) AS item")
    results = []
    if n_common := metrics["n_common"]:
        common = itemsets.where(is_common).selectExpr(
            "items AS set_id", "items.item AS items"
        )
        rows = basket_rows(first.items, common_threshold)
        results.append(scan_fn(rows, first.n_rows, common, n_common).drop("items"))
    if not n_common or n_common < metrics["n_sets"]:
        results.append(
            baskets_holding(first.items, anchors, members).selectExpr("set_id", col_sql)
        )
    return reduce(DataFrame.union, results).withColumnRenamed("set_id", "items")


def _mine_branches(first: _FirstLevel, branches: DataFrame) -> DataFrame:
    """Mine each branch's larger frequent itemsets from the baskets containing its itemsets."""
    criteria = first.goal
    schema = StructType.fromDDL(search.search_schema(first.item_type))
    arrow_schema = to_arrow_schema(schema)
    budget = search.SEARCH_BUDGET

    def mine_branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        occurrences = pa.Table.from_batches(batches)
        prefix = occurrences["prefix"][0].as_py()
        rows = mine_depth_first(
            prefix, list(item_bitsets(occurrences).items()), criteria, budget
        )
        new_rows = (
            row
            for row in rows
            if "extensions" in row or len(row["items"]) > len(prefix) + 1
        )
        return to_record_batches(new_rows, arrow_schema)

    partial_results = (
        _split_last_item(
            _find_occurrences(first, branches, chunks.locate_in_chunks, "basket")
        )
        .selectExpr("prefix.item AS prefix", "last.item AS item", "basket")
        .repartition(parallelism(branches.sparkSession), "prefix")
        .groupBy("prefix")
        .applyInArrow(mine_branch, schema)
    )
    return search.complete_searches(partial_results, criteria)


def _mine_next_level(
    first: _FirstLevel, level: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Return frequent itemsets one item larger, pruning candidates ending in an infrequent pair."""
    candidates = (
        candidate_itemsets(level)
        .selectExpr("items", "slice(items, -2, 2) AS new_pair")
        .join(pairs.selectExpr("items AS new_pair"), "new_pair", "left_semi")
    )
    return stage(
        _find_occurrences(first, candidates, chunks.count_in_chunks, "1L AS support")
        .groupBy("items")
        .agg(F.expr("sum(support) AS support"))
        .where(f"support >= {first.min_support}")
    )


_METHODS = {"son": _mine_son, "apriori": _mine_apriori, "fpgrowth": _mine_fp_growth}


def sampled_itemsets(
    rows: DataFrame,
    n_baskets: int,
    min_support: int,
    sample_size: int = 200_000,
    seed: int = 0,
) -> DataFrame:
    """Return ``items, support_estimate`` for itemsets that are frequent in a sample of baskets.

    ``rows`` contains raw ``basket, item`` rows; only the sampled rows are shuffled. The relative
    standard error is ``1 / sqrt(sample support)``: about 3% for an itemset in 1 of 200 baskets at
    the default sample size. If there are fewer than ``sample_size`` baskets, all are used.
    """
    fraction = min(1.0, sample_size / max(n_baskets, 1))
    hash_sql = f"shiftrightunsigned(xxhash64('sample', {seed}L, basket), 2)"
    sample = SetTable.of(
        rows.where(f"{hash_sql} < {int(fraction * 2**62)}"), "item", "basket"
    )
    itemsets = frequent_itemsets(sample, math.ceil(min_support * fraction))
    return itemsets.selectExpr("items", f"support / {fraction}D AS support_estimate")
