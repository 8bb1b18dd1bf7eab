"""Depth-first search for the frequent extensions of a prefix (Eclat; Zaki, 2000).

Even a small branch can contain exponentially many itemsets, so each search has a visit budget.
Once it is exhausted, unexplored branches are returned for Spark to redistribute to new tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched, count
from operator import and_
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from reelmine.plans.skew import parallelism
from reelmine.plans.staging import stage_with_metrics

# Number of itemsets a search visits before deferring its remaining branches.
SEARCH_BUDGET = 200_000
_BATCH_ROWS = 2_000

# (item, bitset) pairs. Each integer bitset marks the baskets containing both prefix and item.
Extensions = list[tuple[Any, int]]


@dataclass(frozen=True)
class SearchCriteria:
    """Search constraints. With ``maximal``, itemsets with a frequent superset may be omitted."""

    min_support: int
    max_size: float = math.inf
    maximal: bool = False

    def frequent(self, extensions: Iterable[tuple[Any, int]]) -> Extensions:
        """Return the extensions that meet ``min_support``, sorted by ascending support."""
        filtered = (
            entry for entry in extensions if entry[1].bit_count() >= self.min_support
        )
        return sorted(filtered, key=lambda entry: entry[1].bit_count())


def mine_depth_first(
    prefix: list, extensions: Extensions, criteria: SearchCriteria, budget: float
) -> Iterator[dict]:
    """Yield ``items, support`` per itemset and ``items, extensions, baskets`` per pending branch."""
    visits = count()

    def make_row(items: list, baskets: int) -> dict:
        return {"items": sorted(items), "support": baskets.bit_count()}

    def expand(prefix: list, extensions: Extensions) -> Iterator[dict]:
        if criteria.maximal:
            intersection = reduce(and_, (baskets for _, baskets in extensions))
            if intersection.bit_count() >= criteria.min_support:
                yield make_row(
                    [*prefix, *(item for item, _ in extensions)], intersection
                )
                return
        for index, (item, baskets) in enumerate(extensions):
            items = [*prefix, item]
            has_budget = next(visits) < budget
            candidates = (
                extensions[index + 1 :] if len(items) < criteria.max_size else []
            )
            children = criteria.frequent(
                (other, baskets & bitset) for other, bitset in candidates
            )
            if criteria.maximal:
                # An item present in all of an itemset's baskets is in every maximal superset.
                items += [other for other, bitset in children if bitset == baskets]
                children = [
                    (other, bitset) for other, bitset in children if bitset != baskets
                ]
            if not (criteria.maximal and children):
                yield make_row(items, baskets)
            if children:
                yield from (
                    expand(items, children)
                    if has_budget
                    else [_serialise_pending_branch(items, children)]
                )

    extensions = criteria.frequent(extensions)
    return expand(prefix, extensions) if extensions else iter(())


def _serialise_pending_branch(prefix: list, extensions: Extensions) -> dict:
    items, bitsets = zip(*extensions)
    packed = [bitset.to_bytes((bitset.bit_length() + 7) // 8) for bitset in bitsets]
    return {"items": prefix, "extensions": items, "baskets": packed}


def search_schema(item_type: str) -> str:
    """Return the DDL schema of the rows produced by `mine_depth_first`."""
    array_type = f"ARRAY<{item_type}>"
    return f"items {array_type}, support BIGINT, extensions {array_type}, baskets ARRAY<BINARY>"


def to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Stream rows as Arrow record batches so that a task never holds them all in memory."""
    return (
        pa.RecordBatch.from_pylist(batch, schema)
        for batch in batched(rows, _BATCH_ROWS)
    )


def complete_searches(results: DataFrame, criteria: SearchCriteria) -> DataFrame:
    """Finish pending branches in `mine_depth_first` output and return all ``items, support`` rows."""
    schema = results.schema
    arrow_schema = to_arrow_schema(results.schema)
    completed = []

    def resume(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            extensions = list(
                zip(row["extensions"], map(int.from_bytes, row["baskets"]))
            )
            yield from mine_depth_first(
                row["items"], extensions, criteria, SEARCH_BUDGET
            )

    while True:
        rows, metrics = stage_with_metrics(results, n_left="count(extensions)")
        completed.append(rows.where("extensions IS NULL").select("items", "support"))
        if not metrics["n_left"]:
            return reduce(DataFrame.union, completed)
        n_partitions = min(metrics["n_left"], 4 * parallelism(rows.sparkSession))
        pending = rows.where("extensions IS NOT NULL").repartition(
            n_partitions, "items"
        )
        results = pending.mapInArrow(
            lambda batches: to_record_batches(resume(batches), arrow_schema), schema
        )
