"""Sets, such as each user's movies or each movie's users, stored as arrays of bounded length.

Similarity search, itemset mining and the co-rating graphs all start from this table. Building it
takes one shuffle of the raw rows; downstream shuffles move one row per set, not per member.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.plans.blocks import block_count, factorise_rows, map_blocks, run_starts
from reelmine.plans.skew import find_hot_keys, salted_join
from reelmine.plans.staging import stage, stage_with_metrics

# A set with more rows than this is split into parts of about this size.
PART_ROWS = 100_000
# An element is considered popular if it appears in more sets than this.
POPULAR_ABOVE = 64
# Sampling fraction for detecting popular elements and large sets. Misses only affect performance.
CENSUS_SHARE = 1 / 8
# Maximum number of these heavy hitters to collect and send to tasks, most frequent first.
MAX_HEAVY = 250_000
# Sets up to this size are replicated to each of their pairs. Larger sets use per-element lookups.
# Must not exceed PART_ROWS.
COPIED_UP_TO = 128
# The optimizer sizes an array as a single value, so prevent broadcasts above this member count.
MAX_BROADCAST_MEMBERS = 5_000_000

# A bitmap of four 64-bit words. Each element of a set hashes to one bit.
MASKS = tuple(f"mask_{word}" for word in range(4))
# SQL upper bound on the number of popular elements in the full set that a part belongs to.
POPULAR_BOUND = "if(is_split, size, n_popular)"

_WHOLE = ("0 AS part", "false AS is_split")
_Transform = Callable[[DataFrame], DataFrame]


def overlap_bound_sql(side: str, other: str) -> str:
    """Build a SQL upper bound on the overlap of two sets from columns like ``size_x, mask_0_x``.

    A bit set in only one bitmap implies an element missing from the other set (the bitmap filter
    of Sandes, Teodoro and Melo, 2020).
    """
    exclusive_bits = " - ".join(
        f"bit_count({mask}_{side} & ~{mask}_{other})" for mask in MASKS
    )
    return f"size_{side} - {exclusive_bits}"


@dataclass(frozen=True)
class SetTable:
    """Staged table with one row per set, or per ``part`` of a very large set (``is_split``).

    ``elements`` lists its ``n_popular`` popular elements first, in the same order for all sets.
    ``size`` and the `MASKS` describe the full set. If elements have values, ``values`` is aligned
    with ``elements`` and ``total`` is their sum over the full set.

    ``n_members``, ``largest`` and ``most_popular`` are upper bounds on the total size of all sets,
    the size of any one set, and the number of popular elements in any one set, respectively.
    """

    parts: DataFrame
    n_members: int
    largest: int
    most_popular: int
    has_split_sets: bool

    @classmethod
    def of(
        cls, df: DataFrame, set_id: str, element: str, value_col: str | None = None
    ) -> SetTable:
        """Group rows into sets, dropping nulls and duplicates. Expects one value per set member."""
        value_exprs = [f"double({value_col}) AS value"] if value_col else []
        rows = df.selectExpr(
            f"{set_id} AS set_id", f"{element} AS element", *value_exprs
        ).filter("set_id IS NOT NULL AND element IS NOT NULL")
        n_rows, large_sets, popular = _profile_skew(rows)
        if len(large_sets):
            parts = _collect_and_split(rows, n_rows, popular, large_sets)
        else:
            parts = _collect_sets(rows.selectExpr("*", *_WHOLE), n_rows, popular)
            parts = parts.selectExpr("*", "false AS is_split", "true AS is_first")
        staged, metrics = stage_with_metrics(
            parts,
            n_members="coalesce(sum(size(elements)), 0)",
            largest="coalesce(max(size), 0)",
            most_popular=f"coalesce(max({POPULAR_BOUND}), 0)",
            has_split_sets="count_if(is_split) > 0",
        )
        return cls(staged, **metrics)

    @property
    def sets(self) -> DataFrame:
        """One row of `parts` per set."""
        return self.parts.filter("is_first")

    def at_least(self, size: int) -> SetTable:
        """Return the sets with at least ``size`` elements."""
        return replace(self, parts=self.parts.filter(f"size >= {size}"))

    def only(self, set_ids: DataFrame) -> SetTable:
        """Return the sets whose ``set_id`` is in ``set_ids``."""
        return replace(self, parts=self.parts.join(set_ids, "set_id", "left_semi"))

    def without(self, set_ids: DataFrame) -> SetTable:
        """Return a newly staged table excluding the sets whose ``set_id`` is in ``set_ids``."""
        return replace(
            self, parts=stage(self.parts.join(set_ids, "set_id", "left_anti"))
        )

    def popular_only(self) -> SetTable:
        """Restrict each set to its popular elements, for use with `intersect`."""
        parts = self.parts.selectExpr(
            "set_id",
            f"{POPULAR_BOUND} AS size",
            "slice(elements, 1, n_popular) AS elements",
        )
        return replace(self, parts=parts, largest=self.most_popular)

    def members(self, *extra_cols: str) -> DataFrame:
        """Explode the sets into ``set_id, element`` rows, with ``extra_cols`` from `parts`."""
        return self.parts.selectExpr(
            "set_id", *extra_cols, "explode(elements) AS element"
        )

    def as_join_side(self, view: DataFrame) -> DataFrame:
        """Add a sort-merge join hint to a view of `parts` if it is too large to broadcast."""
        return view.hint("merge") if self.n_members > MAX_BROADCAST_MEMBERS else view

    def intersect(self, pairs: DataFrame, size_y_col: str = "size_y") -> DataFrame:
        """Add ``shared``, the intersection, to pairs of a smaller set ``x`` and a larger set ``y``.

        ``size_y_col`` names the column with the size of ``y``. A pair's result may span multiple
        rows. Only ``x`` is ever read in full, so the smaller set bounds the cost of each pair.
        Values are passed through in ``elements_x, values_x, elements_y, values_y``. Sets that
        appear in very many pairs are salted, unless the table is small enough to broadcast.
        """
        array_cols = [
            name for name in ("elements", "values") if name in self.parts.columns
        ]
        can_broadcast = self.n_members <= MAX_BROADCAST_MEMBERS
        pairs = pairs if can_broadcast else stage(pairs)
        pair_sample = pairs.sample(float(CENSUS_SHARE), seed=0)

        def select_side(side: str, *extra_cols: str) -> DataFrame:
            renamed = (f"{col} AS {col}_{side}" for col in array_cols)
            return self.parts.selectExpr(f"set_id AS {side}", *renamed, *extra_cols)

        def make_join(
            df: DataFrame, key: str, sample: DataFrame, how: str = "inner"
        ) -> _Transform:
            if can_broadcast:
                return lambda rows: rows.join(df, key, how)
            key_counts = sample.groupBy(key).agg(
                F.expr(f"count(*) / {CENSUS_SHARE}D AS _load")
            )
            return lambda rows: salted_join(
                rows, df, key, find_hot_keys(key_counts, key), how
            )

        def to_chunks(rows: DataFrame, side: str, *extra_cols: str) -> DataFrame:
            """Emit one hash-keyed chunk per row if ``y`` is small, otherwise one per element."""
            probes = f"if({size_y_col} > {COPIED_UP_TO}, elements_{side}, NULL)"
            chunk_template = "if(place IS NULL, {0}, array({0}[place])) AS {0}"
            chunk_exprs = (chunk_template.format(f"{col}_{side}") for col in array_cols)
            return rows.selectExpr(
                "*", f"posexplode_outer({probes}) AS (place, probe)"
            ).selectExpr(*extra_cols, "xxhash64(y, probe) AS piece", *chunk_exprs)

        join_x = make_join(select_side("x"), "x", pair_sample)
        if self.largest <= COPIED_UP_TO:
            joined = make_join(select_side("y"), "y", pair_sample)(join_x(pairs))
            return joined.selectExpr(
                "*", "array_intersect(elements_y, elements_x) AS shared"
            )
        y_rows = to_chunks(
            select_side("y", f"size AS {size_y_col}"), "y", "y AS holder"
        )
        x_rows, x_sample = (
            to_chunks(join_x(df), "x", *pairs.columns) for df in (pairs, pair_sample)
        )
        shared_sql = (
            "if(holder = y, array_intersect(elements_y, elements_x), array()) AS shared"
        )
        joined = make_join(y_rows, "piece", x_sample, "left")(x_rows)
        return joined.selectExpr("*", shared_sql).drop("holder", "piece")

    def count_shared(self, pairs: DataFrame, size_y_col: str = "size_y") -> DataFrame:
        """Like `intersect`, but add only the count ``n_shared``. ``pairs`` must be distinct."""
        counts = self.intersect(pairs, size_y_col).selectExpr(
            *pairs.columns, "size(shared) AS n_shared"
        )
        if self.largest <= COPIED_UP_TO:
            return counts
        return counts.groupBy(*pairs.columns).agg(F.expr("sum(n_shared) AS n_shared"))


def _profile_skew(rows: DataFrame) -> tuple[int, pa.ChunkedArray, pa.ChunkedArray]:
    """Use a sample to estimate the row count and find hashes of large sets and popular elements."""
    threshold = (
        f"CASE kind WHEN 0 THEN 0 WHEN 1 THEN {PART_ROWS} ELSE {POPULAR_ABOVE} END"
    )
    hot_keys = (
        rows.sample(float(CENSUS_SHARE), seed=0)
        .selectExpr(
            "posexplode(array(0L, xxhash64(set_id), xxhash64(element))) AS (kind, digest)"
        )
        .groupBy("kind", "digest")
        .agg(F.expr(f"count(*) / {CENSUS_SHARE}D AS n_rows"))
        .filter(f"n_rows > {threshold}")
        .orderBy(F.desc("n_rows"), "kind")
        .limit(MAX_HEAVY)
        .toArrow()
    )
    total, large_sets, popular = (
        hot_keys.filter(pc.field("kind") == kind) for kind in range(3)
    )
    return (
        int(total["n_rows"].to_numpy().sum()),
        large_sets["digest"],
        popular["digest"],
    )


def _collect_and_split(
    rows: DataFrame, n_rows: int, popular: pa.ChunkedArray, large_sets: pa.ChunkedArray
) -> DataFrame:
    """Deduplicate ``large_sets`` and salt them into parts, then run `_collect_sets` on all sets.

    Both broadcast tables have one row per large set, so at most `MAX_HEAVY` rows.
    """

    def part_id_sql(element: str) -> str:
        return f"int(pmod(hash({element}), ceil(whole_size / {PART_ROWS})))"

    digests = F.broadcast(
        rows.sparkSession.createDataFrame(pa.table({"digest": large_sets}))
    )
    is_large = F.expr("xxhash64(set_id) = digest")
    deduped = stage(rows.join(digests, is_large, "left_semi").distinct())
    stats = F.broadcast(stage(_compute_split_set_stats(deduped)))
    salted = deduped.join(stats, "set_id").selectExpr(
        *rows.columns, part_id_sql("element"), "true"
    )
    all_rows = (
        rows.join(digests, is_large, "left_anti").selectExpr("*", *_WHOLE).union(salted)
    )
    parts = _collect_sets(all_rows, n_rows, popular)
    set_level_cols = [
        name for name in parts.columns if f"whole_{name}" in stats.columns
    ]
    return (
        parts.join(stats, "set_id", "left")
        .withColumns(
            {name: F.expr(f"coalesce(whole_{name}, {name})") for name in set_level_cols}
        )
        .selectExpr(
            *parts.columns,
            "whole_size IS NOT NULL AS is_split",
            f"whole_size IS NULL OR part = {part_id_sql('least_element')} AS is_first",
        )
    )


def _compute_split_set_stats(rows: DataFrame) -> DataFrame:
    """Compute the set-level statistics of `_collect_block` for sets split across tasks."""
    word = "(xxhash64(element) >> 6 & 3)"
    bit = "shiftleft(1L, int(xxhash64(element) & 63))"
    masks = (
        f"bit_or(if({word} = {n}, {bit}, 0)) AS whole_{mask}"
        for n, mask in enumerate(MASKS)
    )
    totals = ["sum(value) AS whole_total"] if "value" in rows.columns else []
    aggregates = [
        "count(*) AS whole_size",
        "min(element) AS least_element",
        *masks,
        *totals,
    ]
    return rows.groupBy("set_id").agg(*map(F.expr, aggregates))


def _collect_sets(rows: DataFrame, n_rows: int, popular: pa.ChunkedArray) -> DataFrame:
    """Hash-partition rows into blocks and aggregate them to one row per set or part.

    Unsplit sets share blocks. A few parts would overfill a block, so each part gets its own.
    """
    dtypes = dict(rows.dtypes)
    schema = ", ".join(
        [
            f"set_id {dtypes['set_id']}, part INT, size BIGINT, n_popular INT",
            f"elements ARRAY<{dtypes['element']}>",
            *(f"{mask} BIGINT" for mask in MASKS),
            *(["total DOUBLE, values ARRAY<DOUBLE>"] if "value" in dtypes else []),
        ]
    )
    n_blocks = block_count(rows.sparkSession, n_rows)
    digest = "xxhash64(element) AS digest"
    part_hash = "hash(set_id, part)"
    block_sql = f"if(is_split, {part_hash}, pmod({part_hash}, {n_blocks})) AS block"
    blocked = rows.selectExpr("* EXCEPT (is_split)", block_sql)
    return map_blocks(
        blocked, lambda tbl: _collect_block(tbl, popular), schema, n_blocks, [digest]
    )


def _collect_block(rows: pa.Table, popular: pa.ChunkedArray) -> Iterator[pa.Table]:
    rank = pc.index_in(rows["digest"], popular).fill_null(len(popular)).to_numpy()
    part_codes, _ = factorise_rows(rows["set_id"].to_numpy(), rows["part"].to_numpy())
    element_codes, _ = factorise_rows(rank, rows["element"].to_numpy())
    _, unique_indices = factorise_rows(part_codes * len(rows) + element_codes)
    rows, starts = rows.take(unique_indices).combine_chunks(), run_starts(
        part_codes[unique_indices]
    )
    offsets = np.append(starts, len(rows))

    def to_list_array(name: str) -> pa.ListArray:
        return pa.ListArray.from_arrays(offsets.astype(np.int32), rows[name].chunk(0))

    digest = rows["digest"].to_numpy()
    columns = {
        "set_id": rows["set_id"].take(starts),
        "part": rows["part"].take(starts),
        "size": np.diff(offsets),
        "n_popular": np.add.reduceat(
            rank[unique_indices] < len(popular), starts, dtype=np.int32
        ),
        "elements": to_list_array("element"),
    }
    for word, mask in enumerate(MASKS):
        bits = np.where((digest >> 6 & 3) == word, 1 << (digest & 63), 0)
        columns[mask] = np.bitwise_or.reduceat(bits, starts)
    if "value" in rows.column_names:
        columns["total"] = np.add.reduceat(rows["value"].to_numpy(), starts)
        columns["values"] = to_list_array("value")
    yield pa.table(columns)
