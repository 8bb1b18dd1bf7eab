"""Cost and recall of different LSH banding configurations.

Candidate pairs are counted without materialising them. Pairs in a small bucket are compared
directly. A large bucket's pairs are counted in closed form, and the bucket is then split on each
earlier signature position so that inclusion-exclusion can correct for double counting.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.operators.similarity.pairing import EntryBlock, assign_blocks
from reelmine.plans.blocks import as_matrix, block_count, map_blocks
from reelmine.plans.skew import lookup_join
from reelmine.plans.staging import stage, stage_with_count, stage_with_metrics

# Buckets are split until the average number of comparisons per signature is at most this.
LARGE_BUCKET = 500
# Number of signature values that count as one ordinary row when sizing blocks.
_ROW_VALUES = 4

# Bucket key: groups the members of a parent bucket by their value at one additional position.
_BUCKET = ("value", "parent", "fixed")
_MEMBER = ("set_id", "copies", "signature")


def _split(rows: DataFrame) -> DataFrame:
    """Assign each row to one sub-bucket per position before its bucket's first fixed position."""
    return (
        rows.selectExpr(
            *_MEMBER, "parent", "fixed", "posexplode(signature) AS (position, value)"
        )
        .filter("fixed = 0 OR shiftleft(1L, position) < (fixed & -fixed)")
        .selectExpr(
            *_MEMBER, "value", "parent", "fixed | shiftleft(1L, position) AS fixed"
        )
    )


def _compare_within_buckets(rows: DataFrame, load: int) -> DataFrame:
    """Compare signatures within each bucket. ``load`` is the input size in ordinary rows."""
    entries = rows.selectExpr(*_BUCKET, *_MEMBER, "0 AS size", "true AS as_x")
    blocked = assign_blocks(entries, _BUCKET, load)
    n_blocks = block_count(rows.sparkSession, load)
    schema = "fixed BIGINT, earlier BIGINT, n_pairs BIGINT"
    return map_blocks(blocked, _compare_block, schema, n_blocks)


def _compare_block(entries: pa.Table) -> Iterator[pa.Table]:
    block = EntryBlock(entries, _BUCKET)
    signature_matrix = as_matrix(block.sets["signature"]).T.copy()
    copies = block.sets["copies"].to_numpy()
    fixed_by_row = entries["fixed"].to_numpy()

    def count_pairs(rows: np.ndarray, x: np.ndarray, y: np.ndarray) -> pa.Table:
        fixed = fixed_by_row[rows]
        match_mask = sum(
            (values[x] == values[y]) << n for n, values in enumerate(signature_matrix)
        )
        earlier = match_mask & ((fixed & -fixed) - 1)
        pairs = pa.table(
            {"fixed": fixed, "earlier": earlier, "n_pairs": copies[x] * copies[y]}
        )
        grouped = pairs.group_by(["fixed", "earlier"], use_threads=False)
        return grouped.aggregate([("n_pairs", "sum")]).rename_columns(
            pairs.column_names
        )

    return starmap(count_pairs, block.meetings())


def _pair_counts(distinct_signatures: DataFrame, length: int) -> DataFrame:
    """Count pairs of distinct signatures that share a bucket, as ``fixed, earlier, n_pairs``.

    ``fixed`` is a bitmask of the positions that define the bucket. ``earlier`` is a bitmask of the
    preceding positions where the pairs also match, or 0 if the bucket was split further.
    """
    key = F.struct(*_BUCKET).alias("bucket")
    counts = []
    rows = distinct_signatures.selectExpr("*", "0L AS parent", "0L AS fixed")
    while True:
        rows, n_rows = stage_with_count(_split(rows))
        load = n_rows * math.ceil(length / _ROW_VALUES)
        large_buckets, metrics = stage_with_metrics(
            rows.groupBy(*_BUCKET)
            .agg(
                F.expr("count(*) AS n_signatures"),
                F.expr("min(set_id) AS name"),
                F.expr(
                    "(sum(copies) * sum(copies) - sum(copies * copies)) DIV 2 AS n_pairs"
                ),
            )
            .filter(f"n_signatures > {LARGE_BUCKET}"),
            comparisons="coalesce(sum(pow(n_signatures, 2)), 0)",
        )
        if metrics["comparisons"] <= LARGE_BUCKET * n_rows:
            return reduce(
                DataFrame.union, [*counts, _compare_within_buckets(rows, load)]
            )
        joined = lookup_join(
            rows.select("*", key), "left", bucket=large_buckets.select(key, "name")
        )
        counts.append(
            _compare_within_buckets(stage(joined.filter("name IS NULL")), load)
        )
        counts.append(large_buckets.selectExpr("fixed", "0L AS earlier", "n_pairs"))
        rows = joined.filter("name IS NOT NULL").withColumn("parent", F.col("name"))


def sweep_bands(
    signatures: DataFrame,
    ground_truth: DataFrame,
    band_counts: Sequence[int],
    length: int = 12,
) -> DataFrame:
    """Return ``bands, n_candidates, n_found, recall`` for each band count.

    ``ground_truth`` contains the true pairs as ``a, b, n_pairs``, and ``n_found`` counts those
    that become candidates.
    """
    if length > 62 or any(length % bands for bands in band_counts):
        raise ValueError(
            "every band count must divide the signature length, which is at most 62"
        )
    distinct_signatures = stage(
        signatures.groupBy("signature").agg(
            F.expr("min(set_id) AS set_id"), F.expr("count(*) AS copies")
        )
    )
    true_pairs = lookup_join(
        stage(ground_truth),
        a=signatures.selectExpr("set_id AS a", "signature AS signature_a"),
        b=signatures.selectExpr("set_id AS b", "signature AS signature_b"),
    )
    match_bits = (
        f"if(signature_a[{n}] = signature_b[{n}], {1 << n}L, 0L)" for n in range(length)
    )
    pair_counts = (
        _pair_counts(distinct_signatures, length)
        .selectExpr("'bucket' AS kind", "fixed", "earlier", "n_pairs")
        .union(
            distinct_signatures.selectExpr(
                "'equal'", "0L", "0L", "copies * (copies - 1) DIV 2"
            )
        )
        .union(
            true_pairs.selectExpr("'similar'", " | ".join(match_bits), "0L", "n_pairs")
        )
        .groupBy("kind", "fixed", "earlier")
        .agg(F.expr("sum(n_pairs) AS n_pairs"))
    )
    totals_sql = ", ".join(_band_totals_sql(bands, length) for bands in band_counts)
    return (
        pair_counts.selectExpr(f"array({totals_sql}) AS layouts")
        .selectExpr("inline(layouts)")
        .selectExpr(
            "bands",
            "n_candidates",
            "n_found",
            "try_divide(n_found, n_similar) AS recall",
        )
    )


def _band_totals_sql(bands: int, length: int) -> str:
    """Build the SQL that aggregates pair counts for one band count using inclusion-exclusion.

    A bucket's pairs count if they fully match in every band overlapping its fixed positions, and
    in no earlier band. They are added if the number of overlapping bands is odd and subtracted if
    it is even.
    """
    width = length // bands
    masks = f"array({', '.join(f'{((1 << width) - 1) << (width * n)}L' for n in range(bands))})"
    overlapping = f"filter({masks}, band -> (band & fixed) != 0)"
    sign = f"""CASE WHEN kind = 'equal' THEN 1
                    WHEN kind = 'similar' THEN 0
                    WHEN exists({overlapping}, band -> (band & (fixed | earlier)) != band) THEN 0
                    WHEN exists({masks}, band -> (band & earlier) = band) THEN 0
                    ELSE if(size({overlapping}) % 2 = 1, 1, -1) END"""
    is_found = f"kind = 'similar' AND exists({masks}, band -> (band & fixed) = band)"
    return f"""struct({bands} AS bands,
                      coalesce(sum(n_pairs * {sign}), 0) AS n_candidates,
                      coalesce(sum(if({is_found}, n_pairs, 0)), 0) AS n_found,
                      sum(if(kind = 'similar', n_pairs, 0)) AS n_similar)"""
