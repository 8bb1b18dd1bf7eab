"""Exact k-means over quantised vectors, using dictionary-encoded subvectors.

Vectors are materialised once, in blocks. Each block splits its vectors into short subvectors and
losslessly encodes every subspace as a dictionary of distinct subvectors plus one code per row. Each
iteration builds a lookup table of distances from distinct subvectors to centroids, then sums the
entries for a row's codes to get its distances. Iterations shuffle only per-cluster sums.

All arithmetic is on integers, so results do not depend on row order or partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmine.llm.arrays import lengths_to_offsets, to_lists
from reelmine.plans.blocks import as_lists, as_matrix, factorise_rows
from reelmine.plans.staging import stage

# Rows per block; must not exceed 65,536. Blocks are smaller if Spark's Arrow batches are.
BLOCK_ROWS = 16_384
# Maximum size of the distance matrix (rows x centroids) held in memory at a time.
DISTANCE_CELLS = 1 << 20
# Limit on k * dimensions, because centroids are collected and broadcast in every iteration.
MAX_CENTROID_COMPONENTS = 1 << 24

_BLOCK_SCHEMA = (
    "vec_ids ARRAY<BIGINT>, n_entries ARRAY<BIGINT>, entries BINARY, codes BINARY"
)
# Squared distances between vectors up to this norm, or their means, fit in 64 bits.
_MAX_VECTOR_NORM = 1.5e9


class Block:
    """A batch of vectors, encoded as one subvector dictionary and one code array per subspace."""

    def __init__(self, block_row: pa.RecordBatch):
        self.vec_ids = block_row["vec_ids"].flatten()
        offsets = lengths_to_offsets(block_row["n_entries"].flatten().to_numpy())
        entries = np.frombuffer(block_row["entries"][0].as_buffer(), "<i4").reshape(
            offsets[-1], -1
        )
        self.dictionaries = np.split(entries.astype(np.int64), offsets[1:-1])
        self._codes = np.frombuffer(block_row["codes"][0].as_buffer(), "<u2").reshape(
            len(self.dictionaries), -1
        )

    @staticmethod
    def encode(vec_ids: pa.Array, vectors: np.ndarray, width: int) -> pa.RecordBatch:
        """Encode vectors as one `_BLOCK_SCHEMA` row, zero-padding the last subspace."""
        if np.linalg.norm(vectors, axis=1).max() > _MAX_VECTOR_NORM:
            raise ValueError(
                "A vector is too long for exact 64-bit distances; lower the scale."
            )
        subspaces = _split_subvectors(vectors, width)
        codes, distinct_rows = zip(
            *(factorise_rows(*subspace.T) for subspace in subspaces)
        )
        entries = np.concatenate(
            [subspace[rows] for subspace, rows in zip(subspaces, distinct_rows)]
        )
        return pa.record_batch(
            {
                "vec_ids": to_lists(vec_ids, [0, len(vec_ids)]),
                "n_entries": [list(map(len, distinct_rows))],
                "entries": [entries.astype("<i4").tobytes()],
                "codes": [np.array(codes, "<u2").tobytes()],
            }
        )

    def distances(self, centroids: np.ndarray) -> np.ndarray:
        """Return the matrix of squared distances, with shape (rows, centroids)."""
        totals = np.zeros((len(self.vec_ids), len(centroids)), np.int64)
        centroid_subspaces = _split_subvectors(centroids, self.dictionaries[0].shape[1])
        for entries, codes, subspace in zip(
            self.dictionaries, self._codes, centroid_subspaces
        ):
            lookup_table = sum(
                np.subtract.outer(x, y) ** 2 for x, y in zip(entries.T, subspace.T)
            )
            totals += lookup_table.take(codes, 0)
        return totals

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's nearest centroid and squared distance. Ties go to the lowest index."""
        clusters = np.zeros(len(self.vec_ids), np.int32)
        min_distances = np.full(len(clusters), np.iinfo(np.int64).max)
        batch_size = max(1, DISTANCE_CELLS // len(clusters))
        for start in range(0, len(centroids), batch_size):
            distances = self.distances(centroids[start : start + batch_size])
            closer = np.flatnonzero(distances.min(1) < min_distances)
            columns = distances[closer].argmin(1)
            clusters[closer], min_distances[closer] = (
                start + columns,
                distances[closer, columns],
            )
        return clusters, min_distances

    def vectors(self, dimensions: int) -> np.ndarray:
        """Decode the block into a matrix of vectors."""
        subspaces = (
            entries[codes] for entries, codes in zip(self.dictionaries, self._codes)
        )
        return np.hstack(list(subspaces))[:, :dimensions]


def _split_subvectors(vectors: np.ndarray, width: int) -> list[np.ndarray]:
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % width)])
    return np.hsplit(padded, padded.shape[1] // width)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    return (
        Block(batch[row : row + 1]) for batch in batches for row in range(len(batch))
    )


def quantise(embeddings: DataFrame, dimensions: int, scale: float) -> DataFrame:
    """Return ``vec_id, vector``, mapping each ``embedding`` component to ``floor(scale * x)``.

    Rows are dropped if the vector is null, has the wrong length, or has a null or non-finite
    component. Rows with null or duplicate ids are kept, and other columns are ignored.
    """
    if dimensions < 1:
        raise ValueError("A vector has at least one dimension.")
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    return embeddings.filter((F.size("embedding") == dimensions) & is_finite).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias(
            "vector"
        ),
    )


def sample_centroids(vectors: DataFrame, k: int, seed: int = 0) -> np.ndarray:
    """Sample up to ``k`` vectors from `quantise` output, by lowest SHA-256 of ``seed:vec_id``.

    Rows with the same id are ordered by vector, and null ids sort last.
    """
    dimensions = max([1, *(row[0] for row in vectors.select(F.size("vector")).take(1))])
    if not 0 < k * dimensions <= MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"k must be from 1 to {MAX_CENTROID_COMPONENTS // dimensions}."
        )
    hashed = vectors.selectExpr(
        f"sha2(concat('{seed:d}:', vec_id), 256) AS lot", "vector"
    )
    sample = hashed.orderBy(F.asc_nulls_last("lot"), "vector").limit(k).toArrow()
    return (
        as_matrix(sample["vector"])
        if len(sample)
        else np.zeros((0, dimensions), np.int64)
    )


@dataclass(frozen=True)
class SubvectorTable:
    """A materialised table of vectors, with one encoded `Block` per row."""

    blocks: DataFrame

    @classmethod
    def of(cls, vectors: DataFrame, width: int = 2) -> SubvectorTable:
        """Encode `quantise` output as subvectors of ``width`` dimensions, without a shuffle.

        The width does not affect results. Prefer the largest at which subvectors still recur often.
        """
        if width < 1:
            raise ValueError("A subvector has at least one dimension.")

        def encode_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), BLOCK_ROWS):
                    rows = batch[start : start + BLOCK_ROWS]
                    yield Block.encode(rows["vec_id"], as_matrix(rows["vector"]), width)

        return cls(
            stage(
                vectors.select("vec_id", "vector").mapInArrow(
                    encode_partition, _BLOCK_SCHEMA
                )
            )
        )

    def refine(self, centroids: np.ndarray, rounds: int) -> np.ndarray:
        """Run up to ``rounds`` Lloyd iterations, stopping early on convergence.

        Each centroid moves to the floored mean of its cluster. Empty clusters keep their centroid.
        """
        for _ in range(rounds if len(centroids) else 0):
            previous = centroids
            centroids = self._moved(centroids)
            if np.array_equal(previous, centroids):
                break
        return centroids

    def _moved(self, centroids: np.ndarray) -> np.ndarray:
        centroids_bc = self.blocks.sparkSession.sparkContext.broadcast(centroids)

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            n_clusters, dimensions = centroids_bc.value.shape
            sums = np.zeros_like(centroids_bc.value)
            sizes = np.zeros(n_clusters, np.int64)
            for block in _iter_blocks(batches):
                clusters, _ = block.nearest(centroids_bc.value)
                np.add.at(sums, clusters, block.vectors(dimensions))
                sizes += np.bincount(clusters, minlength=n_clusters)
            cells = np.flatnonzero(np.repeat(sizes, dimensions))
            columns = {
                "cell": cells,
                "total": sums.ravel()[cells],
                "n": sizes[cells // dimensions],
            }
            yield pa.record_batch(columns)

        means = (
            self.blocks.mapInArrow(
                compute_partial_sums, "cell BIGINT, total BIGINT, n BIGINT"
            )
            .groupBy("cell")
            .agg(
                F.expr("sum(CAST(total AS DECIMAL(28))) AS total"),
                F.expr("sum(n) AS n"),
            )
            .selectExpr("cell", "(total - pmod(total, n)) DIV n AS mean")
            .toArrow()
        )
        centroids_bc.unpersist()
        updated = centroids.copy()
        updated.ravel()[means["cell"].to_numpy()] = means["mean"].to_numpy()
        return updated

    def assign(self, centroids: np.ndarray) -> DataFrame:
        """Assign each row to its nearest centroid and return ``vec_id, cluster, distance``.

        Ties go to the lowest cluster index.
        """
        centroids_bc = self.blocks.sparkSession.sparkContext.broadcast(centroids)

        def assign_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                columns = [block.vec_ids, *block.nearest(centroids_bc.value)]
                yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])

        return self.blocks.mapInArrow(
            assign_partition, "vec_id BIGINT, cluster INT, distance BIGINT"
        )


@dataclass(frozen=True)
class Clustering:
    """The result of `k_means`.

    ``members`` has ``vec_id, cluster, distance``, where ``distance`` is squared. ``clusters`` has
    ``cluster, centroid, n_vectors, inertia`` for every cluster, including empty ones.
    """

    members: DataFrame
    clusters: DataFrame


def k_means(
    vectors: DataFrame, k: int, rounds: int, seed: int = 0, width: int = 2
) -> Clustering:
    """Cluster `quantise` output, initialising the centroids with `sample_centroids`.

    Duplicate rows are counted separately. Empty input yields no members and no clusters.
    """
    table = SubvectorTable.of(vectors, width)
    centroids = table.refine(sample_centroids(vectors, k, seed), rounds)
    members = stage(table.assign(centroids))
    columns = {
        "cluster": np.arange(len(centroids), dtype=np.int32),
        "centroid": as_lists(centroids),
    }
    cluster_stats = members.groupBy("cluster").agg(
        F.count("*").alias("n_vectors"), F.sum("distance").alias("inertia")
    )
    clusters = vectors.sparkSession.createDataFrame(pa.table(columns))
    return Clustering(
        members, stage(clusters.join(cluster_stats, "cluster", "left").fillna(0))
    )
