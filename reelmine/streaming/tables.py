"""Parquet sinks with exactly-once semantics per batch ID.

Batches are stored in nested ranges, as in ``<table>/0-65535/0-4095/0-255/16-31/17-17.<attempt>``.
Each write attempt creates a new folder and is committed once Spark adds its ``_SUCCESS`` marker.
Readers use one committed attempt per batch, so interrupted or replayed batches are harmless.
Nothing is renamed or overwritten, which also makes the tables safe on object stores. Each table
supports one writer at a time.

A completed range is compacted into a single attempt, such as ``16-31.<attempt>``. Readers prefer it
to the range's folder and prune ranges they do not need, so listing cost does not grow with the
number of batches.

A table instance deletes superseded folders only if it created them. Stale batches from an earlier
run can therefore remain, so tables must be read through these classes.
"""

from __future__ import annotations

import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmine.plans.skew import estimated_bytes, fits_broadcast
from reelmine.sources.filesystem import ManagedFolder, matching_paths

# Lengths of the nested batch ranges. These are part of the storage layout.
_FAN_OUT = 16
RANGE_LENGTHS = tuple(_FAN_OUT**depth for depth in range(1, 5))
# Larger ranges are not compacted: they have few folders for their size, and rewriting them would
# stall the stream.
COMPACTED_BYTES = 1 << 30
# An upsert table writes a full snapshot whenever the batch ID is a multiple of this.
SNAPSHOT_INTERVAL = 16
# Maximum number of keys to look up in a large table using the page indexes of its sorted files.
MAX_FETCHED_KEYS = 1_000

_ENTRY = re.compile(r"/(\d+)-(\d+)(\.\w+/_SUCCESS)?$")


def _format_batch_range(batch_ids: range) -> str:
    return f"{batch_ids[0]}-{batch_ids[-1]}"


def _intersect_ranges(left: range, right: range) -> range:
    return range(max(left.start, right.start), min(left.stop, right.stop))


class BatchTable:
    """A table that stores rows by sequential batch ID, starting at 0."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = StructType.fromDDL(f"batch_id BIGINT, {schema}")
        self._columns = self._schema.names[1:]
        self._last_written: int | None = None
        self._own_folders: list[tuple[range, ManagedFolder]] = []
        self._replaced: list[ManagedFolder] = []

    def append(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch and return its rows as read back from storage."""
        if self.n_batches() > batch_id + 1:
            raise RuntimeError(
                f"{self._path} is past batch {batch_id}; use its own restart folder."
            )
        stored = self._store(
            batch_id, rows.selectExpr(f"{batch_id}L AS batch_id", *self._columns)
        )
        self._last_written = batch_id
        self._tidy_before(batch_id)
        return stored.drop("batch_id")

    def history(self, since: int = 0) -> DataFrame:
        """Return the rows of all batches from ``since`` onward, including ``batch_id``.

        With an active writer, the result stays readable for at least 16 more batches.
        """
        attempts = self._attempts(range(since, sys.maxsize))
        return self._load(path for _, path in attempts).filter(f"batch_id >= {since:d}")

    def n_batches(self) -> int:
        """Return the batch count, which is also the next ID. A writer lists storage only once."""
        if self._last_written is not None:
            return self._last_written + 1
        return next(
            (batch_ids.stop for batch_ids, _ in self._attempts(range(sys.maxsize))), 0
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the rows of the latest batch, or of the batch preceding ``before``."""
        before = self.n_batches() if before is None else before
        return self._batches(self._state_before(before)).drop("batch_id")

    def _state_before(self, batch_id: int) -> range:
        return range(max(batch_id - 1, 0), batch_id)

    def _attempts(
        self, requested: range, folder: str | None = None
    ) -> Iterator[tuple[range, str]]:
        """Yield committed attempts covering each requested batch once, newest first."""
        paths = matching_paths(
            self._spark, f"{folder or self._path}/{{*,*.*/_SUCCESS}}"
        )
        # An attempt sorts after the folder for the same range, so it takes precedence.
        entries = {(int(m[1]), int(m[2])): m for m in map(_ENTRY.search, paths) if m}
        for first, last in sorted(entries, reverse=True):
            batch_ids = range(first, last + 1)
            entry = entries[first, last]
            if not _intersect_ranges(batch_ids, requested):
                continue
            if entry[3]:
                yield batch_ids, entry.string.removesuffix("/_SUCCESS")
            else:
                yield from self._attempts(requested, entry.string)

    def _batches(self, requested: range) -> DataFrame:
        attempts = dict(self._attempts(requested)) if requested else {}
        if sum(len(_intersect_ranges(ids, requested)) for ids in attempts) < len(
            requested
        ):
            raise RuntimeError(
                f"{self._path} lacks earlier batches; use its own restart folder."
            )
        rows = self._load(attempts.values())
        if all(len(ids) == 1 for ids in attempts):
            return rows
        return rows.filter(F.col("batch_id").between(requested[0], requested[-1]))

    def _load(self, folders: Iterable[str]) -> DataFrame:
        folders = list(folders)
        rows = self._spark.read.schema(self._schema).parquet(*folders)
        return rows if folders else rows.limit(0)

    def _store(self, batch_id: int, rows: DataFrame) -> DataFrame:
        return self._write(range(batch_id, batch_id + 1), rows)

    def _write(self, batch_ids: range, rows: DataFrame) -> DataFrame:
        folder = self._path
        for length in reversed(
            [length for length in RANGE_LENGTHS if length > len(batch_ids)]
        ):
            parent_range = range(
                first := batch_ids.start // length * length, first + length
            )
            folder = f"{folder}/{_format_batch_range(parent_range)}"
            if all(owned_range != parent_range for owned_range, _ in self._own_folders):
                with suppress(FileExistsError):
                    self._own_folders.append(
                        (parent_range, ManagedFolder(self._spark, folder))
                    )
        attempt = ManagedFolder(
            self._spark, f"{folder}/{_format_batch_range(batch_ids)}.{uuid.uuid4().hex}"
        )
        rows.write.parquet(attempt.path, mode="append")
        self._own_folders.append((batch_ids, attempt))
        return self._load([attempt.path])

    def _give_up(self, batch_ids: range) -> list[ManagedFolder]:
        """Stop tracking the folders this instance created within ``batch_ids`` and return them."""
        released = [
            entry
            for entry in self._own_folders
            if _intersect_ranges(entry[0], batch_ids) == entry[0]
        ]
        self._own_folders = [
            entry for entry in self._own_folders if entry not in released
        ]
        return [folder for _, folder in released]

    def _tidy_before(self, batch_id: int) -> None:
        """Compact ranges ending just before this batch, the only one that may still be replayed."""
        closed_ranges = [
            range(batch_id - n, batch_id) for n in RANGE_LENGTHS if batch_id % n == 0
        ]
        if not (batch_id and closed_ranges):
            return
        while self._replaced:
            self._replaced.pop().remove()
        for batch_ids in closed_ranges:
            owned_folders = self._give_up(batch_ids)
            # A range exceeds the fan-out only if a subrange was already too large to compact.
            attempts = dict(islice(self._attempts(batch_ids), _FAN_OUT + 1))
            if not 0 < len(attempts) <= _FAN_OUT or batch_ids in attempts:
                continue
            rows = self._load(attempts.values())
            if estimated_bytes(rows) <= COMPACTED_BYTES:
                self._write(
                    batch_ids, rows.hint("rebalance").sortWithinPartitions("batch_id")
                )
                self._replaced += owned_folders


class SparseTable(BatchTable):
    """A table for rare events that skips writing empty batches. Read it with `history`."""

    def _store(self, batch_id: int, rows: DataFrame) -> DataFrame:
        return self._load([]) if rows.isEmpty() else super()._store(batch_id, rows)


class SnapshotTable(BatchTable):
    """A table in which each batch supersedes the previous one."""

    def _tidy_before(self, batch_id: int) -> None:
        # This batch may still be replayed, so retain the state it was computed from.
        for folder in self._give_up(range(self._state_before(batch_id).start)):
            folder.remove()


class UpsertTable(SnapshotTable):
    """A state table with one row per key. Batches between snapshots write only changed rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str, *keys: str):
        super().__init__(spark, path, schema)
        self._keys = list(keys)

    def upsert(self, batch_id: int, updates: DataFrame) -> DataFrame:
        """Upsert rows by key and return the written rows, which may include unchanged ones."""
        if batch_id and batch_id % SNAPSHOT_INTERVAL == 0:
            versioned_updates = updates.selectExpr("1 AS batch_id", *self._columns)
            updates = self._newest(
                self.read(batch_id)
                .selectExpr("0 AS batch_id", "*")
                .union(versioned_updates)
            )
        return self.append(batch_id, updates.sortWithinPartitions(*self._keys))

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally as of the batch preceding ``before``.

        If given, ``matching`` restricts the result to its keys. It must contain the first key
        column and may contain any of the others.
        """
        before = self.n_batches() if before is None else before
        batch_ids = self._state_before(before)
        rows = self._batches(batch_ids)
        if matching is not None:
            rows = rows if fits_broadcast(rows) else self._narrowed(rows, matching)
            join_keys = [key for key in self._keys if key in matching.columns]
            rows = rows.join(
                matching.select(*join_keys).distinct(), join_keys, "left_semi"
            )
        return self._newest(rows) if len(batch_ids) > 1 else rows.drop("batch_id")

    def _narrowed(self, rows: DataFrame, matching: DataFrame) -> DataFrame:
        key_rows = (
            matching.select(self._keys[0])
            .distinct()
            .limit(MAX_FETCHED_KEYS + 1)
            .collect()
        )
        key_filter = F.col(self._keys[0]).isin([key for (key,) in key_rows])
        return rows.filter(key_filter) if len(key_rows) <= MAX_FETCHED_KEYS else rows

    def _state_before(self, batch_id: int) -> range:
        return range(
            max(batch_id - 1, 0) // SNAPSHOT_INTERVAL * SNAPSHOT_INTERVAL, batch_id
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        latest_record = F.expr(
            f"max_by(struct({', '.join(self._columns)}), batch_id) AS newest"
        )
        return rows.groupBy(*self._keys).agg(latest_record).select("newest.*")
