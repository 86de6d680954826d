"""Atomic, idempotent writes to a directory of Parquet files.

Each write goes to an unused slot (a subdirectory) and becomes visible when its commit file is
created there. The latest commit lists the slots that make up the table, so readers never see a
partial write, and an upsert writes only the changed rows. Retired slots are reused after the
retention period, which bounds the directory size. Concurrent writers to the same table are not
supported.
"""

import time
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources import files, layout
from shelfrank.sources.keys import KeySet
from shelfrank.sources.table import COMMIT_COLUMN, Table

# At MAX_LIVE_SLOTS, an upsert also compacts the newest slots. Compaction stops at a slot more than
# SIZE_RATIO times the combined size of the newer ones, so large slots are rarely rewritten.
MAX_LIVE_SLOTS = 12
SIZE_RATIO = 4

# Readers of a superseded slot have this long to finish, regardless of how many commits follow.
RETENTION_SECONDS = 3_600


class BatchId(NamedTuple):
    """Idempotency key for a write. Batch numbers increase monotonically for each writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class _Commit:
    """``live`` holds (slot, bytes, buckets) and ``retired`` (slot, time), both oldest first."""

    number: int = 0
    live: list = field(default_factory=list)
    retired: list = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)

    def includes(self, batch_id: BatchId | None) -> bool:
        return (
            batch_id is not None
            and self.applied.get(batch_id.writer, -1) >= batch_id.number
        )


class VersionedFolder:
    """Reads and writes the committed versions of a table."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        table: Table,
        bucket_bytes: int,
        retention: float,
    ) -> None:
        self._spark = spark
        self._root = root
        self._table = table
        self._bucket_bytes = bucket_bytes
        self._retention = retention

    def exists(self) -> bool:
        return bool(self._commit_files())

    def snapshot(self) -> Callable[[KeySet | None], DataFrame]:
        """Return a reader pinned to the current version that optionally filters by lookup key."""
        return partial(self._read, self._latest().live)

    def _read(self, live: list, keys: KeySet | None) -> DataFrame:
        df = self._scan(live, keys)
        if keys is not None:
            df = keys.restrict(df, self._table.lookup_key)
        needs_merge = sum(size > 0 for _, size, _ in live) > 1
        return self._table.conform(self._merged(df) if needs_merge else df)

    def start_empty(self) -> None:
        """Commit an empty initial version."""
        self._record(0, _Commit(number=1, live=[(0, 0, 1)]))

    def replace(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Overwrite the table with ``df``. Omitting ``batch_id`` also clears the batch history."""
        last = self._latest()
        if not last.includes(batch_id):
            size = layout.estimate_size_in_bytes(df) if self._table.lookup_key else 0
            self._commit(last, df, 0, batch_id, size)

    def upsert(self, updates_df: DataFrame, batch_id: BatchId) -> None:
        """Upsert ``updates_df`` (at most one row per key), skipping batches already applied."""
        last = self._latest()
        if last.includes(batch_id):
            return
        sizes = [size for _, size, _ in last.live]
        num_retained = _slots_to_keep(sizes)
        if num_retained < len(last.live):
            versioned_df = self._stamped(updates_df, last.number + 1)
            updates_df = self._merged(
                versioned_df.unionByName(self._scan(last.live[num_retained:]))
            )
        self._commit(
            last, updates_df, num_retained, batch_id, sum(sizes[num_retained:])
        )

    def _commit(
        self,
        last: _Commit,
        df: DataFrame,
        num_retained: int,
        batch_id: BatchId | None,
        size: int,
    ) -> None:
        """Replace all but the first ``num_retained`` slots with ``df`` (about ``size`` bytes)."""
        number = last.number + 1
        lookup_key = self._table.lookup_key
        slot, retired = _find_free_slot(last, self._retention)
        slot_dir = self._folder(slot)
        num_buckets = layout.bucket_count(size if lookup_key else 0, self._bucket_bytes)
        layout.writer(self._stamped(df, number), lookup_key, num_buckets).parquet(
            slot_dir
        )
        commit = _Commit(
            number=number,
            live=[
                *last.live[:num_retained],
                (slot, files.size_in_bytes(self._spark, slot_dir), num_buckets),
            ],
            retired=retired
            + [(old_slot, time.time()) for old_slot, *_ in last.live[num_retained:]],
            applied=(
                {**last.applied, batch_id.writer: batch_id.number} if batch_id else {}
            ),
        )
        self._record(slot, commit)

    def _record(self, slot: int, commit: _Commit) -> None:
        path = f"{self._folder(slot)}/_commit-{commit.number:019}.json"
        files.create_json(self._spark, path, asdict(commit))

    def _latest(self) -> _Commit:
        path = max(
            self._commit_files(), key=lambda name: name.rpartition("/")[2], default=None
        )
        return _Commit(**files.read_json(self._spark, path)) if path else _Commit()

    def _commit_files(self) -> list[str]:
        return files.glob_paths(self._spark, f"{self._root}/slot-*/_commit-*.json")

    def _scan(self, slots: list, keys: KeySet | None = None) -> DataFrame:
        reader = self._spark.read.schema(f"{self._table.ddl}, {COMMIT_COLUMN} bigint")
        bucket_counts = {self._folder(slot): count for slot, _, count in slots}
        return layout.load(reader.format("parquet"), bucket_counts, keys)

    def _stamped(self, df: DataFrame, number: int) -> DataFrame:
        return self._table.conform(df).withColumn(
            COMMIT_COLUMN, F.lit(number).cast("bigint")
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return self._table.merge(df) if self._table.merge else df

    def _folder(self, slot: int) -> str:
        return f"{self._root}/slot-{slot}"


def _slots_to_keep(sizes: list[int]) -> int:
    """Return how many of the oldest live slots the next upsert excludes from compaction."""
    if len(sizes) < MAX_LIVE_SLOTS:
        return len(sizes)
    num_retained = len(sizes) - 1
    while num_retained and sizes[num_retained - 1] <= SIZE_RATIO * sum(
        sizes[num_retained:]
    ):
        num_retained -= 1
    return num_retained


def _find_free_slot(last: _Commit, retention: float) -> tuple[int, list]:
    """Return an expired or new slot to write to, and the remaining retired slots."""
    if last.retired:
        slot, retired_at = last.retired[0]
        if time.time() - retired_at >= retention:
            return slot, last.retired[1:]
    return len(last.live) + len(last.retired), last.retired
