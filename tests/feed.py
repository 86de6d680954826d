"""Helpers for replaying an archived stream to a job in micro-batches."""

import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from shelfrank.sources.streams import FolderChannel
from shelfrank.sources.warehouse import Warehouse


class MicroBatchFeed:
    """A stream table split into contiguous row ranges, each delivered as one micro-batch."""

    def __init__(
        self, archive_path: str, source_dir: Path, num_batches: int = 3
    ) -> None:
        table = pq.read_table(archive_path)
        table = table.sort_by(table.column_names[0])
        self._pieces = [
            table.take(indices)
            for indices in np.array_split(np.arange(len(table)), num_batches)
        ]
        self._folder, self._delivered = source_dir, 0
        source_dir.mkdir()
        self.channel = FolderChannel(str(source_dir), files_per_batch=1)

    def deliver(self, *batch_indices: int) -> None:
        for batch_index in batch_indices:
            self._delivered += 1
            temp_path = self._folder / ".draft"
            pq.write_table(self._pieces[batch_index], temp_path)
            # Spark processes files in order of modification time.
            os.utime(temp_path, (1_700_000_000 + self._delivered,) * 2)
            temp_path.rename(self._folder / f"{self._delivered}.parquet")


def simulate_crash_before_commit(target: Warehouse) -> None:
    """Delete each checkpoint's latest commit to simulate a crash after a batch wrote its output."""
    for commits_dir in Path(target.root).glob("_progress/*/commits"):
        latest_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        latest_commit.unlink()
        latest_commit.with_name(f".{latest_commit.name}.crc").unlink()
