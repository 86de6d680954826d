"""Shuffle small numeric records in compressed blocks.

A Spark row takes several times the space and processing time of such a record, so each task packs
all of its records for a group into a single row. Records are stored as matrix columns, and a
block's ``kind`` identifies the record type.
"""

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfrank.functions.arrays import group_indices_by_key, to_values
from shelfrank.functions.memory import release_memory

RECORD_BLOCK_DDL = "group int, kind int, records binary"

_SCHEMA = pa.schema({"group": pa.int32(), "kind": pa.int32(), "records": pa.binary()})
_SHAPE_FORMAT = "<II"


def pack_matrix(matrix: np.ndarray) -> bytes:
    return struct.pack(_SHAPE_FORMAT, *matrix.shape) + pa.compress(
        matrix.tobytes(), "zstd", asbytes=True
    )


def unpack(packed: bytes, dtype: type = np.int64) -> np.ndarray:
    num_rows, num_columns = struct.unpack_from(_SHAPE_FORMAT, packed)
    num_bytes = num_rows * num_columns * np.dtype(dtype).itemsize
    data = pa.decompress(
        packed[struct.calcsize(_SHAPE_FORMAT) :], num_bytes, "zstd", asbytes=True
    )
    return np.frombuffer(data, dtype).reshape(num_rows, num_columns)


def pack_record_blocks(
    groups: np.ndarray, records: np.ndarray, kind: int = 0
) -> pa.RecordBatch:
    """Pack records into one row per group. ``groups`` holds the group ID of each record."""
    group_indices = group_indices_by_key(
        groups.astype(np.min_scalar_type(groups.max(initial=0)))
    )
    group_ids = [int(groups[indices[0]]) for indices in group_indices]
    packed = [pack_matrix(records.take(indices, axis=1)) for indices in group_indices]
    return pa.record_batch(
        [group_ids, [kind] * len(group_indices), packed], schema=_SCHEMA
    )


def unpack_record_blocks(
    blocks: pa.Table, num_fields: int, kind: int = 0
) -> np.ndarray:
    """Unpack all blocks of the given kind into records of ``num_fields`` int64 values each."""
    packed = to_values(blocks["records"].filter(pc.equal(blocks["kind"], kind)))
    return np.hstack([np.empty((num_fields, 0), np.int64), *map(unpack, packed)])


def iter_record_chunks(
    blocks: pa.Table, kind: int, chunk_size: int
) -> Iterator[np.ndarray]:
    """Like ``unpack_record_blocks``, but yield once at least ``chunk_size`` records accumulate."""
    buffered, num_records = [], 0
    for packed in blocks["records"].filter(pc.equal(blocks["kind"], kind)):
        buffered.append(unpack(packed.as_py()))
        num_records += buffered[-1].shape[1]
        if num_records >= chunk_size:
            yield np.hstack(buffered)
            buffered, num_records = [], 0
    if buffered:
        yield np.hstack(buffered)


def per_group(
    sent: DataFrame,
    tasks: int,
    work: Callable[[int, pa.Table], Iterator[pa.RecordBatch]],
    ddl: str = RECORD_BLOCK_DDL,
) -> DataFrame:
    """Apply ``work`` to each group's ID and blocks, assigning groups to partitions round-robin."""

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = pa.Table.from_batches(list(batches))
        yield from work(blocks["group"][0].as_py(), blocks)
        del blocks
        release_memory()

    return (
        sent.repartitionById(tasks, "group")
        .groupBy("group")
        .applyInArrow(process_group, ddl)
    )
