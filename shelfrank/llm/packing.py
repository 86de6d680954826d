"""Pack tokenized documents into training sequences by best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split. The pieces are hash-partitioned into groups, and
each group is packed independently, longest piece first. A group is large enough to reflect the
corpus's length distribution, so it leaves about one partially filled sequence. A second pass
repacks the pieces from every group's least filled sequence together.
"""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import to_values
from shelfrank.llm.batches import Batches, iter_chunks
from shelfrank.llm.corpus import document_id, null_to_empty
from shelfrank.llm.tokenizing import ID_TYPE, TextEncoder

SEQUENCE_TOKENS = 4096
DOCUMENTS_PER_GROUP = 12_000

_PIECES_DDL = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_DDL = "sequence_id bigint, offset bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    documents_per_group: int = DOCUMENTS_PER_GROUP,
) -> DataFrame:
    """Append ``end_id`` to each document and pack into sequences of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids, sequence_id, offset`` per piece: its index and
    start in the document, its token ids as bytes, and its placement. Offsets are gapless from 0.

    A null or empty text encodes to just ``end_id``. Every row is packed, including duplicates and
    null ids. Length ties are broken by id, so the result is independent of input order and
    partitioning. Other columns are ignored, and empty input gives empty output.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = TextEncoder.broadcast(docs.sparkSession, tokenizer_file, end_id)
    groups = max(1, math.ceil(docs.count() / documents_per_group))
    piece_key = ("doc_id", "piece", F.crc32("ids"))
    packed_ddl = f"{_PIECES_DDL}, {_PLACEMENT_DDL}"
    grouped = (
        docs.select(document_id(), null_to_empty("text"))
        .mapInArrow(partial(_split_documents, encoder, capacity), _PIECES_DDL)
        .withColumn("group", F.pmod(F.hash(*piece_key), F.lit(groups)))
        .repartitionById(groups, "group")
        .sortWithinPartitions(F.desc("length"), *piece_key)
    )
    packed = grouped.mapInArrow(partial(_pack_group, capacity, groups), packed_ddl)
    if groups == 1:
        return packed
    # Both passes reuse the same shuffle. Repacking only needs lengths, from one sequence per group.
    reassignments = (
        grouped.mapInArrow(
            partial(_find_least_filled_sequence, capacity, groups),
            f"{_PLACEMENT_DDL}, length bigint",
        )
        .repartition(1)
        .mapInArrow(
            partial(_repack, capacity),
            f"{_PLACEMENT_DDL}, moved struct<{_PLACEMENT_DDL}>",
        )
    )
    placement_cols = {
        name: F.coalesce(f"moved.{name}", name) for name in ("sequence_id", "offset")
    }
    joined = packed.join(F.broadcast(reassignments), list(placement_cols), "left")
    return joined.withColumns(placement_cols).select(packed.columns)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, ids, offsets``. Offsets mark piece starts."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        F.col("pieces.ids"), F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id", ids.alias("ids"), F.col("pieces.offset").alias("offsets")
        )
    )


class BestFitPacker:
    """Best-fit bin packer that indexes open bins by free space in a segment tree.

    Leaf ``r`` represents the bins with exactly ``r`` units free, and each node stores the minimum
    free space in its subtree. Finding and updating a bin takes O(log capacity) time.
    """

    def __init__(self, capacity: int) -> None:
        self.bins = 0
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        # A new bin can always be opened, so full capacity is the sentinel for "no open bin".
        self._least_room = [capacity] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to the best-fitting bin and return the bin id and offset."""
        free_space = self._tightest(length)
        if free_space == self._capacity:
            bin_id, self.bins = self.bins, self.bins + 1
        else:
            bin_id = self._with_room[free_space].pop()
            self._refresh(free_space)
        if free_space > length:
            self._with_room[free_space - length].append(bin_id)
            self._refresh(free_space - length)
        return bin_id, self._capacity - free_space

    def _tightest(self, length: int) -> int:
        node = self._leaves + length
        free_space = self._least_room[node]
        while node > 1:
            if node % 2 == 0:
                free_space = min(free_space, self._least_room[node + 1])
            node //= 2
        return free_space

    def _refresh(self, free_space: int) -> None:
        tree = self._least_room
        node = self._leaves + free_space
        tree[node] = free_space if self._with_room[free_space] else self._capacity
        while node > 1:
            node //= 2
            tree[node] = min(tree[2 * node], tree[2 * node + 1])


def _split_documents(encoder: Broadcast, capacity: int, batches: Batches) -> Batches:
    bytes_per_piece = capacity * ID_TYPE.itemsize
    for chunk in iter_chunks(batches):
        pieces = [
            (row, start // bytes_per_piece, ids[start : start + bytes_per_piece])
            for row, ids in enumerate(encoder.value.encode(chunk["text"]))
            for start in range(0, len(ids), bytes_per_piece)
        ]
        rows, piece_indices, ids = zip(*pieces, strict=True)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(list(rows)),
                "piece": np.array(piece_indices, np.int32),
                "start": np.array(piece_indices, np.int64) * capacity,
                "length": np.fromiter(map(len, ids), np.int64) // ID_TYPE.itemsize,
                "ids": pa.array(ids, pa.binary()),
            }
        )


def _pack_group(capacity: int, groups: int, batches: Batches) -> Batches:
    """Pack one group in a streaming pass, keeping only the open bins in memory."""
    packer = BestFitPacker(capacity)
    for chunk in iter_chunks(batches, "ids"):
        placements = [packer.place(length) for length in chunk["length"].to_pylist()]
        bin_ids, offsets = np.array(placements, np.int64).T
        sequence_ids = bin_ids * groups + to_values(chunk["group"])
        packed = chunk.drop_columns("group").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        yield packed.append_column("offset", pa.array(offsets))


def _find_least_filled_sequence(
    capacity: int, groups: int, batches: Batches
) -> Batches:
    """Yield the placements and lengths of the pieces in one group's least filled sequence."""
    cols = ["sequence_id", "offset", "length"]
    if parts := [
        packed.select(cols).to_pandas()
        for packed in _pack_group(capacity, groups, batches)
    ]:
        pieces = pd.concat(parts)
        seq_id = pieces.groupby("sequence_id")["length"].sum().idxmin()
        yield pa.RecordBatch.from_pandas(
            pieces[pieces.sequence_id == seq_id], preserve_index=False
        )


def _repack(capacity: int, batches: Batches) -> Batches:
    """Yield each piece's new placement as ``moved``, if repacking needs fewer sequences."""
    if parts := [batch.to_pandas() for batch in batches]:
        cols = ["sequence_id", "offset"]
        packer = BestFitPacker(capacity)
        pieces = pd.concat(parts).sort_values(["length", *cols], ascending=False)
        bin_ids, offsets = np.array(
            [packer.place(length) for length in pieces.length], np.int64
        ).T
        sequence_ids = np.unique(pieces.sequence_id)
        if packer.bins < len(sequence_ids):
            placements = pa.StructArray.from_arrays(
                [sequence_ids[bin_ids], offsets], cols
            )
            yield pa.record_batch(
                [*pieces[cols].to_numpy().T, placements], [*cols, "moved"]
            )
