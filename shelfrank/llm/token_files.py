"""Read and write a corpus as Simple-8b files of token ids, sorted by document id.

A folder contains the ``.s8b`` files and ``manifest``, a Parquet table with each file's ``name`` and
its ``start`` offset in the corpus. Each task attempt writes to unique file names, and only attempts
that Spark accepts are listed in the manifest, so files orphaned by a lost executor are never read.

File layout (all sections are little-endian):

============  =====================================================================
header        ``SIMPLE8B``, then the document count and block count (int64)
documents     per document: id, null flag (1 if the id is null), token count (int64)
offsets       per block, plus an end entry: id, word and escape offsets (int64)
words         uint64
escape codes  uint32, one per block
escapes       uint32
============  =====================================================================
"""

import struct
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfrank.functions.arrays import find_runs, to_values
from shelfrank.llm import simple8b
from shelfrank.llm.batches import Batches, lengths_to_bounds, iter_chunks
from shelfrank.llm.corpus import document_id, null_to_empty, store
from shelfrank.llm.tokenizing import ID_TYPE, TextEncoder
from shelfrank.operators.joins import repartition_for_parallelism
from shelfrank.sources import files

MAGIC = b"SIMPLE8B"
IDS_PER_FILE = 1 << 24

_HEADER_FORMAT = "<8sqq"
_IDS_PER_READ = 1 << 19
# Range-partition on the id plus a text prefix of this length to avoid skew when many rows have the
# same id or a null id. Rows are still sorted by their full text.
_RANGE_CHARS = 64
_WRITTEN_DDL = "task int, number int, name string, n_documents bigint, n_tokens bigint"
_DOCUMENTS_DDL = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    ids_per_file: int = IDS_PER_FILE,
) -> None:
    """Tokenize all documents, append ``end_id`` to each and write them to ``folder``.

    The folder must not already contain a manifest, and Arrow must be able to access it from every
    executor: a shared mount, HDFS or an object store. A new file is started once the current one
    reaches ``ids_per_file``; documents are never split across files.

    Null or empty text is encoded as just ``end_id``. Every row is written, sorted by id (nulls
    first) and then by text. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if files.exists(spark, _get_manifest_path(folder)):
        raise FileExistsError(f"{folder} already holds token files")
    encoder = TextEncoder.broadcast(spark, tokenizer_file, end_id)
    write_partition = partial(
        _write_partition, encoder, _resolve_arrow_uri(spark, folder), ids_per_file
    )
    written_files = store(
        docs.select(document_id(), null_to_empty("text"))
        .repartitionByRange("doc_id", F.left("text", F.lit(_RANGE_CHARS)))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, _WRITTEN_DDL)
    )
    # There is only one row per file, so a running sum over an unpartitioned window is cheap.
    start = F.sum("n_tokens").over(Window.orderBy("task", "number")) - F.col("n_tokens")
    manifest = written_files.select(
        "name", start.alias("start"), "n_documents", "n_tokens"
    )
    manifest.write.parquet(_get_manifest_path(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` per document; ``start`` is its global token offset."""
    manifest = spark.read.parquet(_get_manifest_path(folder)).select("name", "start")
    return repartition_for_parallelism(manifest).mapInArrow(
        partial(_read, _resolve_arrow_uri(spark, folder)), _DOCUMENTS_DDL
    )


class TokenFile:
    """Random-access reader that decodes a range of token ids without decoding the whole file.

    Attributes:
        doc_ids: document ids, in file order.
        bounds: token offsets; document ``i`` spans ``[bounds[i], bounds[i + 1])``.
    """

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        header_size = struct.calcsize(_HEADER_FORMAT)
        magic, num_documents, num_blocks = struct.unpack(
            _HEADER_FORMAT, source.read_at(header_size, 0)
        )
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        index = self._array(
            "<i8", header_size, 0, 3 * (num_documents + num_blocks + 1)
        ).reshape(-1, 3)
        doc_ids, null_flags, lengths = index[:num_documents].T
        self.doc_ids = pa.array(doc_ids, mask=null_flags > 0)
        self.bounds = lengths_to_bounds(lengths)
        self._offsets = index[num_documents:]
        self._words_at = header_size + index.nbytes
        self._codes_at = self._words_at + 8 * self._offsets[-1, 1]
        self._escapes_at = self._codes_at + 4 * num_blocks

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``."""
        start_block = np.searchsorted(self._offsets[:, 0], start, side="right") - 1
        stop_block = np.searchsorted(self._offsets[:, 0], stop)
        id_range, word_range, escape_range = self._offsets[[start_block, stop_block]].T
        encoded = simple8b.EncodedBlocks(
            words=self._array("<u8", self._words_at, *word_range),
            escapes=self._array("<u4", self._escapes_at, *escape_range),
            sizes=np.diff(self._offsets[start_block : stop_block + 1], axis=0),
            escape_codes=self._array("<u4", self._codes_at, start_block, stop_block),
        )
        return simple8b.decode(encoded)[start - id_range[0] : stop - id_range[0]]

    def _array(
        self, dtype: str, section_offset: int, start: int, stop: int
    ) -> np.ndarray:
        item_size = np.dtype(dtype).itemsize
        data = self._source.read_at(
            item_size * (stop - start), section_offset + item_size * start
        )
        return np.frombuffer(data, dtype, stop - start)


def _get_manifest_path(folder: str) -> str:
    return f"{folder}/manifest"


def _resolve_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Resolve ``folder`` against Spark's Hadoop file system and return an Arrow-compatible URI."""
    file_system, path = files.resolve_hadoop_path(spark, folder)
    uri = file_system.makeQualified(path).toUri().toASCIIString()
    return uri.replace("s3a://", "s3://", 1)


def _write_partition(
    encoder: Broadcast, uri: str, ids_per_file: int, batches: Batches
) -> Batches:
    file_system, folder = fs.FileSystem.from_uri(uri)
    partition_id = TaskContext.get().partitionId()
    for file_index, (documents, encoded) in enumerate(
        _iter_file_contents(encoder, ids_per_file, batches)
    ):
        name = f"ids-{partition_id:06}-{file_index:04}-{uuid.uuid4().hex}.s8b"
        offsets = np.pad(np.cumsum(encoded.sizes, axis=0), ((1, 0), (0, 0)))
        file_system.create_dir(folder)
        with file_system.open_output_stream(f"{folder}/{name}") as sink:
            sink.write(
                struct.pack(_HEADER_FORMAT, MAGIC, len(documents), len(encoded.sizes))
            )
            for section in (
                documents,
                offsets,
                encoded.words,
                encoded.escape_codes,
                encoded.escapes,
            ):
                sink.write(
                    np.ascontiguousarray(section, section.dtype.newbyteorder("<"))
                )
        yield pa.record_batch(
            {
                "task": np.int32([partition_id]),
                "number": np.int32([file_index]),
                "name": [name],
                "n_documents": [len(documents)],
                "n_tokens": offsets[-1:, 0],
            }
        )


def _iter_file_contents(
    encoder: Broadcast, ids_per_file: int, batches: Batches
) -> Iterator[tuple[np.ndarray, simple8b.EncodedBlocks]]:
    """Yield the documents section and encoded token ids for each output file of a partition."""
    parts, num_buffered_ids = [], 0

    def concat_parts() -> tuple[np.ndarray, simple8b.EncodedBlocks]:
        documents, *block_fields = map(np.concatenate, zip(*parts, strict=True))
        return documents, simple8b.EncodedBlocks(*block_fields)

    for chunk in iter_chunks(batches):
        encoded = encoder.value.encode(chunk["text"])
        ids = np.frombuffer(b"".join(encoded), ID_TYPE)
        lengths = np.fromiter(map(len, encoded), np.int64) // ID_TYPE.itemsize
        doc_id_columns = to_values(chunk["doc_id"].fill_null(0)), to_values(
            chunk["doc_id"].is_null()
        )
        parts.append(
            (np.stack([*doc_id_columns, lengths], axis=1), *simple8b.encode(ids))
        )
        num_buffered_ids += len(ids)
        if num_buffered_ids >= ids_per_file:
            yield concat_parts()
            parts, num_buffered_ids = [], 0
    if parts:
        yield concat_parts()


def _read(uri: str, batches: Batches) -> Batches:
    file_system, folder = fs.FileSystem.from_uri(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_file(f"{folder}/{entry['name']}") as source:
            token_file = TokenFile(source)
            for first_doc, num_docs in zip(
                *find_runs(token_file.bounds[1:] // _IDS_PER_READ), strict=True
            ):
                bounds = token_file.bounds[first_doc : first_doc + num_docs + 1]
                ids = token_file.read(bounds[0], bounds[-1]).astype(ID_TYPE, copy=False)
                offsets = ((bounds - bounds[0]) * ID_TYPE.itemsize).astype(np.int32)
                buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
                yield pa.record_batch(
                    {
                        "doc_id": token_file.doc_ids.slice(first_doc, num_docs),
                        "start": entry["start"] + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": pa.Array.from_buffers(pa.binary(), num_docs, buffers),
                    }
                )
