"""Tokenization and array helpers for executor-side code that processes Arrow batches.

A word is a run of characters other than ASCII whitespace (space and U+0009 to U+000D).
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfrank.functions.arrays import find_runs, to_values
from shelfrank.functions.memory import release_memory

Batches = Iterator[pa.RecordBatch]

# Approximate amount of text a task processes at a time. A single larger text is never split.
CHUNK_BYTES = 2 << 20
# A task flushes its partial counts once more than this many remain buffered after merging.
HELD_COUNTS = 400_000

_ODD = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(batches: Iterable[pa.RecordBatch], column: str = "text") -> Batches:
    """Split batches into non-empty chunks based on the byte size of a text column."""
    for batch in batches:
        ends = np.cumsum(to_values(pc.binary_length(batch[column])), dtype=np.int64)
        for start, length in zip(*find_runs(ends // CHUNK_BYTES), strict=True):
            yield batch.slice(start, length)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
    release_memory()


def find_group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the first row index of each run of equal keys, using null-safe equality."""
    codes = [
        to_values(pc.dictionary_encode(batch[key], "encode").indices) for key in keys
    ]
    return np.unique(np.concatenate([find_runs(column)[0] for column in codes]))


def iter_group_aligned_chunks(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Batches:
    """Yield chunks split only at group boundaries. The input must be sorted by ``keys``."""
    buffered = []
    for chunk in iter_chunks(batches):
        combined = pa.concat_batches([*buffered, chunk])
        last_group_start = find_group_starts(combined, keys)[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        buffered = [combined.slice(last_group_start)]
    yield from buffered


def sum_counts_by_key(parts: Iterable[pa.Table], keys: Sequence[str]) -> Batches:
    """Partially sum ``count`` by key in bounded memory. A key may be emitted more than once."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(keys, use_threads=False)
        return groups.aggregate([("count", "sum")]).rename_columns([*keys, "count"])

    buffered = []
    for part in parts:
        buffered.append(part)
        if sum(map(len, buffered)) > 2 * HELD_COUNTS:
            buffered = [merge_counts(buffered)]
            if len(buffered[0]) > HELD_COUNTS:
                yield from buffered.pop().to_batches()
    if buffered:
        yield from merge_counts(buffered).to_batches()


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to ``bytes``, whose ``split`` yields words and ``lower`` only affects A-Z."""
    return to_values(texts.cast(pa.binary()))


def get_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the texts' boundary offsets."""
    texts = texts.cast(pa.binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


class TokenizedTexts(NamedTuple):
    """The flattened, dictionary-encoded words of a batch of texts.

    Attributes:
        vocabulary: the distinct words, as bytes.
        codes: each word's index in the vocabulary.
        bounds: boundary offsets; text ``i`` spans ``codes[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, lower: bool = False) -> TokenizedTexts:
    """Tokenize a string column with no nulls into words, lowercasing A-Z if ``lower`` is set."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    tokens = token_lists.flatten().cast(pa.binary())
    is_word = to_values(pc.binary_length(tokens)) > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    bounds = lengths_to_bounds(is_word)[to_values(token_lists.offsets)]
    return TokenizedTexts(encoded.dictionary, to_values(encoded.indices), bounds)


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(words)), np.uint64, len(words)
    )


def lengths_to_bounds(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and start offset of each ``width``-word window within a single text."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(bounds[:-1], counts)


def earlier(
    values: np.ndarray, bounds: np.ndarray, distance: int, start: int
) -> np.ndarray:
    """Lag values by ``distance`` positions within each text, padding with ``start``."""
    shifted = np.roll(values, distance)
    shifted[concat_ranges(bounds[:-1], np.minimum(np.diff(bounds), distance))] = start
    return shifted


def append_end_marker(
    values: np.ndarray, bounds: np.ndarray, marker: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``marker`` to each text and return the updated values and bounds."""
    return np.insert(values, bounds[1:], marker), bounds + np.arange(len(bounds))


def reduce_sliding_windows(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two halves, which may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def hash_pairs(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Hash each ordered pair of 64-bit values."""
    mixed = first * _ODD + second
    mixed ^= mixed >> np.uint64(29)
    mixed *= _ODD
    mixed ^= mixed >> np.uint64(32)
    return mixed


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's code, assigned in order of appearance, and each code's first index."""
    codes = to_values(pa.array(values).dictionary_encode().indices).astype(np.int64)
    return codes, find_runs(np.maximum.accumulate(codes))[0]
