"""Substring deduplication using Aho-Corasick automata built from repeated passages.

1. Reduce all documents to candidate regions that may contain duplicates (see ``regions``).
2. Compare regions with the same ``home`` key to confirm which windows repeat. Windows that
   always occur together are merged into one passage.
3. Compile the passages into one automaton per shard. Each region is scanned by the single
   automaton that can contain its passages, which finds every exact occurrence.

Hashes are only used to select candidates, so a collision never removes a word.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import to_values
from shelfrank.llm.batches import (
    Batches,
    as_bytes,
    lengths_to_bounds,
    iter_chunks,
    hash_pairs,
    hash_words,
    factorize,
    concat_ranges,
    reduce_sliding_windows,
    split_words,
    iter_group_aligned_chunks,
    find_window_starts,
)
from shelfrank.llm.corpus import KEY_DDL, join_findings, select_keyed_texts, store
from shelfrank.llm.regions import find_shared_regions
from shelfrank.operators.joins import repartition_for_parallelism

WINDOW = 50
# Approximate words per automaton, and the number of windows at which a long passage is split.
SHARD_WORDS = 100_000
PASSAGE_WINDOWS = 1024

_PASSAGES_DDL = (
    "home bigint, lanes int, first_doc_id bigint, n_words bigint, text string"
)
_OCCURRENCES_DDL = f"{KEY_DDL}, first_doc_id bigint, start bigint, end bigint"
_KEPT_DDL = "doc_id bigint, n_words bigint, n_removed bigint, text string"


def find_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Return ``doc_id, start, end, first_doc_id`` for every occurrence of a repeated passage.

    A passage has at least ``window`` words and appears under at least two document ids, of which
    ``first_doc_id`` is the lowest. Positions are word offsets, and the end is exclusive. Documents
    with a null id are skipped.
    """
    occurrences = _find_occurrences(select_keyed_texts(docs), window)
    return occurrences.select("key.doc_id", "start", "end", "first_doc_id")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove every run of ``window`` words that also appears in a document with a lower id.

    Returns ``doc_id, n_words, n_removed, text`` for every row, with the remaining words joined by
    single spaces. Runs are matched on the original input, regardless of length, and a null text has
    no words. Rows sharing an id are not deduplicated against each other, and rows with a null id
    are excluded from matching. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_keyed_texts(docs)
    duplicate_spans = (
        _find_occurrences(texts, window)
        .where(F.col("first_doc_id") < F.col("key.doc_id"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.array("start", "end"))).alias("cuts"))
    )
    return join_findings(texts, duplicate_spans, "key", "left").mapInArrow(
        _remove_spans, _KEPT_DDL
    )


class PassageAutomaton:
    """Finds whole-word matches of many passages in one scan. Add all passages before searching."""

    def __init__(self) -> None:
        self._automaton = ahocorasick.Automaton()
        self._symbols: dict[bytes, str] = {}

    def add(self, passage: bytes, label: int) -> None:
        words = passage.split()
        for word in set(words).difference(self._symbols):
            self._symbols[word] = _encode_symbol(len(self._symbols) + 1)
        self._automaton.add_word(self._spelled(words), (label, len(words)))

    def search(self, text: bytes) -> list[list[int]]:
        """Return ``label, start, end`` in word offsets, merging overlapping matches per label."""
        if self._automaton.kind == ahocorasick.EMPTY:
            return []
        if self._automaton.kind == ahocorasick.TRIE:
            self._automaton.make_automaton()
        matches = self._automaton.iter(self._spelled(text.split()))
        spans = sorted(
            (label, last // 2 + 1 - n, last // 2 + 1) for last, (label, n) in matches
        )
        merged: list[list[int]] = []
        for label, start, end in spans:
            if merged and merged[-1][0] == label and start <= merged[-1][2]:
                merged[-1][2] = max(end, merged[-1][2])
            else:
                merged.append([label, start, end])
        return merged

    def _spelled(self, words: Iterable[bytes]) -> str:
        return "".join(map(self._symbols.get, words, repeat(_encode_symbol(0))))


def _encode_symbol(number: int) -> str:
    """Encode a word id as two characters from disjoint alphabets.

    This keeps the automaton's state count low and prevents matches from starting mid-word.
    """
    return chr(1 + number % 255) + chr(256 + number // 255)


def _find_occurrences(texts: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window needs at least one word")
    regions = find_shared_regions(texts.where(F.col("key.doc_id").isNotNull()), window)
    passages = store(_find_passages(regions, window))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    salt = F.pmod(F.hash("key", "start"), "lanes").alias("lane")
    salted = passages.select("home", all_salts, "first_doc_id", "text").unionByName(
        regions.select("home", salt, "key", "start", "text"), allowMissingColumns=True
    )
    n_words = passages.agg(F.sum(F.col("n_words") * F.col("lanes"))).first()[0] or 1
    n_tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = F.pmod(
        F.xxhash64("home", "lane"), F.lit(math.ceil(n_words / n_tasks / SHARD_WORDS))
    )
    return (
        repartition_for_parallelism(salted.withColumn("shard", shard), "home", "lane")
        .sortWithinPartitions("shard", F.col("first_doc_id").isNull())
        .mapInArrow(_locate_passages, _OCCURRENCES_DDL)
    )


def _find_passages(regions: DataFrame, window: int) -> DataFrame:
    """Find repeated passages. For salted keys (``lanes > 1``), only the first document is used."""
    candidates = regions.where((F.col("lanes") == 1) | F.col("is_first"))
    return (
        repartition_for_parallelism(
            candidates.select("home", "lanes", "key.doc_id", "text"), "home"
        )
        .sortWithinPartitions("home", "doc_id")
        .mapInArrow(partial(_verify_candidates, window), _PASSAGES_DDL)
    )


def _verify_candidates(window: int, batches: Batches) -> Batches:
    for chunk in iter_group_aligned_chunks(batches, ["home"]):
        words = split_words(chunk["text"])
        rows, positions = find_window_starts(words.bounds, window)
        hashes = reduce_sliding_windows(
            hash_words(words.vocabulary)[words.codes], window, hash_pairs
        )[positions]
        hash_ids, first_idx = factorize(hashes)
        doc_ids = to_values(chunk["doc_id"])[rows]
        is_salted = (to_values(chunk["lanes"]) > 1)[rows]
        repeated = (
            np.bincount(hash_ids, is_salted | (doc_ids != doc_ids[first_idx][hash_ids]))
            > 0
        )
        breaks = is_salted | ((positions - words.bounds[rows]) % PASSAGE_WINDOWS == 0)
        run_starts = np.flatnonzero(
            ~_always_follows_previous(hash_ids, first_idx, breaks)
        )
        lengths = np.diff(run_starts, append=len(first_idx)) + window - 1
        starts = first_idx[run_starts[repeated[run_starts]]]
        lengths = lengths[repeated[run_starts]]
        passages = pa.ListArray.from_arrays(
            lengths_to_bounds(lengths).astype(np.int32),
            words.vocabulary.take(
                words.codes[concat_ranges(positions[starts], lengths)]
            ),
        )
        sources = chunk.select(["home", "lanes", "doc_id"]).take(rows[starts])
        yield pa.record_batch(
            [
                *sources.columns,
                pa.array(lengths),
                pc.binary_join(passages, b" ").view(pa.string()),
            ],
            ["home", "lanes", "first_doc_id", "n_words", "text"],
        )


def _always_follows_previous(
    hash_ids: np.ndarray, first_idx: np.ndarray, breaks: np.ndarray
) -> np.ndarray:
    """Return whether each window hash id occurs always and only right after the previous id."""
    counts = np.bincount(hash_ids)
    follows = (np.roll(hash_ids, 1) == hash_ids - 1) & ~breaks
    return (np.bincount(hash_ids, follows, len(first_idx)) == counts) & (
        np.roll(counts, 1) == counts
    )


def _locate_passages(batches: Batches) -> Batches:
    """Match passages against regions. Rows must be sorted by shard, passages before regions."""
    current_shard, automaton = None, PassageAutomaton()
    for chunk in iter_chunks(batches):
        columns = [
            chunk[name].to_pylist() for name in ("shard", "first_doc_id", "start")
        ]
        hits = []
        for row, values in enumerate(
            zip(*columns, as_bytes(chunk["text"]), strict=True)
        ):
            shard, first_doc_id, start, text = values
            if shard != current_shard:
                current_shard, automaton = shard, PassageAutomaton()
            if first_doc_id is not None:
                automaton.add(text, first_doc_id)
            else:
                hits += [
                    (row, doc, start + a, start + b)
                    for doc, a, b in automaton.search(text)
                ]
        rows, *spans = np.array(hits, np.int64).reshape(-1, 4).T
        yield pa.record_batch(
            [chunk["key"].take(rows), *map(pa.array, spans)],
            ["key", "first_doc_id", "start", "end"],
        )


def _remove_spans(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        counts, texts = [], []
        for text, spans in zip(
            as_bytes(chunk["text"]), chunk["cuts"].to_pylist(), strict=True
        ):
            words = text.split()
            remaining_words = (
                list(_iter_words_outside_spans(words, spans)) if spans else words
            )
            counts.append((len(words), len(words) - len(remaining_words)))
            texts.append(b" ".join(remaining_words))
        n_words, n_removed = np.array(counts, np.int64).T
        yield pa.record_batch(
            {
                "doc_id": chunk["key"].field("doc_id"),
                "n_words": n_words,
                "n_removed": n_removed,
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )


def _iter_words_outside_spans(
    words: list[bytes], spans: list[list[int]]
) -> Iterator[bytes]:
    cursor = 0
    for start, end in spans:
        yield from words[cursor:start]
        cursor = max(cursor, end)
    yield from words[cursor:]
