"""Prefilter a corpus to the regions whose word windows may be duplicated in another document.

A window's anchor is its minimizer: the minimum hash of its shorter n-grams. Identical windows have
the same anchor, and adjacent windows usually share one, so counting anchors is much cheaper than
counting windows. A window whose anchor is in no other document cannot be shared and is pruned.

Each remaining window gets a partition key, ``home``, derived from the first document with its
anchor. This colocates identical windows and keeps duplicated text contiguous. A very frequent
anchor would skew its partition, so its windows are recounted individually. Those that are still
that frequent are known duplicates, and their occurrences are salted across buckets (``lanes``).
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import find_runs, to_values
from shelfrank.llm.batches import (
    Batches,
    as_bytes,
    iter_chunks,
    hash_pairs,
    hash_words,
    reduce_sliding_windows,
    split_words,
    find_window_starts,
)
from shelfrank.llm.corpus import KEY_DDL, join_findings, store

SITES_PER_LANE = 128
# More salt buckets would only duplicate a passage within a task, so past this cap the buckets grow.
MAX_LANES = 1 << 16
# A long document gets a separate partition key for each segment of this many words.
HOME_WORDS = 4096

_SITES_DDL = f"{KEY_DDL}, start bigint, first bigint, last bigint, anchor bigint"
_REGIONS_DDL = (
    f"{KEY_DDL}, start bigint, home bigint, lanes int, is_first boolean, text string"
)


def find_shared_regions(texts: DataFrame, window: int) -> DataFrame:
    """Return regions of ``key, text`` that cover every window found in multiple documents.

    A region is the ``text`` at word offset ``start`` of document ``key``. All its windows have the
    same ``home`` and ``lanes``. When ``lanes > 1``, ``is_first`` indicates whether this is the
    first document that contains them.
    """
    full_texts = texts.withColumn("start", F.lit(0).cast("bigint"))
    regions = _build_regions(full_texts, window, max(1, window // 3))
    is_skewed = F.col("lanes") > 1
    return regions.where(~is_skewed).unionByName(
        _build_regions(regions.where(is_skewed), window, window)
    )


def _build_regions(texts: DataFrame, window: int, phrase: int) -> DataFrame:
    texts = texts.select("key", "start", "text")
    sites = store(
        texts.mapInArrow(partial(_find_anchor_sites, window, phrase), _SITES_DDL)
    )
    is_first = (F.col("key.doc_id") == F.col("first_doc_id")).alias("is_first")
    span = F.struct("first", "last", "home", "lanes", is_first)
    spans = (
        sites.join(store(_find_shared_anchors(sites)), "anchor")
        .groupBy("key", "start")
        .agg(F.sort_array(F.collect_set(span)).alias("marks"))
    )
    texts_with_spans = join_findings(texts, spans, ["key", "start"], "inner")
    return store(
        texts_with_spans.mapInArrow(partial(_extract_regions, window), _REGIONS_DDL)
    )


def _find_shared_anchors(sites: DataFrame) -> DataFrame:
    anchors = sites.groupBy("anchor").agg(
        F.min("key.doc_id").alias("first_doc_id"),
        F.max("key.doc_id").alias("last_doc_id"),
        F.min(F.floor((F.col("start") + F.col("first")) / HOME_WORDS)).alias("stretch"),
        F.count("*").alias("sites"),
    )
    # Round up to a power of two so adjacent windows with similar counts get the same bucket count.
    n_buckets = F.pow(2, F.ceil(F.log2(F.ceil(F.col("sites") / SITES_PER_LANE))))
    return anchors.where(F.col("first_doc_id") < F.col("last_doc_id")).select(
        "anchor",
        "first_doc_id",
        F.xxhash64("first_doc_id", "stretch").alias("home"),
        F.least(n_buckets, F.lit(MAX_LANES)).cast("int").alias("lanes"),
    )


def _find_anchor_sites(window: int, phrase: int, batches: Batches) -> Batches:
    """Yield one row per run of consecutive windows (``first`` to ``last``) sharing an anchor."""
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"])
        rows, offsets = find_window_starts(words.bounds, window)
        if not len(rows):
            continue
        ngram_hashes = reduce_sliding_windows(
            hash_words(words.vocabulary)[words.codes], phrase, hash_pairs
        )
        anchors = reduce_sliding_windows(ngram_hashes, window - phrase + 1, np.minimum)[
            offsets
        ]
        run_starts, run_ends = _find_constant_runs(rows, anchors)
        offsets -= words.bounds[rows]
        yield pa.record_batch(
            {
                "key": chunk["key"].take(rows[run_starts]),
                "start": chunk["start"].take(rows[run_starts]),
                "first": offsets[run_starts],
                "last": offsets[run_ends],
                "anchor": anchors[run_starts].view(np.int64),
            }
        )


def _extract_regions(window: int, batches: Batches) -> Batches:
    """Extract the text of the marked spans, merging adjacent spans with the same destination."""
    for chunk in iter_chunks(batches):
        spans = chunk["marks"].flatten()
        rows = to_values(pc.list_parent_indices(chunk["marks"]))
        first, last, *destination = map(to_values, spans.flatten())
        island_ids = np.cumsum(first != np.roll(last, 1) + 1)
        run_starts, run_ends = _find_constant_runs(rows, island_ids, *destination)
        rows, starts, ends = (
            rows[run_starts],
            first[run_starts],
            last[run_ends] + window,
        )
        words = [text.split() for text in as_bytes(chunk["text"])]
        texts = [
            b" ".join(words[row][a:b])
            for row, a, b in zip(rows, starts, ends, strict=True)
        ]
        yield pa.record_batch(
            {
                "key": chunk["key"].take(rows),
                "start": to_values(chunk["start"])[rows] + starts,
                **{
                    name: spans.field(name).take(run_starts)
                    for name in ("home", "lanes", "is_first")
                },
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )


def _find_constant_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the inclusive start and end indices of each run where all columns are constant."""
    run_starts = np.unique(np.concatenate([find_runs(column)[0] for column in columns]))
    return run_starts, np.append(run_starts[1:], len(columns[0])) - 1
