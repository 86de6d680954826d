"""Exact word counts of a corpus.

Counts are pre-aggregated map-side, so a frequent word adds only one row per task to the shuffle.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import group_indices_by_key, to_values
from shelfrank.llm.batches import (
    Batches,
    TokenizedTexts,
    iter_chunks,
    hash_words,
    split_words,
    sum_counts_by_key,
)
from shelfrank.llm.corpus import broadcast_model
from shelfrank.llm.folds import NUM_FOLDS, assign_folds

# Sentinel counted at the end of each text. It cannot collide with a real word.
END_OF_TEXT = b""
# Sentinel for rare words that are counted together. Real words never contain a space.
OTHER_WORDS = b" "

# Above this many frequent-word candidates, skip the broadcast and count every word individually.
MAX_CANDIDATES = 200_000

_FOLD_KEYS = ["lang", "fold", "word"]


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return ``word`` (ASCII-lowercased bytes) and ``count`` for a non-null ``text`` column."""
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "word binary, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def count_words_by_fold(texts: DataFrame, least_share: float) -> DataFrame:
    """Return case-sensitive ``lang, fold, word, count`` for non-null ``lang, text`` columns.

    Words that make up at least ``least_share`` of a language get exact counts. Rarer words may be
    grouped under ``OTHER_WORDS``, which keeps nearly all of the vocabulary out of the shuffle.
    """
    texts = texts.select("lang", "text")
    # A word can only reach the threshold for a language if it does so in at least one chunk.
    candidate_hashes = texts.mapInArrow(
        partial(_find_frequent_candidates, least_share), "hash bigint"
    ).distinct()
    hashes = to_values(candidate_hashes.limit(MAX_CANDIDATES + 1).toArrow()["hash"])
    candidates = broadcast_model(
        texts.sparkSession, hashes if len(hashes) <= MAX_CANDIDATES else None
    )
    schema = "lang string, fold bigint, word binary, count bigint"
    partial_counts = texts.mapInArrow(partial(_count_by_fold, candidates), schema)
    return partial_counts.groupBy(*_FOLD_KEYS).agg(F.sum("count").alias("count"))


def _count_tokens(batches: Batches) -> Batches:
    def iter_partial_counts() -> Iterator[pa.Table]:
        for chunk in iter_chunks(batches):
            words = split_words(chunk["text"], lower=True)
            tokens = pa.concat_arrays([words.vocabulary, pa.array([END_OF_TEXT])])
            counts = np.append(np.bincount(words.codes), len(chunk))
            yield pa.table({"word": tokens, "count": counts})

    return sum_counts_by_key(iter_partial_counts(), ["word"])


def _iter_words_by_language(
    batches: Batches,
) -> Iterator[tuple[pa.Scalar, TokenizedTexts]]:
    for chunk in iter_chunks(batches):
        for row_indices in group_indices_by_key(
            to_values(chunk["lang"].dictionary_encode().indices)
        ):
            yield chunk["lang"][row_indices[0]], split_words(
                chunk["text"].take(row_indices)
            )


def _find_frequent_candidates(least_share: float, batches: Batches) -> Batches:
    for _, words in _iter_words_by_language(batches):
        is_frequent = np.bincount(words.codes) >= math.floor(
            least_share * len(words.codes)
        )
        hashes = hash_words(words.vocabulary.filter(is_frequent))
        yield pa.record_batch({"hash": hashes.view(np.int64)})


def _count_by_fold(candidates: Broadcast, batches: Batches) -> Batches:
    def iter_partial_counts() -> Iterator[pa.Table]:
        for lang, words in _iter_words_by_language(batches):
            vocabulary = pa.concat_arrays([words.vocabulary, pa.array([OTHER_WORDS])])
            codes = words.codes
            if candidates.value is not None:
                is_candidate = np.isin(
                    hash_words(words.vocabulary).view(np.int64), candidates.value
                )
                codes = np.where(is_candidate[codes], codes, len(words.vocabulary))
            counts = np.bincount(NUM_FOLDS * codes + assign_folds(words).folds)
            nonzero_bins = np.flatnonzero(counts)
            columns = [
                nonzero_bins % NUM_FOLDS,
                vocabulary.take(nonzero_bins // NUM_FOLDS),
                counts[nonzero_bins],
            ]
            yield pa.table(
                [pa.repeat(lang, len(nonzero_bins)), *columns], [*_FOLD_KEYS, "count"]
            )

    return sum_counts_by_key(iter_partial_counts(), _FOLD_KEYS)
