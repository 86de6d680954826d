"""Tokenized corpus storage that makes repeated n-gram scans cheap."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from operator import call
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.memory import release_memory
from shelfrank.functions.parcels import pack_matrix, unpack
from shelfrank.llm.batches import Batches, iter_chunks, split_words, append_end_marker
from shelfrank.llm.corpus import KEY_DDL, store
from shelfrank.llm.folds import NUM_FOLDS, assign_folds

# Maps each word to a non-negative token id.
Tokenize = Callable[[pa.Array], np.ndarray]

START, END = -1, -2

_TOKEN_BATCH_DDL = (
    f"texts array<struct<{KEY_DDL}, row bigint, tokens bigint>>, "
    "first_row bigint, vocabulary binary, counts binary, codes binary"
)


class FoldGrams(NamedTuple):
    """One fold's n-grams, identified by their end positions (``places``) in a batch's ``codes``.

    Attributes:
        vocabulary: the token id for each dictionary code.
        ends: the position of each text's last token.
    """

    fold: int
    places: np.ndarray
    order: int
    vocabulary: np.ndarray
    codes: np.ndarray
    first_row: int
    ends: np.ndarray

    def where(self, mask: np.ndarray) -> "FoldGrams":
        return self._replace(places=self.places.compress(mask))

    def grams(self) -> np.ndarray:
        """Return a token matrix with one column per n-gram."""
        positions = self.places + np.arange(1 - self.order, 1)[:, None]
        return self.vocabulary.take(self.codes.take(positions))

    def rows(self) -> np.ndarray:
        """Return the row id of each n-gram's source text."""
        ngrams_per_text = np.diff(
            np.searchsorted(self.places, self.ends, "right"), prepend=0
        )
        return np.repeat(self.first_row + np.arange(len(self.ends)), ngrams_per_text)


def store_tokens(texts: DataFrame, tokenize: Tokenize, order: int) -> DataFrame:
    """Tokenize and store ``key, text``, one row per batch. ``texts`` lists ``key, row, tokens``."""
    indexed = texts.select("key", "text", F.monotonically_increasing_id().alias("row"))
    return store(
        indexed.mapInArrow(partial(_encode_batches, tokenize, order), _TOKEN_BATCH_DDL)
    )


def get_token_counts(tokens: DataFrame) -> DataFrame:
    """Return ``token, count`` for a stored corpus, including the ``START`` padding tokens."""

    def decode(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_pylist():
                columns = [
                    _decode_vocabulary(row["vocabulary"]),
                    *unpack(row["counts"]),
                ]
                yield pa.record_batch(columns, ["token", "count"])

    counts = tokens.select("vocabulary", "counts").mapInArrow(
        decode, "token bigint, count bigint"
    )
    return counts.groupBy("token").agg(F.sum("count").alias("count"))


def map_ngrams(
    tokens: DataFrame,
    order: int,
    schema: str,
    *jobs: tuple[Sequence[int], Callable[[FoldGrams], pa.RecordBatch]],
) -> DataFrame:
    """Apply each job's function to each of its folds, for every batch of a stored corpus."""
    folds, funcs = zip(
        *((fold, fn) for job_folds, fn in jobs for fold in job_folds), strict=True
    )

    def run_jobs(batches: Batches) -> Batches:
        for batch in batches:
            for row in batch.to_pylist():
                yield from map(call, funcs, _decode_ngrams(order, folds, **row))
        release_memory()

    return tokens.drop("texts", "counts").mapInArrow(run_jobs, schema)


def _encode_batches(tokenize: Tokenize, order: int, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        yield _encode_batch(tokenize, order, batch)
    release_memory()


def _encode_batch(
    tokenize: Tokenize, order: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Encode a batch in chunks, since splitting a text takes many times its size in memory."""
    encoded = (
        _encode_texts(tokenize, order, chunk["text"]) for chunk in iter_chunks([batch])
    )
    tokens, codes, folds, lengths = zip(*encoded, strict=True)
    vocabulary, inverse = np.unique(np.concatenate(tokens), return_inverse=True)
    inverse = np.split(inverse.astype(np.int32), np.cumsum([*map(len, tokens)])[:-1])
    codes = np.concatenate([*map(np.take, inverse, codes)])

    # Frequent tokens get low codes, so the high bytes compress well when split into byte planes.
    counts = np.bincount(codes, minlength=len(vocabulary))
    ranking = np.argsort(-counts, kind="stable")
    planes = np.argsort(ranking).astype("<u4")[codes].view(np.uint8).reshape(-1, 4).T
    # Tokens with equal counts are in ascending order, so their deltas compress well too.
    deltas = (
        np.diff(vocabulary[ranking], prepend=0)
        .astype("<i8")
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    )
    texts = batch.drop_columns("text").append_column(
        "tokens", pa.array(np.concatenate(lengths))
    )
    return pa.record_batch(
        {
            "texts": pa.ListArray.from_arrays([0, len(batch)], texts.to_struct_array()),
            "first_row": batch["row"][:1],
            "vocabulary": [pack_matrix(deltas)],
            "counts": [pack_matrix(counts[None, ranking])],
            "codes": [pack_matrix(np.vstack([np.concatenate(folds), *planes]))],
        }
    )


def _encode_texts(
    tokenize: Tokenize, order: int, texts: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the vocabulary, each token's dictionary code and fold, and each text's length."""
    words = split_words(texts)
    tokens = np.append(tokenize(words.vocabulary), [START, END])
    codes, bounds = append_end_marker(words.codes, words.bounds, len(tokens) - 1)
    folds, families = assign_folds(words)
    folds = np.insert(folds, words.bounds[1:], families % NUM_FOLDS).astype(np.uint8)
    # START padding tokens belong to no fold.
    pad_idx = np.repeat(bounds[:-1], order - 1)
    codes = np.insert(codes, pad_idx, len(tokens) - 2)
    folds = np.insert(folds, pad_idx, NUM_FOLDS)
    return tokens, codes, folds, np.diff(bounds)


def _decode_vocabulary(packed: bytes) -> np.ndarray:
    return np.cumsum(np.stack(unpack(packed, np.uint8), axis=1).view("<i8"))


def _decode_ngrams(
    order: int, folds: Sequence[int], first_row: int, vocabulary: bytes, codes: bytes
) -> Iterator[FoldGrams]:
    token_folds, *planes = unpack(codes, np.uint8)
    tokens = _decode_vocabulary(vocabulary)
    indices = np.stack(planes, axis=1).view("<u4").ravel()
    ends = np.flatnonzero(indices == int(np.argmax(tokens == END)))
    for fold in folds:
        positions = np.flatnonzero(token_folds == fold)
        yield FoldGrams(fold, positions, order, tokens, indices, first_row, ends)
