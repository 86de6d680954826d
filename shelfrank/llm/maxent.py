"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001).

The next word is predicted as a class and then a slot within that class. The most frequent words
get dedicated slots. All others are hashed into the remaining slots by checksum, and a per-slot
tree predicts the word (see ``word_trees``). Both softmaxes add the weights of the same hashed
features to each label's log prior, so a model with zero weights is the unigram model.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import to_values
from shelfrank.llm.batches import (
    Batches,
    TokenizedTexts,
    as_bytes,
    iter_chunks,
    earlier,
    hash_pairs,
    hash_words,
    split_words,
    append_end_marker,
)
from shelfrank.llm.corpus import broadcast_model, store
from shelfrank.llm.word_counts import END_OF_TEXT
from shelfrank.session import get_parallelism
from shelfrank.sources.scratch import scratch_scope

# Each slot's tree is trained by a single task, so aim for at most this many tokens per slot.
TOKENS_PER_SLOT = 125_000

_TOKENS_PER_BATCH = 2000
# Gradients are aggregated in this many blocks of the weight table, which caps the parallelism.
_BLOCKS = 1024
_LARGE_SUM = 256
_SCRAMBLER = 0x9E3779B1


@dataclass(frozen=True)
class MaxentSettings:
    """Model size and training hyperparameters. Fields left as None are derived from corpus size.

    Attributes:
        classes: the number of classes, and of slots per class.
        hash_bits: log2 of the number of rows in the weight table.
        steps: updates per pass. Each computes its gradient on a disjoint subset of the texts.
        passes: the number of training epochs.
        rate: the learning rate, which scales each step down because all features update at once.
        damping: a pseudocount added to observed and expected counts to damp rare features.
    """

    classes: int | None = None
    hash_bits: int | None = None
    steps: int | None = None
    passes: int = 1
    rate: float = 0.3
    damping: float = 3.0

    def sized_for(self, tokens: int) -> "MaxentSettings":
        """Fill in unset sizes. Like a vocabulary, the weight table grows with ``sqrt(tokens)``."""
        classes = self.classes or max(
            32, math.ceil(math.sqrt(tokens / TOKENS_PER_SLOT))
        )
        num_rows = 2048 * math.sqrt(tokens + 1) / classes
        hash_bits = self.hash_bits or max(16, round(math.log2(num_rows)))
        steps = self.steps or max(3, math.ceil(tokens**0.25 / 8))
        return replace(self, classes=classes, hash_bits=hash_bits, steps=steps)


class SoftmaxBatch(NamedTuple):
    """One softmax over a token batch: weight rows per feature, true labels and predictions."""

    tokens: slice
    rows: np.ndarray
    seen: np.ndarray
    probabilities: np.ndarray


@dataclass(frozen=True)
class MaxentModel:
    """The top two levels of the model, which predict a class and then a slot.

    Attributes:
        frequent: the most frequent words, which occupy the first slots, one per slot.
        masses: add-one word counts summed by class and slot, plus 1 for an unknown word.
        weights: the weight table, indexed by hashed feature and label.
    """

    frequent: tuple[bytes, ...]
    masses: np.ndarray
    weights: np.ndarray

    def log10_shares(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return log10 of each token's conditional probability per unit of its add-one count."""
        slots = self.slots(tokens)
        log_probs = -np.log10(self.masses.ravel()[slots])
        for softmax in self._choices(tokens, slots):
            probs = softmax.probabilities[np.arange(len(softmax.seen)), softmax.seen]
            log_probs[softmax.tokens] += np.log10(probs, dtype=np.float64)
        return log_probs

    def add_counts(
        self, tokens: TokenizedTexts, observed: np.ndarray, expected: np.ndarray
    ) -> np.ndarray:
        """Accumulate observed and expected counts in place, in arrays shaped like the weights.

        ``observed`` may be uint8. Returns its flat indices that overflowed, once per overflow.
        """
        # Scatter-add costs the same per element for any dtype, so pack two labels into a complex64.
        dtype = np.float32 if expected.shape[1] % 2 else np.complex64
        expected = expected.view(dtype)
        flat_observed = observed.ravel()
        overflows = []
        for softmax in self._choices(tokens, self.slots(tokens)):
            probs = softmax.probabilities.view(dtype)
            columns = np.tile(np.arange(probs.shape[1]), len(probs))
            for rows in softmax.rows:
                idx = np.repeat(rows * probs.shape[1], probs.shape[1]) + columns
                np.add.at(expected.ravel(), idx, probs.ravel())
            idx, counts = np.unique_counts(
                softmax.rows * observed.shape[1] + softmax.seen
            )
            flat_observed[idx] = totals = flat_observed[idx] + counts
            overflows.append(
                np.repeat(idx, (totals - flat_observed[idx]).astype(np.int64) >> 8)
            )
        return np.concatenate(overflows)

    def slots(self, tokens: TokenizedTexts) -> np.ndarray:
        dedicated = pc.index_in(tokens.vocabulary, pa.array(self.frequent, pa.binary()))
        dedicated = to_values(dedicated.fill_null(-1))
        offset = len(self.frequent)
        shared = offset + _compute_checksums(tokens.vocabulary) % (
            self.masses.size - offset
        )
        return np.where(dedicated >= 0, dedicated, shared)[tokens.codes]

    def _choices(
        self, tokens: TokenizedTexts, slots: np.ndarray
    ) -> Iterator[SoftmaxBatch]:
        features = _build_context_features(tokens, slots)
        classes, class_slots = np.divmod(slots, len(self.masses))
        # Softmax 0 predicts the class, and softmax c + 1 the slot within class c. A feature's
        # weight rows for these softmaxes are contiguous.
        masses = np.vstack([self.masses.sum(axis=1), self.masses])
        log_priors = np.log(masses / masses.sum(axis=1, keepdims=True)).astype(
            np.float32
        )
        for softmax_ids, labels in (
            (np.zeros_like(classes), classes),
            (classes + 1, class_slots),
        ):
            for start in range(0, len(slots), _TOKENS_PER_BATCH):
                batch = slice(start, start + _TOKENS_PER_BATCH)
                rows = (features[:, batch] + softmax_ids[batch]) & (
                    len(self.weights) - 1
                )
                scores = log_priors.take(softmax_ids[batch], axis=0)
                for feature_rows in rows:
                    scores += self.weights.take(feature_rows, axis=0)
                # Clip the logits so float32 neither overflows nor underflows to zero.
                np.exp(scores.clip(-40, 40, out=scores), out=scores)
                scores /= np.einsum("ij->i", scores)[:, None]
                yield SoftmaxBatch(batch, rows, labels[batch], scores)


def train_maxent(
    texts: DataFrame, counts: DataFrame, settings: MaxentSettings
) -> MaxentModel:
    """Train on all ``doc_id, text`` rows, given their lowercase word counts in ``counts``.

    In each step, tasks sum the observed and expected counts of every weight over their texts.
    The difference is the log-likelihood gradient. The sums are merged by block, and each weight is
    updated by its gradient relative to its expected count. All sizes in ``settings`` must be set.
    """
    model = _init_model(counts, settings)
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(settings.steps))
    for step in range(settings.passes * settings.steps):
        with scratch_scope(texts.sparkSession):
            _update_weights(
                model, texts.where(bucket == step % settings.steps), settings
            )
    return model


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words, lowercase A-Z, and append an end-of-text token."""
    words = split_words(texts, lower=True)
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([END_OF_TEXT])])
    return TokenizedTexts(
        vocabulary, *append_end_marker(words.codes, words.bounds, len(words.vocabulary))
    )


def _init_model(counts: DataFrame, settings: MaxentSettings) -> MaxentModel:
    num_slots = settings.classes**2
    top_words = counts.orderBy(F.desc("count"), "word").limit(num_slots // 2).collect()
    frequent = tuple(bytes(row["word"]) for row in top_words)
    shared = np.ones(num_slots - len(top_words))
    slot_col = F.crc32("word") % len(shared)
    for slot, mass in counts.groupBy(slot_col).agg(F.sum(F.col("count") + 1)).collect():
        shared[slot] += mass
    dedicated = np.array([row["count"] + 1.0 for row in top_words])
    np.subtract.at(
        shared,
        _compute_checksums(pa.array(frequent, pa.binary())) % len(shared),
        dedicated,
    )
    masses = np.concatenate([dedicated, shared]).reshape(settings.classes, -1)
    weights = np.zeros((1 << settings.hash_bits, settings.classes), np.float32)
    return MaxentModel(frequent, masses, weights)


def _update_weights(
    model: MaxentModel, texts: DataFrame, settings: MaxentSettings
) -> None:
    """Update the weights in place, fetching the deltas one partition at a time."""
    model_broadcast = broadcast_model(texts.sparkSession, model)
    # Each task emits two weight-sized arrays, so coalesce to one task per core, not per file.
    updates = store(
        texts.select("text")
        .coalesce(get_parallelism(texts))
        .mapInArrow(partial(_gradient_sides, model_broadcast), "block int, sums binary")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(
            partial(_compute_weight_updates, settings), "block int, move binary"
        )
    )
    model_broadcast.destroy()
    blocks = np.array_split(model.weights.ravel(), _BLOCKS)
    for block, delta in updates.toLocalIterator(prefetchPartitions=True):
        blocks[block] += np.frombuffer(delta, np.float32)


def _build_context_features(tokens: TokenizedTexts, slots: np.ndarray) -> np.ndarray:
    """Hash each token's previous word, previous bigram, words at lags 2 and 3, and previous slot."""
    hashes = hash_words(tokens.vocabulary)[tokens.codes]
    # The end-of-text token also pads the context before the start of a text.
    lag = partial(earlier, hashes, tokens.bounds, start=hashes[-1])
    # Only a feature's low bits are used, so each lag takes different bits of the word hash.
    features = np.empty((5, len(slots)), np.uint32)
    features[0] = lag(1)
    features[1] = hash_pairs(lag(2), lag(1))
    features[2] = lag(2) >> 20
    features[3] = lag(3) >> 40
    features[4] = (
        earlier(slots + 1, tokens.bounds, 1, 0).view(np.uint64) * _SCRAMBLER >> 16
    )
    return features


def _compute_checksums(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, as_bytes(words)), np.int64, len(words))


def _find_large_indices(sums: np.ndarray, chunk_size: int = 1 << 18) -> np.ndarray:
    """Return indices of sums >= ``_LARGE_SUM``, scanning in chunks to avoid a full-size mask."""
    starts = range(0, len(sums), chunk_size)
    return np.hstack(
        [i + np.flatnonzero(sums[i : i + chunk_size] >= _LARGE_SUM) for i in starts]
    )


def _gradient_sides(shared: Broadcast, batches: Batches) -> Batches:
    """Accumulate a task's observed (uint8) and expected (float32) counts and yield them by block.

    uint8 overflows, and float32 loses small terms added to a large sum. So after each chunk the
    few large sums move to a sparse accumulator, keyed by index into the two arrays concatenated.
    """
    model = shared.value
    observed, expected = (
        np.zeros(model.weights.shape, dtype) for dtype in (np.uint8, np.float32)
    )
    flat_expected = expected.ravel()
    idx = np.empty(0, np.int64)
    large_sums = np.empty(0)
    for chunk in iter_chunks(batches):
        overflows = model.add_counts(tokenize_texts(chunk["text"]), observed, expected)
        large_idx = _find_large_indices(flat_expected)
        idx, inverse = np.unique_inverse(
            np.concatenate([idx, overflows, flat_expected.size + large_idx])
        )
        values = np.concatenate(
            [large_sums, np.full(len(overflows), 1 << 8), flat_expected[large_idx]]
        )
        large_sums = np.bincount(inverse, values)
        flat_expected[large_idx] = 0
    if not (len(idx) or observed.any()):
        return
    blocks = zip(
        *(np.array_split(arr.ravel(), _BLOCKS) for arr in (observed, flat_expected)),
        strict=True,
    )
    (array_ids, idx), start = np.divmod(idx, flat_expected.size), 0
    for block, pair in enumerate(blocks):
        block_sums = np.array(pair, np.float32)
        in_block = (idx >= start) & (idx < start + block_sums.shape[1])
        block_sums[array_ids[in_block], idx[in_block] - start] += large_sums[in_block]
        start += block_sums.shape[1]
        yield pa.record_batch(
            {"block": np.int32([block]), "sums": [block_sums.tobytes()]}
        )


def _compute_weight_updates(settings: MaxentSettings, batches: Batches) -> Batches:
    rows = (
        row
        for chunk in iter_chunks(batches, "sums")
        for row in zip(chunk["block"].to_pylist(), as_bytes(chunk["sums"]), strict=True)
    )
    for block, parts in groupby(rows, itemgetter(0)):
        sums = sum(
            np.frombuffer(part, np.float32).astype(np.float64) for _, part in parts
        )
        observed, expected = np.split(sums, 2)
        delta = settings.rate * np.log1p(
            (observed - expected) / (expected + settings.damping)
        )
        packed = delta.astype(np.float32).tobytes()
        yield pa.record_batch({"block": np.int32([block]), "move": [packed]})
