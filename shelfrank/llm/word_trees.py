"""Lower levels of the maximum-entropy model: a hierarchical softmax within each shared slot.

The words in a slot are the leaves of a binary tree, and each internal node is a logistic classifier
over hashed context features. A tree trains only on its own slot's tokens, so tokens are grouped by
slot. One task sizes the weight table to that slot's data, trains it and scores the tokens; no
executor needs the full vocabulary.
"""

from functools import partial
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import (
    group_indices_by_key,
    positions_in_runs,
    to_values,
)
from shelfrank.llm.batches import Batches, iter_chunks, earlier, hash_pairs, hash_words
from shelfrank.llm.corpus import broadcast_model
from shelfrank.llm.maxent import MaxentModel, tokenize_texts

_TOKENS_PER_UPDATE = 256
_NODES_PER_BATCH = 8192
_TOKEN_DTYPE = np.dtype(
    [("digest", "i8"), ("word", "u8"), ("before", "u4", 3), ("held_out", "?")]
)


class _TreePaths(NamedTuple):
    """Per node on a token's path: the branch taken and the count-based log odds of going right."""

    tokens: np.ndarray
    nodes: np.ndarray
    right: np.ndarray
    priors: np.ndarray


def compute_context_gains(
    texts: DataFrame, model: MaxentModel, damping: float
) -> DataFrame:
    """Compute ``digest, gain`` from ``digest, held_out, text``, training on rows not held out.

    The gain is the mean log10 likelihood ratio over a text's tokens in shared slots. The ratio is
    the word's within-slot probability given its context, divided by its add-one smoothed unigram
    probability within that slot.
    """
    layout = broadcast_model(
        texts.sparkSession, MaxentModel(model.frequent, model.masses, np.empty(0))
    )
    return (
        texts.mapInArrow(
            partial(_partition_by_slot, layout), "slot bigint, tokens binary"
        )
        .groupBy("slot")
        .applyInArrow(
            lambda rows: _score_slot(rows, damping), "digest bigint, gain double"
        )
        .groupBy("digest")
        .agg(F.avg("gain").alias("gain"))
    )


def _partition_by_slot(layout: Broadcast, batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        words = tokenize_texts(chunk["text"])
        hashes = hash_words(words.vocabulary)[words.codes]
        tokens = np.empty(len(hashes), _TOKEN_DTYPE)
        tokens["word"] = hashes
        for lag_index in range(3):
            tokens["before"][:, lag_index] = earlier(
                hashes, words.bounds, lag_index + 1, hashes[-1]
            )
        for name in ("digest", "held_out"):
            tokens[name] = np.repeat(to_values(chunk[name]), np.diff(words.bounds))
        slots = layout.value.slots(words)
        shared_indices = np.flatnonzero(slots >= len(layout.value.frequent))
        if groups := [
            shared_indices[group]
            for group in group_indices_by_key(slots[shared_indices])
        ]:
            packed = [tokens.take(group).tobytes() for group in groups]
            yield pa.record_batch(
                {"slot": [slots[group[0]] for group in groups], "tokens": packed}
            )


def _score_slot(rows: pa.Table, damping: float) -> pa.Table:
    tokens = _order_for_training(
        np.frombuffer(b"".join(to_values(rows["tokens"])), _TOKEN_DTYPE)
    )
    num_train = np.count_nonzero(~tokens["held_out"])
    paths = _build_tree_paths(*_leaves(tokens["word"], num_train))
    bounds = np.searchsorted(
        paths.tokens, [*range(0, num_train, _TOKENS_PER_UPDATE), num_train]
    )

    lag1, lag2, lag3 = tokens["before"].T.astype(np.uint64)
    features = np.array([lag1, hash_pairs(lag2, lag1), lag2, lag3])
    features = hash_pairs(features, np.arange(len(features), dtype=np.uint64)[:, None])
    # Allocate at least one weight per feature occurrence in the training data.
    table_size = 1 << int(len(features) * bounds[-1]).bit_length()
    # Interleave weights with their curvatures so that one memory read fetches both.
    weights = np.full(table_size, 1j * damping, np.complex64).view(np.float32)
    curvatures = weights[1:]

    def compute_logits(span: slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the weight indices and logits for a slice of path nodes."""
        indices = (
            features.view(np.int64).take(paths.tokens[span], axis=1) + paths.nodes[span]
        )
        indices = (indices & table_size - 1) << 1
        return indices.ravel(), paths.priors[span] + weights.take(indices).sum(axis=0)

    for span in starmap(slice, pairwise(bounds)):
        weight_indices, logits = compute_logits(span)
        probs = 0.5 + 0.5 * np.tanh(logits / 2)
        np.add.at(
            curvatures, weight_indices, np.tile(probs * (1 - probs), len(features))
        )
        updates = (paths.right[span] - probs) / curvatures.take(weight_indices).reshape(
            len(features), -1
        )
        np.add.at(weights, weight_indices, updates.ravel())

    gains = np.empty(len(paths.tokens), np.float32)
    for start in range(0, len(gains), _NODES_PER_BATCH):
        span = slice(start, start + _NODES_PER_BATCH)
        signs, (_, logits) = 1 - 2 * paths.right[span].astype(
            np.float32
        ), compute_logits(span)
        prior_loss = np.logaddexp(0, signs * paths.priors[span])
        gains[span] = prior_loss - np.logaddexp(0, signs * logits)
    gains = np.bincount(paths.tokens, gains, len(tokens)) / np.log(10)
    return pa.table({"digest": tokens["digest"].copy(), "gain": gains})


def _order_for_training(tokens: np.ndarray) -> np.ndarray:
    """Shuffle training tokens by content hash, spreading out duplicates; held-out tokens go last."""
    train_tokens = tokens.compress(~tokens["held_out"])
    keys = train_tokens["word"]
    for context_hashes in train_tokens["before"].T:
        keys = hash_pairs(keys, context_hashes)
    order = np.argsort(keys)
    keys = hash_pairs(keys[order], positions_in_runs(keys[order]).astype(np.uint64))
    shuffled = train_tokens.take(order[np.argsort(keys)])
    return np.concatenate([shuffled, tokens.compress(tokens["held_out"])])


def _leaves(words: np.ndarray, num_train: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's leaf index and the add-one smoothed leaf counts in descending order.

    The last leaf represents out-of-vocabulary words.
    """
    distinct_words, codes = np.unique(words, return_inverse=True)
    counts = np.bincount(codes[:num_train], minlength=len(distinct_words))
    order = np.argsort(-counts, kind="stable")
    vocab_size = np.count_nonzero(counts)
    return (
        np.minimum(np.argsort(order), vocab_size)[codes],
        np.append(counts[order[:vocab_size]], 0) + 1,
    )


def _build_tree_paths(leaves: np.ndarray, leaf_counts: np.ndarray) -> _TreePaths:
    """Build the paths to ``leaves``, in input order. Each node bisects a leaf range by total count."""
    prefix_sums = np.append(0, np.cumsum(leaf_counts))
    tokens = np.arange(len(leaves))
    range_ids = np.zeros(len(leaves), np.int64)
    low = np.array([0])
    high = np.array([len(leaf_counts)])
    levels = []
    while len(low):
        is_internal = high - low > 1
        is_active = is_internal[range_ids]
        tokens = tokens[is_active]
        range_ids = (np.cumsum(is_internal) - 1)[range_ids[is_active]]
        low, high = low[is_internal], high[is_internal]
        mid = np.searchsorted(
            prefix_sums, (prefix_sums[low] + prefix_sums[high]) // 2
        ).clip(low + 1, high - 1)
        priors = np.log(
            (prefix_sums[high] - prefix_sums[mid])
            / (prefix_sums[mid] - prefix_sums[low]),
            dtype=np.float32,
        )
        is_right = leaves[tokens] >= mid[range_ids]
        levels.append((tokens, mid[range_ids], is_right, priors[range_ids]))
        range_ids = range_ids + len(low) * is_right
        low = np.append(low, mid)
        high = np.append(mid, high)
    columns = [np.concatenate(column) for column in zip(*levels, strict=True)]
    order = np.argsort(columns[0], kind="stable")
    return _TreePaths(*(column[order] for column in columns))
