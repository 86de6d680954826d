"""Tests for the memory and disk usage of maximum-entropy model training."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from shelfrank.llm import maxent
from shelfrank.llm.maxent import (
    MaxentModel,
    MaxentSettings,
    tokenize_texts,
    train_maxent,
)
from shelfrank.llm.word_counts import count_tokens
from tests.llm.samples import make_documents_df, make_prose


def test_task_accumulates_gradient_in_two_arrays():
    model = MaxentModel((), np.ones((8, 8)), np.zeros((1 << 19, 8), np.float32))
    batch = pa.record_batch({"text": [make_prose(seed, 100) for seed in range(20)]})
    batch_counts = np.zeros((2, *model.weights.shape), np.float32)
    model.add_counts(tokenize_texts(batch["text"]), *batch_counts)
    expected = np.array_split(30 * batch_counts.reshape(2, -1), 1024, axis=1)
    tracemalloc.start()
    try:
        rows = maxent._gradient_sides(SimpleNamespace(value=model), iter([batch] * 30))
        for row, gradient_terms in zip(rows, expected, strict=True):
            assert np.allclose(
                np.frombuffer(row["sums"][0].as_py(), "f4"),
                gradient_terms.ravel(),
                1e-5,
            )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * model.weights.nbytes


def test_training_cleans_up_scratch_files(spark, scratch_bytes):
    docs_df = make_documents_df(
        spark, [(doc_id, make_prose(doc_id, 20)) for doc_id in range(10)]
    )
    settings = MaxentSettings(classes=8, hash_bits=12, steps=2)
    assert train_maxent(docs_df, count_tokens(docs_df), settings).weights.any()
    assert scratch_bytes() == 0


def test_training_keeps_one_copy_of_weights_in_memory(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, make_prose(doc_id, 20)) for doc_id in range(10)]
    ).coalesce(1)
    token_counts = count_tokens(docs_df)
    settings = MaxentSettings(classes=8, hash_bits=19, steps=1)
    tracemalloc.start()
    try:
        model = train_maxent(docs_df, token_counts, settings)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model.weights.any() and peak_bytes < 1.5 * model.weights.nbytes


def test_observed_counts_use_one_byte_each_and_remain_exact():
    model = MaxentModel((), np.ones((8, 8)), np.zeros((1 << 19, 8), np.float32))
    batch = pa.record_batch({"text": ["a " * 1_500, make_prose(1, 100)]})
    batch_counts = np.zeros((2, *model.weights.shape), np.float32)
    model.add_counts(tokenize_texts(batch["text"]), *batch_counts)
    expected = np.array_split(50 * batch_counts[0].ravel(), 1024)
    tracemalloc.start()
    try:
        rows = maxent._gradient_sides(SimpleNamespace(value=model), iter([batch] * 50))
        for row, observed_counts in zip(rows, expected, strict=True):
            assert (
                np.frombuffer(row["sums"][0].as_py(), "f4", len(observed_counts))
                == observed_counts
            ).all()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        50 * batch_counts[0].max() > 2**16 and peak_bytes < 1.75 * model.weights.nbytes
    )
