"""Tests for the memory and disk usage of n-gram model scoring."""

import tracemalloc
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from shelfrank.functions.parcels import unpack_record_blocks, pack_record_blocks
from shelfrank.llm import kneser_ney, ngrams
from shelfrank.llm.corpus import select_keyed_texts
from shelfrank.llm.kneser_ney import KneserNey
from shelfrank.llm.word_classes import SHAPES, word_tokens
from tests.compare import assert_same_rows
from tests.llm.samples import make_documents_df, make_prose


def test_scoring_task_peak_memory_is_bounded(spark):
    texts_df = select_keyed_texts(make_documents_df(spark, [(1, make_prose(1, 60))]))
    model = KneserNey.fit(texts_df, word_tokens, 3, SHAPES)
    layout = model.layout._replace(common=np.arange(3))
    totals = SimpleNamespace(value=model.totals)
    records = np.random.default_rng(0).integers(9, size=(4, 5_000))
    groups = np.zeros(5_000, int)
    query_batches = [pack_record_blocks(groups, records, kneser_ney._ASKED)] * 100
    table = pa.Table.from_batches(
        [pack_record_blocks(groups, records[:3]), *query_batches]
    )
    for score_fn in (kneser_ney._score_local_ngrams, kneser_ney._score_shared_ngrams):
        tracemalloc.start()
        try:
            table = pa.Table.from_batches(list(score_fn(layout, totals, 0, table)))
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        assert peak_bytes < 75 * len(query_batches) * len(groups)
    assert unpack_record_blocks(table, 2)[0].tolist() == list(range(9))


def test_scoring_fold_in_parts_returns_one_row_per_text(spark, monkeypatch):
    rows = [(doc_id, make_prose(doc_id % 15, 200)) for doc_id in range(20)]
    texts_df = select_keyed_texts(make_documents_df(spark, rows)).coalesce(1)
    monkeypatch.setattr(kneser_ney, "SMALL_VOCABULARY", 0)
    base_model = KneserNey.fit(texts_df, word_tokens, 3, SHAPES)

    def collect_log_probs(num_parts):
        model = replace(
            base_model, layout=base_model.layout._replace(rounds=[[0]], parts=num_parts)
        )
        return model._logs(model.tokens).collect()

    actual = collect_log_probs(3)
    assert 0 < len(actual) == len({text_row for text_row, _ in actual})
    assert_same_rows(actual, collect_log_probs(1))


def test_scoring_shuffles_fewer_bytes_per_part_than_counting():
    texts = [make_prose(seed, 500) for seed in range(40)]
    batch = pa.record_batch({"key": range(40), "text": texts, "row": range(40)})
    encoded = ngrams._encode_batch(word_tokens, 3, batch).select(
        ["first_row", "vocabulary", "codes"]
    )
    (decoded_ngrams,) = ngrams._decode_ngrams(3, [0], **encoded.to_pylist()[0])
    common_tokens = word_tokens(pa.array([b"a", b"and", b"of", b"the"]))
    layout = kneser_ney._PartitionLayout(
        3, common_tokens, [[0]], 3, np.ones(1, np.int64)
    )
    counting_bytes, local_ngram_bytes, query_ngram_bytes = (
        max(
            partition_fn(layout, part, decoded_ngrams).nbytes
            for part in range(layout.parts)
        )
        for partition_fn in (
            kneser_ney._partition_ngram_counts,
            kneser_ney._partition_local_ngrams,
            kneser_ney._partition_query_ngrams,
        )
    )
    assert local_ngram_bytes + query_ngram_bytes < counting_bytes
