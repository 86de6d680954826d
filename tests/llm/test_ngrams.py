"""Tests for encoding a corpus as tokens."""

import tracemalloc

import pyarrow as pa

from shelfrank.llm import batches, ngrams
from shelfrank.llm.word_classes import word_tokens
from tests.llm.samples import make_prose


def test_chunked_encoding_gives_same_result_with_less_memory(monkeypatch):
    texts = ["", *(make_prose(seed, 500) for seed in range(40))] * 10
    row_ids = list(range(len(texts)))
    batch = pa.record_batch({"key": row_ids, "text": texts, "row": row_ids})

    def profile_encoding(chunk_bytes):
        monkeypatch.setattr(batches, "CHUNK_BYTES", chunk_bytes)
        tracemalloc.start()
        try:
            (encoded,) = ngrams._encode_batches(word_tokens, 3, iter([batch]))
            return encoded, tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    (unchunked, unchunked_peak), (chunked, chunked_peak) = profile_encoding(
        batch.nbytes
    ), profile_encoding(batch.nbytes // 8)
    assert chunked == unchunked
    assert chunked_peak < 0.6 * unchunked_peak
