"""Tests for finding common words without counting every word individually."""

from unittest.mock import Mock

from shelfrank.llm import word_classes, word_counts
from shelfrank.session import create_local_df


def test_aggregating_rare_words_preserves_common_words(spark, monkeypatch):
    # Synthetic data: every second word is unique, and the language distribution is heavily skewed.
    def make_text(doc_id: int, common_prefix: str) -> str:
        return " ".join(f"{common_prefix}{i % 3} w{doc_id}x{i}" for i in range(100))

    rows = [("en", make_text(doc_id, "the")) for doc_id in range(60)]
    rows += [("de", make_text(doc_id, "der")) for doc_id in range(60, 63)] + [
        ("fr", "")
    ]
    texts_df = create_local_df(spark, rows, "lang string, text string").repartition(3)
    monkeypatch.setattr(
        word_classes, "store", store_spy := Mock(wraps=word_classes.store)
    )
    classes = word_classes.fit_word_classes(texts_df, 0.05)
    assert classes.common == (b"der0", b"der1", b"der2", b"the0", b"the1", b"the2")
    counts = store_spy.call_args.args[0].collect()
    assert len(counts) <= 32 and sum(row["count"] for row in counts) == 63 * 200

    monkeypatch.setattr(word_counts, "MAX_CANDIDATES", 2)
    assert word_classes.fit_word_classes(texts_df, 0.05) == classes
