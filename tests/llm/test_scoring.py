import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfrank.llm import maxent, scoring, word_trees
from shelfrank.llm.maxent import MaxentModel, MaxentSettings, tokenize_texts
from shelfrank.llm.scoring import score_documents
from tests.compare import assert_same_rows
from tests.llm.samples import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    words_of,
)

SMALL_MAXENT_SETTINGS = MaxentSettings(classes=8, hash_bits=12)


def test_baseline_is_exact_for_frequent_and_rare_words(spark, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_BROADCAST_WORDS", 100)
    rows = [*make_edge_case_rows(), *((n, make_prose(n, n)) for n in range(60))]
    tokenized_docs = [
        (n, n is not None and n % 4 == 0, [*words_of(ascii_lower(t)), ""])
        for n, t in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens),)
        for doc_id, held_out, tokens in tokenized_docs
    ]
    actual = score_documents(
        make_documents_df(spark, rows), F.col("doc_id") % 4 == 0, SMALL_MAXENT_SETTINGS
    ).collect()
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(-math.inf < row.score < 0 for row in actual)


def test_skip_features_predict_held_out_text(spark):
    """In each matched trigram, the first word determines the third and the second is random."""
    rng = random.Random(0)

    def make_text(matched):
        trigrams = ([rng.randrange(8) for _ in range(3)] for _ in range(40))
        return " ".join(f"a{a} b{b} c{a if matched else c}" for a, b, c in trigrams)

    rows = [(n, make_text(matched=n != 0)) for n in range(150)]
    settings = MaxentSettings(classes=8, hash_bits=12, passes=2)
    scores_df = score_documents(
        make_documents_df(spark, rows), F.col("doc_id") < 10, settings
    )
    unmatched, *matched = scores_df.where("held_out").orderBy("doc_id").collect()
    assert all(row.score > 0.55 * row.base_score for row in matched)
    assert all(row.score > unmatched.score + 30 for row in matched)


def test_context_distinguishes_words_in_same_slot(spark):
    """All "b" words are equally frequent and share two slots with the "a" words preceding them."""
    rng = random.Random(0)
    texts = (
        " ".join(f"a{k} b{k} so on" for k in rng.sample(range(40), 40))
        for _ in range(200)
    )
    held_out_rows = [(-1 - k, f"a0 b{k} so on") for k in range(40)]
    docs_df = make_documents_df(spark, [*enumerate(texts), *held_out_rows])
    scores_df = score_documents(
        docs_df, F.col("doc_id") < 0, MaxentSettings(classes=2, hash_bits=12)
    )
    matched, *unmatched = (
        scores_df.where("held_out").orderBy(F.desc("doc_id")).collect()
    )
    assert all(matched.score > row.score + 1 for row in unmatched)


def test_word_probabilities_within_slot_sum_to_one():
    rng = np.random.default_rng(0)
    tokens = np.zeros(1_021, word_trees._TOKEN_DTYPE)
    tokens["word"] = np.append(rng.integers(20, size=1_000), np.arange(21))
    tokens["before"][:1_000, 0] = tokens["word"][:1_000]
    tokens["held_out"][1_000:] = True
    gains = word_trees._score_slot(pa.table({"tokens": [tokens.tobytes()]}), 3.0)[
        "gain"
    ]
    probs = (
        np.bincount(tokens["word"].astype(int)) / 1_021 * 10 ** gains.to_numpy()[1_000:]
    )
    assert probs.sum() == pytest.approx(1, abs=1e-5)
    assert probs[0] > 0.5


def test_model_size_scales_with_corpus_size():
    small, large = (
        MaxentSettings().sized_for(num_tokens) for num_tokens in (10**6, 10**9)
    )
    assert small.classes < large.classes
    assert small.hash_bits < large.hash_bits
    assert small.steps < large.steps
    assert (
        SMALL_MAXENT_SETTINGS.sized_for(10**9).hash_bits
        == SMALL_MAXENT_SETTINGS.hash_bits
    )


def test_count_difference_matches_log_likelihood_gradient():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, (16, 3)).astype(np.float32)
    model = MaxentModel(
        (b"a", b"b", b""), rng.integers(1, 9, (3, 3)).astype(float), weights
    )
    tokens = tokenize_texts(pa.array(["a b a rare", "", "B other"]))
    observed, expected = np.zeros((2, 16, 3), np.float32)
    model.add_counts(tokens, observed, expected)
    base_log_likelihood = model.log10_shares(tokens).sum()
    for index in np.ndindex(weights.shape):
        weights[index] += 0.001
        gradient = (
            (model.log10_shares(tokens).sum() - base_log_likelihood)
            * math.log(10)
            / 0.001
        )
        weights[index] -= 0.001
        assert gradient == pytest.approx(observed[index] - expected[index], abs=0.02)


def test_empty_training_set(spark):
    settings = MaxentSettings(classes=8, hash_bits=12, steps=1)
    actual_df = score_documents(
        make_documents_df(spark, [(1, "a b")]), F.lit(True), settings
    )
    assert_same_rows(
        actual_df, [(1, True, 3, 0, 0, 0.0, -3 * math.log10(64))], tolerance=1e-6
    )
    assert (
        score_documents(make_documents_df(spark, []), F.lit(False), settings).collect()
        == []
    )


def test_update_sends_one_gradient_per_core_regardless_of_partition_count(
    spark, monkeypatch
):
    task_count = spark.sparkContext.accumulator(0)
    original_fn = maxent._gradient_sides

    def counting_wrapper(shared, batches):
        task_count.add(1)
        return original_fn(shared, batches)

    monkeypatch.setattr(maxent, "_gradient_sides", counting_wrapper)
    docs_df = make_documents_df(
        spark, [(n, make_prose(n, 20)) for n in range(40)]
    ).repartition(12)
    score_documents(
        docs_df, F.lit(False), MaxentSettings(classes=8, hash_bits=12, steps=1)
    )
    assert task_count.value == spark.sparkContext.defaultParallelism
