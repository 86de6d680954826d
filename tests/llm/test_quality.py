import math
import random
import re
import string
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow as pa
import pytest
import xxhash

from shelfrank.functions.parcels import unpack_record_blocks
from shelfrank.llm import kneser_ney, quality
from shelfrank.llm.batches import split_words
from shelfrank.llm.corpus import select_keyed_texts
from shelfrank.llm.folds import assign_folds
from shelfrank.llm.kneser_ney import END, START, KneserNey, discounts
from shelfrank.llm.quality import assess_quality
from shelfrank.llm.word_classes import SHAPES, WordClasses, word_tokens
from tests.compare import assert_same_rows
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    make_uppercase_text,
    words_of,
)

WORD_CLASSES = WordClasses((b"a", b"and", b"of", b"the"))


def trigrams(text, tokenize):
    tokens = [
        START,
        START,
        *tokenize(pa.array(words_of(text), pa.binary())).tolist(),
        END,
    ]
    return list(zip(tokens, tokens[1:], tokens[2:], strict=False))


def folds_of(text):
    """Return the fold of each word, followed by the fold of the end token."""
    word_hashes = [xxhash.xxh3_64_intdigest(word.encode()) for word in words_of(text)]
    window_sums = (
        sum(word_hashes[max(i - 2, 0) : i + 2]) for i in range(len(word_hashes))
    )
    window_hashes = [(total + 2**63) % 2**64 - 2**63 for total in window_sums]
    min_hash = min(window_hashes, default=2**63 - 1)
    return [
        min_hash & 2 | window_hash & 1 for window_hash in (*window_hashes, min_hash)
    ]


def make_near_duplicate(text, seed):
    words = text.split()
    del words[seed % len(words)]
    return " ".join(words)


def build_reference_model(ngrams, vocabulary, num_shapes):
    """Return a recursive Kneser-Ney function giving the probability of a trigram's last token."""
    counts = {3: Counter(ngrams)}
    for order in (2, 1):
        counts[order] = Counter()
        for ngram, count in counts[order + 1].items():
            counts[order][ngram[1:]] += count if ngram[1] == START else 1
    discounts_by_order = {}
    counts_by_context = defaultdict(list)
    for order, order_counts in counts.items():
        discounts_by_order[order] = (
            0,
            *discounts([list(order_counts.values()).count(n) for n in (1, 2, 3, 4)]),
        )
        for ngram, count in order_counts.items():
            counts_by_context[ngram[:-1]].append(count)

    shape_counts = Counter(token % num_shapes for token in vocabulary)
    num_outcomes = len(vocabulary) + 1

    def probability(ngram):
        shape_prior = (shape_counts[ngram[-1] % num_shapes] + 1) / (
            len(vocabulary) + num_shapes
        )
        lower_order_prob = (
            probability(ngram[1:]) if len(ngram) > 1 else shape_prior / num_outcomes
        )
        successor_counts = counts_by_context[ngram[:-1]]
        order_discounts = discounts_by_order[len(ngram)]
        ngram_count = counts[len(ngram)][ngram]
        discounted_mass = sum(
            order_discounts[min(count, 3)] for count in successor_counts
        )
        return (
            (
                ngram_count
                - order_discounts[min(ngram_count, 3)]
                + discounted_mass * lower_order_prob
            )
            / sum(successor_counts)
            if successor_counts
            else lower_order_prob
        )

    unseen_probs = (
        (num_outcomes - shape_counts[n]) * probability((3, 2, 10**6 * num_shapes + n))
        for n in range(num_shapes)
    )
    assert sum(probability((3, 2, token)) for token in vocabulary) + sum(
        unseen_probs
    ) == pytest.approx(1)
    return probability


def compute_quality_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    word_trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(word_trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(word_trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


@pytest.mark.parametrize(
    "texts", [[""], ["", "a", "", "", "b c", make_prose(1, 40), make_prose(2, 7), ""]]
)
def test_fold_assignment_is_independent_of_other_texts(texts):
    folds, min_hashes = assign_folds(split_words(pa.array(texts)))
    assert folds.tolist() == [fold for text in texts for fold in folds_of(text)[:-1]]
    unbatched_min_hashes = [
        assign_folds(split_words(pa.array([text]))).families[0] for text in texts
    ]
    assert min_hashes.tolist() == unbatched_min_hashes
    assert len(set(unbatched_min_hashes)) == len(set(texts))


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        discounts([5, 0, 0, 0])
        == discounts([1, 1, 100, 1])
        == kneser_ney.FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize(
    ("tokenize", "shapes"), [(WORD_CLASSES, 1), (word_tokens, SHAPES)]
)
def test_broadcast_and_join_scoring_match_reference_perplexity(
    spark, monkeypatch, tokenize, shapes
):
    training_rows = [(n, make_prose(n, 60)) for n in range(30)] + [(30, None)]
    scoring_rows = [
        *training_rows[:3],
        (40, make_prose(40, 50)),
        (41, "NEVER!! 12345 seen?"),
        (42, ""),
    ]
    vocabulary = {
        ngram[-1] for _, text in training_rows for ngram in trigrams(text, tokenize)
    }
    ngrams_by_fold = defaultdict(list)
    for _, text in training_rows:
        for fold, ngram in zip(folds_of(text), trigrams(text, tokenize), strict=True):
            ngrams_by_fold[fold].append(ngram)
    out_of_fold_models = [
        build_reference_model(ngrams_by_fold[fold ^ 3], vocabulary, shapes)
        for fold in range(4)
    ]
    expected = []
    for doc_id, text in scoring_rows:
        fold_ngram_pairs = zip(folds_of(text), trigrams(text, tokenize), strict=True)
        log_probs = [
            math.log(out_of_fold_models[fold](ngram))
            for fold, ngram in fold_ngram_pairs
        ]
        expected.append((doc_id, math.exp(-sum(log_probs) / len(log_probs))))

    model = KneserNey.fit(
        select_keyed_texts(make_documents_df(spark, training_rows)),
        tokenize,
        shapes=shapes,
    )
    texts_df = select_keyed_texts(
        make_documents_df(spark, scoring_rows + scoring_rows[:1])
    )
    assert_same_rows(
        model.perplexities(texts_df).select("key.doc_id", "perplexity"), expected
    )
    monkeypatch.setattr(kneser_ney, "MAX_BROADCAST_ENTRIES", 0)
    assert_same_rows(
        model.perplexities(texts_df).select("key.doc_id", "perplexity"), expected
    )


@pytest.mark.parametrize(
    ("order", "tokens_at_once"), [(1, 10**6), (3, 400), (4, 10**6)]
)
def test_partitioned_counting_preserves_perplexities(
    spark, monkeypatch, order, tokens_at_once
):
    rows = [*((n, make_prose(n % 15, 60)) for n in range(20)), (20, None)]
    rows += [(n, "the of the a " * 7 + make_prose(n, 5)) for n in range(21, 55)]
    texts_df = select_keyed_texts(make_documents_df(spark, rows))
    base_model = KneserNey.fit(texts_df, word_tokens, order, SHAPES)
    monkeypatch.setattr(kneser_ney, "SMALL_VOCABULARY", 0)
    monkeypatch.setattr(kneser_ney, "TASK_TOKENS", 50)
    monkeypatch.setattr(kneser_ney, "MAX_TOKENS_AT_ONCE", tokens_at_once)
    partitioned_model = KneserNey.fit(texts_df, word_tokens, order, SHAPES)
    assert base_model.layout.common is None and len(partitioned_model.layout.common) > 1
    assert_same_rows(
        partitioned_model.perplexities(texts_df), base_model.perplexities(texts_df)
    )


def test_model_scratch_files_are_cleaned_up(spark, scratch_bytes):
    rows = [(n, make_prose(n, 2_000)) for n in range(50)]
    assert assess_quality(make_documents_df(spark, rows)).count() == len(rows)
    assert scratch_bytes() < sum(len(text) for _, text in rows) / 4


@pytest.mark.parametrize("hashes_collide", [False, True])
def test_repeated_word_counts_are_exact_despite_hash_collisions(
    monkeypatch, hashes_collide
):
    if hashes_collide:
        monkeypatch.setattr(quality, "hash_pairs", lambda first, second: first * 0)
    for texts in (
        ["", "a b"],
        ["a b c"],
        [*["a b c d"] * 2, "a a a a", make_prose(1, 900, "a b c")],
    ):
        actual = quality._count_repeated_words(split_words(pa.array(texts)))
        assert actual.tolist() == [compute_quality_metrics(text)[4] for text in texts]


def test_quality_metrics_and_perplexity_bounds(spark):
    english_rows = [(n, make_prose(n, 150)) for n in range(60)]
    german_rows = [(n, make_prose(n, 150, common="der"), "de") for n in range(100, 130)]
    noise_text = " ".join(
        a + b + c for a in "7A.;?(~" for b in "7A.;?(" for c in "7A;?("
    )
    rows = [
        *english_rows,
        *german_rows,
        *make_edge_case_rows(),
        *((n, make_uppercase_text(n)) for n in (200, *range(210, 216))),
        *((n, english_rows[0][1]) for n in range(300, 315)),
        (201, noise_text),
        (202, "a #b\n\n\na #b\na #b\r\n \n \n<c> a #b a"),
        (203, make_prose(203, 90), None),
        (204, "kurz", "xx"),
    ]
    results = assess_quality(make_documents_df(spark, rows)).collect()
    assert_same_rows(
        [row[:7] for row in results],
        [(row[0], *compute_quality_metrics(row[1])) for row in rows],
    )
    assert all(row.kept is False for row in results if row.base_failed)

    results_by_id = {row.doc_id: row for row in results}
    clean_results = [
        results_by_id[row[0]]
        for row in [*english_rows, *german_rows, (203,), (904,), (905,)]
    ]
    assert [row for row in clean_results if not row.kept] == []
    assert results_by_id[100].shape_lower < results_by_id[0].shape_lower
    assert not any(
        results_by_id[n].kept or results_by_id[n].base_failed for n in (200, 201)
    )
    assert results_by_id[200].shape_perplexity < results_by_id[200].shape_lower
    assert results_by_id[201].shape_perplexity > results_by_id[201].shape_upper
    assert all(results_by_id[n].perplexity > results_by_id[n].upper for n in (200, 201))
    assert results_by_id[204].lower is None and results_by_id[204].shape_lower is None


def test_rejects_random_letters_formatted_as_prose(spark):
    rng = random.Random(0)

    def randomize_word(match):
        return "".join(rng.choices(string.ascii_lowercase, k=len(match[0])))

    clean_rows = [(n, make_prose(n, 1_000)) for n in range(300)]
    # Synthetic noise: prose with its longer words replaced by random letters.
    noise_rows = [
        (n, re.sub("[a-zé]{4,}", randomize_word, make_prose(n, 1_000)))
        for n in range(300, 305)
    ]
    results = assess_quality(
        make_documents_df(spark, [*clean_rows, *noise_rows])
    ).collect()
    assert sorted(row.doc_id for row in results if row.kept) == list(range(300))
    assert all(row.perplexity > row.upper for row in results if row.doc_id >= 300)


@pytest.mark.parametrize("is_junk", [True, False])
def test_many_exact_duplicates_do_not_affect_filtering(spark, is_junk):
    clean_rows = [(n, make_prose(n, 150)) for n in range(80)]
    junk_rows = [(n, make_uppercase_text(n)) for n in range(200, 208)]
    duplicate_rows = [
        (n, make_uppercase_text(300) if is_junk else make_prose(300, 150))
        for n in range(300, 345)
    ]
    result_df = assess_quality(
        make_documents_df(spark, [*clean_rows, *junk_rows, *duplicate_rows])
    )
    expected = clean_rows if is_junk else [*clean_rows, *duplicate_rows]
    assert_same_rows(
        result_df.where("kept").select("doc_id"), [row[:1] for row in expected]
    )


@pytest.mark.parametrize("is_junk", [True, False])
def test_many_near_duplicates_do_not_affect_filtering(spark, is_junk):
    clean_rows = [(n, make_prose(n, 150)) for n in range(160)]
    junk_rows = [(n, make_uppercase_text(n)) for n in range(200, 216)]
    original_text = make_uppercase_text(300) if is_junk else make_prose(300, 150)
    near_duplicate_rows = [
        (n, make_near_duplicate(original_text, n)) for n in range(300, 390)
    ]
    result_df = assess_quality(
        make_documents_df(spark, [*clean_rows, *junk_rows, *near_duplicate_rows])
    )
    expected = clean_rows if is_junk else [*clean_rows, *near_duplicate_rows]
    assert_same_rows(
        result_df.where("kept").select("doc_id"), [row[:1] for row in expected]
    )


@pytest.mark.parametrize("quoting", [12, 90])
def test_widely_shared_passage_does_not_affect_filtering(spark, quoting):
    clean_rows = [(n, make_prose(n, 150)) for n in range(160)]
    junk_rows = [(n, make_uppercase_text(n)) for n in range(200, 216)]
    shared_passage_rows = [
        (n, f"{make_prose(n, 20)} {make_prose(299, 130)}")
        for n in range(300, 300 + quoting)
    ]
    result_df = assess_quality(
        make_documents_df(spark, [*clean_rows, *junk_rows, *shared_passage_rows])
    )
    assert_same_rows(
        result_df.where("kept").select("doc_id"),
        [row[:1] for row in [*clean_rows, *shared_passage_rows]],
    )


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(make_documents_df(spark, [])).collect() == []


def test_large_fold_is_counted_in_parts(spark, monkeypatch):
    monkeypatch.setattr(kneser_ney, "SMALL_VOCABULARY", 0)
    monkeypatch.setattr(kneser_ney, "MAX_TOKENS_AT_ONCE", 100)
    monkeypatch.setattr(
        kneser_ney, "per_group", per_group_spy := Mock(wraps=kneser_ney.per_group)
    )
    rows = [
        (n, " ".join(f"w{n}x{position}" for position in range(100))) for n in range(20)
    ]
    model = KneserNey.fit(
        select_keyed_texts(make_documents_df(spark, rows)).coalesce(1),
        word_tokens,
        3,
        SHAPES,
    )
    first_part_records = unpack_record_blocks(
        per_group_spy.call_args_list[0].args[0].toArrow(), 4
    )
    assert (
        model.layout.parts == 3 and 0 < first_part_records[-1].sum() < 20 * 101 / 4 / 2
    )


def test_fold_count_files_are_deleted_before_counting_next_fold(spark, monkeypatch):
    texts_df = select_keyed_texts(
        make_documents_df(spark, [(n, make_prose(n % 15, 60)) for n in range(20)])
    ).coalesce(1)
    expected_df = KneserNey.fit(texts_df, word_tokens, 3, SHAPES).perplexities(texts_df)
    original_count_shards = kneser_ney._count_shards
    shard_files = []
    leftover_file_counts = []

    def count_shards_spy(tokens, layout):
        leftover_file_counts.append(sum(file.exists() for file in shard_files))
        shards_df = original_count_shards(tokens, layout)
        shard_files.extend(Path(urlparse(uri).path) for uri in shards_df.inputFiles())
        assert shard_files[-1].exists()
        return shards_df

    monkeypatch.setattr(kneser_ney, "SMALL_VOCABULARY", 0)
    monkeypatch.setattr(kneser_ney, "MAX_TOKENS_AT_ONCE", 1_000)
    monkeypatch.setattr(kneser_ney, "_count_shards", count_shards_spy)
    assert_same_rows(
        quality._compute_perplexities(texts_df, word_tokens, 3, SHAPES), expected_df
    )
    assert leftover_file_counts == [0, 0, 0, 0]
