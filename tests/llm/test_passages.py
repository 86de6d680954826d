import random

import pytest

from shelfrank.llm import passages, queries, regions
from shelfrank.llm.passages import (
    PassageAutomaton,
    find_repeated_passages,
    remove_repeats,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.samples import (
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    words_of,
)


def remove_repeats_brute_force(rows, window):
    def extract_ngrams(words):
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in rows:
        for ngram in extract_ngrams(words_of(text)) if doc_id is not None else []:
            min_doc_id_by_ngram[ngram] = min(
                doc_id, min_doc_id_by_ngram.get(ngram, doc_id)
            )
    for doc_id, text in rows:
        words, removed_positions = words_of(text), set()
        for position, ngram in enumerate(
            extract_ngrams(words) if doc_id is not None else []
        ):
            if min_doc_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(position, position + window))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


def test_deduplication_matches_brute_force_including_edge_cases(spark):
    licence_text = make_prose(1, 60)
    long_doc_words = words_of(make_prose(904, 30_000))
    rows = [
        *make_edge_case_rows(),
        *(
            (n, f"{make_prose(n, n % 40)}\n{licence_text}\t{make_prose(-n, n % 7)}")
            for n in range(10, 310)
        ),
        (5, " ".join(long_doc_words[:49])),
        (6, " ".join(long_doc_words[100:150])),
        (
            950,
            "  ".join(
                long_doc_words[2_000:14_000]
                + ["changed"]
                + long_doc_words[14_001:20_000]
            ),
        ),
        (7, "la " * 200),
        (8, "la " * 50),
        (9, make_prose(9, 70) + " " + make_prose(9, 70)),
    ]
    assert_same_rows(
        remove_repeats(make_documents_df(spark, rows)),
        remove_repeats_brute_force(rows, 50),
    )


@pytest.mark.parametrize(("window", "alphabet"), [(9, "ab"), (4, "abcdef")])
def test_deduplicates_densely_overlapping_passages_across_shards(
    spark, monkeypatch, window, alphabet
):
    monkeypatch.setattr(regions, "SITES_PER_LANE", 4)
    monkeypatch.setattr(regions, "HOME_WORDS", 8)
    monkeypatch.setattr(passages, "SHARD_WORDS", 50)
    monkeypatch.setattr(passages, "PASSAGE_WINDOWS", 3)
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices(alphabet, k=rng.randrange(40)))) for n in range(120)
    ]
    assert_same_rows(
        remove_repeats(make_documents_df(spark, rows), window),
        remove_repeats_brute_force(rows, window),
    )


def test_repeated_passages_include_first_occurrence(spark):
    rows = [(2, "x a b c d y a b c d"), (1, "a b c d"), (3, "a b x d")]
    result_df = find_repeated_passages(make_documents_df(spark, rows), window=3)
    assert_same_rows(result_df, [(1, 0, 4, 1), (2, 1, 5, 1), (2, 6, 10, 1)])


def test_automaton_matches_whole_words_only():
    automaton = PassageAutomaton()
    assert automaton.search(b"an ant") == []
    automaton.add(b"an ant", 7)
    assert automaton.search(b"man ant an ants an ant") == [[7, 4, 6]]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, small_shop):
    result_df = queries.substring_dedup(spark, small_shop.root)
    assert assert_matches_sql(result_df, queries.SUBSTRING_DEDUP_SQL, small_shop.root)
