import random
import re

import pytest

from shelfrank.llm import decontamination, queries
from shelfrank.llm.decontamination import drop_contaminated, find_contamination
from shelfrank.session import create_local_df
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.samples import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    with_clashing_columns,
)


def benchmark(spark, items):
    return with_clashing_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_expected_matches(rows, items):
    item_ids_by_ngram = {}
    for item_id, words in (
        (item_id, split_normalized_words(text)) for item_id, text in items
    ):
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, words in (
        (doc_id, split_normalized_words(text)) for doc_id, text in rows
    ):
        matched_positions, matched_item_ids = set(), set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        boundaries = sorted(
            matched_positions ^ {position + 1 for position in matched_positions}
        )
        spans = list(zip(boundaries[::2], boundaries[1::2], strict=True))
        yield doc_id, len(words), len(matched_positions), spans, sorted(
            map(str, matched_item_ids - {None})
        )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_finds_all_ngrams_shared_with_benchmark(
    spark, monkeypatch, configure, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(0)

    def make_random_text(num_words):
        return " ".join(rng.choices(["a", "B,"], k=num_words))

    long_doc_words = split_normalized_words(make_prose(904, 30_000))
    items = [(n, make_random_text(rng.randint(7, 16))) for n in range(25)]
    items += [
        (30, None),
        (31, "?!"),
        (None, "a " * 12),
        (32, " ".join(long_doc_words[-10:])),
        items[0],
    ]
    items += [
        (33, "ONE"),
        (34, "İstanbul àb"),
        (35, " ".join([*long_doc_words[:9], "nine", "only"])),
    ]
    rows = [
        *make_edge_case_rows(),
        *((n, make_random_text(n % 45)) for n in range(150)),
        (200, "A-" * 30),
    ]
    result_df = find_contamination(
        make_documents_df(spark, rows), benchmark(spark, items)
    )
    assert_same_rows(result_df, find_expected_matches(rows, items))


def test_handles_empty_tables(spark):
    docs_df = make_documents_df(spark, [(1, "a b"), (None, None)])
    assert_same_rows(drop_contaminated(docs_df, benchmark(spark, [])), docs_df)
    assert (
        find_contamination(
            make_documents_df(spark, []), benchmark(spark, [(1, "a")])
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_shop):
    result_df = queries.benchmark_contamination(spark, sample_shop.root)
    assert_matches_sql(result_df, queries.BENCHMARK_CONTAMINATION_SQL, sample_shop.root)
    assert not result_df.where("contaminated").isEmpty()
