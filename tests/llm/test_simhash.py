import random
from itertools import combinations

import pytest
import xxhash

from shelfrank.llm import queries
from shelfrank.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from shelfrank.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    make_prose,
    words_of,
)


def compute_reference_simhash(text):
    words = words_of(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_pairs_within_radius(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_connected_components_match_brute_force(spark, radius):
    rng = random.Random(radius)
    bit_masks = [-(2**63), *(1 << bit for bit in range(0, 63, 4))]
    fingerprints = {sum(rng.sample(bit_masks, rng.randrange(9))) for _ in range(90)}
    df = create_local_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = link_fingerprints(df, radius).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_dense_hamming_ball_avoids_all_pairs_edges(spark):
    df = create_local_df(
        spark, [(0,), *((1 << bit,) for bit in range(63))], "fingerprint bigint"
    )
    assert link_fingerprints(df, 1).count() == 63


def test_near_duplicates_query_matches_brute_force(spark, tmp_path):
    original_words = words_of(make_prose(1, 900))
    edited_rows = [
        (n, " ".join(original_words[: -n - 1] + ["NEW"] * (n % 3))) for n in range(40)
    ]
    rows = [
        *make_edge_case_rows(),
        *edited_rows,
        (50, "Two Words"),
        (51, "two\nwords"),
        (None, make_prose(52, 30)),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    doc_fingerprints = [
        (doc_id, compute_reference_simhash(text)) for doc_id, text in rows
    ]
    fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_pairs_within_radius(fingerprints, 2)
    )
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(fingerprint):
        ids = (
            n
            for n, other in doc_fingerprints
            if other in components[fingerprint] and n is not None
        )
        return min(ids, default=None)

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert_same_rows(queries.near_duplicates(spark, str(tmp_path)), expected)


def test_keeps_one_row_per_duplicate_group(spark):
    rows = [
        (2, "a b", "fr"),
        (2, "a b", "de"),
        (3, "A b"),
        (None, "a b"),
        (None, "c"),
        (4, None),
    ]
    docs_df = make_documents_df(spark, [*rows, (5, "")])
    assert_same_rows(
        drop_near_duplicates(docs_df), make_documents_df(spark, [rows[1], *rows[4:]])
    )


def test_deduplicates_across_partitions(spark):
    unique_rows = [(n, make_prose(n, 40)) for n in range(1, 60)]
    duplicate_rows = [(0, make_prose(0, 40), f"l{n % 7}") for n in range(300)]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [*duplicate_rows, *unique_rows]).repartition(9)
    )
    assert_same_rows(
        deduplicated_df, make_documents_df(spark, [duplicate_rows[0], *unique_rows])
    )


def test_empty_input(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
