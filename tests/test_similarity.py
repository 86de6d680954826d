"""Tests for co-rating similarity, tag similarity and connected components of similar products."""

import random

import pytest

from shelfrank.operators import components, corating, tags
from shelfrank.session import create_local_df
from tests.compare import assert_same_rows


def test_oversized_baskets_do_not_increase_block_count(spark):
    oversized_df = spark.range(150_000).selectExpr(
        "id % 3 AS user_id", "id div 3 AS product_id"
    )
    regular_df = spark.range(2_000).selectExpr(
        "3 + id % 100 AS user_id", "id AS product_id"
    )
    entries_df, _, num_blocks = corating.build_basket_entries(
        oversized_df.union(regular_df)
    )
    assert (entries_df.count(), num_blocks) == (2_000, 1)


@pytest.mark.parametrize("tenths", [3, 6, 9])
def test_tag_similarity_matches_brute_force_across_set_sizes(spark, tenths):
    rng = random.Random(tenths)
    sizes = rng.choices([1, 2, 3, 5, 9, 16, 17, 40], k=90)
    tag_sets = [set(rng.sample(range(45), size)) for size in sizes]
    tag_sets += [
        set(rng.sample(sorted(tag_set), (len(tag_set) * 4 + 4) // 5)) | {0}
        for tag_set in tag_sets
    ]
    rows = [
        (product_id, "|".join(map(str, tag_set)))
        for product_id, tag_set in enumerate(tag_sets)
    ]
    expected = [
        (product_id, other_id, len(a & b), len(a & b) / (len(a) * len(b)) ** 0.5)
        for product_id, a in enumerate(tag_sets)
        for other_id, b in enumerate(tag_sets)
        if product_id != other_id
        and 100 * len(a & b) ** 2 > tenths**2 * len(a) * len(b)
    ]
    catalog_df = create_local_df(spark, rows, "product_id bigint, tags string")
    assert expected
    assert_same_rows(tags.similar_by_tags(catalog_df, tenths / 10), expected)


def test_connected_components_handle_long_shuffled_path_and_star_graph(spark):
    path_nodes = random.Random(2).sample(range(-100, 200), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *[(9_000, leaf) for leaf in range(1_000, 1_500)],
    ]
    edges += [(7_000, 7_000)]
    roots_df = components.find_connected_components(
        create_local_df(spark, edges, "a bigint, b bigint")
    )
    expected = [(node, -100) for node in range(-99, 200)]
    expected += [(node, 1_000) for node in [*range(1_001, 1_500), 9_000]]
    assert_same_rows(roots_df, expected)
