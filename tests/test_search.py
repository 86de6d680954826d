"""Tests for exact and approximate vector search, including inputs that span many tiles."""

import math
from collections import defaultdict
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest

from shelfrank.functions.arrays import to_list_array, unit_rows
from shelfrank.operators import search, tiles
from shelfrank.plans.models import load_product_vectors
from shelfrank.queries import sql
from shelfrank.session import create_local_df
from tests.compare import assert_same_rows


@pytest.fixture(
    params=[("sample_shop", 65_536), ("sample_shop", 150), ("odd_shop", 16)], ids=str
)
def tiled_dir(request, monkeypatch) -> str:
    shop_fixture, tile_side = request.param
    monkeypatch.setattr(tiles, "TILE_SIDE", tile_side)
    return request.getfixturevalue(shop_fixture).root


@pytest.mark.parametrize("positive_only", [True, False])
def test_search_prunes_low_norm_items_without_changing_results(
    spark, monkeypatch, positive_only
):
    """Small integers produce many ties, including across bands, and some zero vectors."""
    rng = np.random.default_rng(0)
    queries = rng.integers(-1, 3, (150, 3))
    items = rng.integers(-2, 3, (120, 3)) * rng.choice([1, 1, 2, 4], (120, 1))
    expected = [
        (query_id, pos, int(item_id), float(scores[item_id]))
        for query_id, scores in enumerate(queries @ items.T)
        for pos, item_id in enumerate(np.argsort(-scores, kind="stable")[:5], 1)
        if scores[item_id] > 0 or not positive_only
    ]
    pair_counts = []
    original_full_tiling = search.full_tiling

    def spy_full_tiling(queries_df, band_df, *args):
        pair_counts.append(queries_df.count() * band_df.count())
        return original_full_tiling(queries_df, band_df, *args)

    monkeypatch.setattr(search, "full_tiling", spy_full_tiling)
    monkeypatch.setattr(tiles, "TILE_SIDE", 15)
    schema = "id bigint, features array<float>"
    vector_dfs = (
        create_local_df(spark, enumerate(matrix.tolist()), schema)
        for matrix in (queries, items)
    )
    assert_same_rows(
        search.find_top_dot_products(*vector_dfs, 5, positive_only=positive_only),
        expected,
    )
    assert len(pair_counts) == 3 and sum(pair_counts) < 0.6 * len(queries) * len(items)


def test_tile_prunes_items_with_norm_too_low_for_top_k(monkeypatch):
    rng = np.random.default_rng(1)
    queries = rng.normal(size=(1_000, 8))
    items = rng.normal(size=(9_001, 8)) * rng.lognormal(0, 0.4, (9_001, 1))
    scores = queries @ items.T
    excluded_ids = np.argsort(-scores)[:, 1]
    scores[np.arange(len(queries)), excluded_ids] = -np.inf
    vector_tables = (
        pa.table({"id": range(len(matrix)), "features": to_list_array(matrix)})
        for matrix in (queries, items)
    )
    tile = tiles._Tile(
        *vector_tables,
        pa.table({"id": range(len(queries)), "other_id": excluded_ids}),
        False,
    )
    monkeypatch.setattr(
        tiles, "_rough_scores", scoring_spy := Mock(wraps=tiles._rough_scores)
    )
    actual_ids = np.concatenate(
        [batch["other_id"] for batch in tile.best(5, positive_only=False)]
    )
    assert actual_ids.tolist() == np.argsort(-scores)[:, :5].ravel().tolist()
    assert (
        sum(math.prod(map(len, call.args)) for call in scoring_spy.call_args_list)
        < scores.size / 2
    )


def generate_skewed_vectors(
    num_queries: int, num_items: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return queries clustered in one direction, with every 50th negated, and unit-norm items."""
    rng = np.random.default_rng(2)
    queries = 3 + rng.normal(size=(num_queries, 12)) / 4
    queries[::50] *= -1
    return queries, unit_rows(rng.normal(size=(num_items, 12)))


def test_tile_prunes_items_by_angle_to_queries(monkeypatch):
    queries, items = generate_skewed_vectors(1_000, 9_001)
    vector_tables = [
        pa.table({"id": range(len(matrix)), "features": to_list_array(matrix)})
        for matrix in (queries, items)
    ]
    tile = tiles._Tile(*vector_tables, pa.table({}), False)
    monkeypatch.setattr(
        tiles, "_rough_scores", scoring_spy := Mock(wraps=tiles._rough_scores)
    )
    actual_ids = np.concatenate(
        [batch["other_id"] for batch in tile.best(5, positive_only=False)]
    )
    scores = queries @ items.T
    assert actual_ids.tolist() == np.argsort(-scores)[:, :5].ravel().tolist()
    assert (
        sum(math.prod(map(len, call.args)) for call in scoring_spy.call_args_list)
        < scores.size / 4
    )


def test_search_prunes_bands_by_angle_and_merges_duplicate_query_ids(
    spark, monkeypatch
):
    queries, items = generate_skewed_vectors(100, 800)
    query_ids = [*range(99), 7]
    candidates_by_query = defaultdict(list)
    for query_id, scores in zip(query_ids, queries @ items.T, strict=True):
        candidates_by_query[query_id] += [
            (-float(score), item_id) for item_id, score in enumerate(scores)
        ]
    expected = [
        (query_id, pos, item_id, -neg_score)
        for query_id, candidates in candidates_by_query.items()
        for pos, (neg_score, item_id) in enumerate(sorted(candidates)[:3], 1)
    ]
    pair_counts = []
    original_full_tiling = search.full_tiling

    def spy_full_tiling(queries_df, band_df, *args):
        pair_counts.append(queries_df.count() * band_df.count())
        return original_full_tiling(queries_df, band_df, *args)

    monkeypatch.setattr(search, "full_tiling", spy_full_tiling)
    monkeypatch.setattr(tiles, "TILE_SIDE", 100)
    inputs = zip(query_ids, queries.tolist(), strict=True), enumerate(items.tolist())
    vector_dfs = (
        create_local_df(spark, rows, "id bigint, features array<double>")
        for rows in inputs
    )
    assert_same_rows(search.find_top_dot_products(*vector_dfs, 3), expected)
    assert sum(pair_counts) < len(queries) * len(items) / 4
