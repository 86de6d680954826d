"""Tests comparing queries with their reference SQL on sample data, edge cases and empty tables."""

import pytest

from shelfrank.queries.registry import all_queries, get_reference_sql
from tests.compare import assert_matches_sql

WITH_SQL = [query for query in all_queries().values() if get_reference_sql(query)]
WITHOUT_SQL = [
    query for query in all_queries().values() if not get_reference_sql(query)
]


@pytest.mark.parametrize("query", WITH_SQL)
@pytest.mark.parametrize(
    "shop", ["odd_shop", pytest.param("sample_shop", marks=pytest.mark.slow)]
)
def test_query_matches_reference_sql(spark, request, shop, query):
    data_dir = request.getfixturevalue(shop).root
    row_count = assert_matches_sql(
        query(spark, data_dir), get_reference_sql(query), data_dir
    )
    assert row_count > 0


@pytest.mark.slow
@pytest.mark.parametrize("query", WITH_SQL)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_shop, query):
    assert_matches_sql(
        query(spark, empty_shop.root), get_reference_sql(query), empty_shop.root
    )


@pytest.mark.slow
@pytest.mark.parametrize("query", WITHOUT_SQL)
def test_query_without_reference_sql_runs_on_empty_tables(spark, empty_shop, query):
    expected_row_count = {"tune_als": 12}.get(query.__name__, 0)
    assert len(query(spark, empty_shop.root).collect()) == expected_row_count
