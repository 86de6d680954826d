"""Tests comparing approximate sketches and summaries with exact counts."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfrank.operators import heavy_hitters
from shelfrank.queries import popularity, sql
from shelfrank.session import create_local_df
from shelfrank.sources.scratch import materialize
from tests.brute_force import to_rating_triples
from tests.compare import run_duckdb_query

EXACT_RATER_COUNTS_SQL = f"""
SELECT product_id, coalesce(month, 0), count(*), count(DISTINCT user_id)
FROM (SELECT *, {sql.yearmonth("ts")} AS month FROM ratings)
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND month IS NOT NULL
GROUP BY GROUPING SETS ((product_id, month), (product_id))
"""


@pytest.mark.parametrize("shop", ["odd_shop", "sample_shop"])
def test_approx_distinct_raters_within_tolerance(spark, request, shop):
    data_dir = request.getfixturevalue(shop).root
    exact_counts = {
        row[:2]: row[2:]
        for row in run_duckdb_query(EXACT_RATER_COUNTS_SQL, data_dir)[1]
    }
    actual = popularity.approx_distinct_raters(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(exact_counts)
    for row in actual:
        rating_count, rater_count = exact_counts[row[:2]]
        assert row.rating_count == rating_count
        assert abs(row.raters - rater_count) <= max(2, 0.05 * rater_count)


@pytest.mark.parametrize("shop", ["odd_shop", "sample_shop"])
def test_approx_quantiles_within_rank_tolerance(spark, request, shop):
    inputs = request.getfixturevalue(shop)
    rows = to_rating_triples(inputs.ratings())
    scores_by_product = defaultdict(list)
    for _, product, score in rows:
        scores_by_product[product].append(score)
    measures = {
        "ratings_per_user": list(Counter(user for user, _, _ in rows).values()),
        "ratings_per_product": [len(scores) for scores in scores_by_product.values()],
        "product_mean_score": [
            np.mean(scores) for scores in scores_by_product.values()
        ],
    }
    actual = popularity.approx_activity_quantiles(spark, inputs.root).collect()
    assert len(actual) == 21
    for measure, pct, count, estimate in actual:
        values = np.array(measures[measure])
        assert count == len(values) and np.isclose(values, estimate).any()
        assert (values < estimate - 1e-9).sum() <= (pct / 100 + 0.005) * count + 1
        assert (values <= estimate + 1e-9).sum() >= (pct / 100 - 0.005) * count - 1


def test_heavy_hitter_summary_respects_size_and_error_bounds(spark):
    rng, max_counters = random.Random(4), 50
    summary_df = create_local_df(spark, [], heavy_hitters.SUMMARY_DDL)
    exact_counts = Counter()
    for batch_id in range(5):
        batch_counts = Counter(rng.randrange(1_000, 1_400) for _ in range(2_000))
        batch_counts.update({1: 110, 10 + batch_id: 600})
        exact_counts += batch_counts
        batch_df = create_local_df(
            spark, batch_counts.items(), "product_id bigint, count bigint"
        )
        summary_df = materialize(
            heavy_hitters.update_summary(summary_df, batch_df, max_counters)
        )

    assert len(summary_df.first().counters) <= max_counters
    actual = heavy_hitters.get_frequent_products(summary_df, 2 / max_counters).collect()
    assert {row.product_id for row in actual} == {1, 10, 11, 12, 13, 14}
    for product, estimate, total in actual:
        assert total == exact_counts.total()
        assert 0 < exact_counts[product] - estimate <= total / max_counters
