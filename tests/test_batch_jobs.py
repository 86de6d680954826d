"""Tests for batch job outputs and behavior on rerun or interruption."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from shelfrank.operators import recents
from shelfrank.plans import stores
from shelfrank.plans.models import load_product_vectors
from shelfrank.queries import models, sql
from shelfrank.tables import RECENT_LISTS
from tests.brute_force import cosine, rmse, to_rating_triples
from tests.compare import assert_matches_sql, assert_same_rows, run_duckdb_query


def test_offline_recommendations_match_returned_vectors(spark, small_shop):
    result = models.offline_recommend(spark, small_shop.root).collect()
    user_vectors, product_vectors = (
        {row.id: np.array(row.features) for row in result if row.kind == kind}
        for kind in ("user", "product")
    )
    for kind, entity_id, features, list_size, recs in result:
        vector = np.array(features)
        if kind == "user":
            scores, threshold, limit = (
                {p: vector @ v for p, v in product_vectors.items()},
                0,
                20,
            )
        else:
            scores = {
                p: cosine(vector, v)
                for p, v in product_vectors.items()
                if p != entity_id
            }
            threshold, limit = 0.6, None
        ranked = sorted(
            scores.items(), key=lambda entry: (-round(entry[1], 9), entry[0])
        )
        expected = [(p, float(score)) for p, score in ranked if score > threshold][
            :limit
        ]
        assert_same_rows([(list_size, recs)], [(len(expected), expected[:20])])
    rows = to_rating_triples(small_shop.ratings())
    assert (
        rmse(rows, user_vectors, product_vectors)
        < np.std([score for _, _, score in rows]) / 2
    )


def test_nightly_report_matches_loaded_files(spark, small_shop):
    report_df = models.nightly_refresh(spark, small_shop.root)
    expected_sql = f"""
        SELECT product_id, any_value(name) AS name, count(*) AS rating_count,
               avg(score) AS avg_score
        FROM {sql.DELIVERED_RATINGS} LEFT JOIN {sql.CATALOG} USING (product_id) GROUP BY product_id"""
    assert_matches_sql(
        report_df.select(report_df.columns[:4]), expected_sql, small_shop.root
    )

    stats_sql = f"SELECT count(DISTINCT user_id), stddev_pop(score) FROM {sql.DELIVERED_RATINGS}"
    ((num_users, score_stddev),) = run_duckdb_query(stats_sql, small_shop.root)[1]
    report_pdf = report_df.toPandas()
    assert report_pdf.similar_count.max() < len(report_pdf)
    assert (
        report_pdf.recommended_to.max() <= num_users
        and 0 < report_pdf.recommended_to.sum() <= 20 * num_users
    )
    assert (
        np.average(report_pdf.train_rmse**2, weights=report_pdf.rating_count) ** 0.5
        < score_stddev / 2
    )


def test_restored_recent_lists_round_trip(odd_shop, target):
    latest_df = stores.restore_recent_lists(odd_shop.ratings(), target)
    assert_same_rows(
        recents.from_lists(target.read(RECENT_LISTS)), latest_df.drop("ts")
    )
