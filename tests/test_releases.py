"""Tests that saving, releasing and cleaning up models never exposes a partial model to readers."""

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfrank.operators.als import FittedModel
from shelfrank.plans import models, products
from shelfrank.queries import models as queries
from shelfrank.settings import AlsSettings
from shelfrank.tables import SIMILAR_LISTS
from tests.brute_force import rmse, to_rating_triples, collect_vectors
from tests.compare import assert_same_rows

SMALL_ALS_SETTINGS = AlsSettings(rank=4, iterations=2)


def test_failure_between_factor_table_writes_preserves_previous_model(odd_shop, target):
    old_model = models.train(odd_shop.ratings(), target, SMALL_ALS_SETTINGS)
    users_df = old_model.users.withColumn("features", F.reverse("features"))
    failing_df = old_model.products.where(F.raise_error(F.lit("lost")).isNull())
    with pytest.raises(PySparkException, match="lost"):
        models.save_model(
            FittedModel(users_df, failing_df, SMALL_ALS_SETTINGS, old_model.errors),
            target,
        )
    loaded_model = models.load_model(target)
    assert_same_rows(loaded_model.users, old_model.users.drop("rating_count"))
    assert_same_rows(loaded_model.products, old_model.products.drop("rating_count"))


def test_both_model_versions_are_evaluated_on_same_events(spark, odd_shop):
    result_df = queries.release_model(spark, odd_shop.root).cache()
    factors_by_kind = [
        [
            collect_vectors(result_df.where(f"model_version = {n} AND kind = '{kind}'"))
            for n in (1, 2)
        ]
        for kind in ("user", "product")
    ]
    user_ids, product_ids = (old.keys() & new.keys() for old, new in factors_by_kind)
    eval_rows = [
        row
        for row in to_rating_triples(odd_shop.events())
        if row[0] in user_ids and row[1] in product_ids
    ]
    old_rmse, new_rmse = (
        rmse(eval_rows, *model) for model in zip(*factors_by_kind, strict=True)
    )
    metrics_df = result_df.select(
        "model_version", "trials", "rmse", "is_live"
    ).distinct()
    assert_same_rows(
        metrics_df,
        [
            (1, len(eval_rows), old_rmse, old_rmse <= new_rmse),
            (2, len(eval_rows), new_rmse, new_rmse < old_rmse),
        ],
    )


def create_arrivals_df(spark):
    return spark.range(150, 500, 100).withColumn(
        "received_at", F.timestamp_seconds("id")
    )


def test_removing_unlisted_products_in_place_is_idempotent(odd_shop, target):
    first_run_df = products.remove_unlisted_products(
        odd_shop.products(), odd_shop, target
    )
    expected_lists = target.read(SIMILAR_LISTS).collect()
    second_run_df = products.remove_unlisted_products(
        odd_shop.products(), target, target
    )
    assert_same_rows(second_run_df.select("outcome").distinct(), [("kept",)])
    assert_same_rows(target.read(SIMILAR_LISTS), expected_lists)
    for store, table in products.REMOVED_TABLES.items():
        changed_df = first_run_df.where(f"store = '{store}' AND outcome <> 'kept'")
        assert_same_rows(
            target.read(table).select("owner_id"), changed_df.select("owner_id")
        )
