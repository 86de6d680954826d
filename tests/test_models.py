"""Tests for training, fold-in and tuning, using NumPy reference implementations and holdout error."""

import random
from collections import Counter
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfrank.operators import als, factors, rating_blocks
from shelfrank.operators.ratings import random_split, filter_trainable
from shelfrank.plans import models as saved
from shelfrank.queries import models
from shelfrank.queries.inputs import InputWarehouse
from shelfrank.session import create_local_df
from shelfrank.settings import AlsSettings
from tests import brute_force
from tests.brute_force import (
    assert_same_vectors,
    swap_user_and_product,
    refit,
    to_rating_triples,
    filter_valid_vectors,
    collect_vectors,
)
from tests.compare import assert_same_rows, executed_plan, sorted_rows
from tests.shop import write_tables

TRAIN_FILTER = f"ts IS NULL OR ts < {models.HOLDOUT_START}"
HOLDOUT_FILTER = f"ts >= {models.HOLDOUT_START}"


@pytest.fixture(params=["one_block", "split_ids"])
def any_layout(request, monkeypatch):
    """Run with the default block size, then with blocks small enough to split the hot keys."""
    if request.param == "split_ids":
        monkeypatch.setattr(rating_blocks, "MIN_BLOCK_PAIRS", 10)
        monkeypatch.setattr(rating_blocks, "MAX_BLOCK_PAIRS", 80)


def load_stored_vectors(warehouse, kind: str) -> brute_force.Vectors:
    factors_df = warehouse.spark.read.parquet(
        f"{warehouse.root}/{kind}_factors.parquet"
    )
    return filter_valid_vectors(collect_vectors(factors_df, f"{kind}_id"))


def split_vectors_by_kind(df) -> list[brute_force.Vectors]:
    return [
        collect_vectors(df.where(F.col("kind") == kind)) for kind in ("user", "product")
    ]


@pytest.mark.usefixtures("any_layout")
def test_warm_start_matches_five_numpy_iterations(spark, odd_shop):
    rows = to_rating_triples(odd_shop.ratings())
    stored_vectors = load_stored_vectors(odd_shop, "product")
    product_vectors = {
        product: stored_vectors.get(product, np.zeros(50)) for _, product, _ in rows
    }
    for _ in range(5):
        user_vectors = refit(rows, product_vectors)
        product_vectors = refit(swap_user_and_product(rows), user_vectors)

    result_df = models.als_warm_start(spark, odd_shop.root)
    for actual, expected in zip(
        split_vectors_by_kind(result_df), (user_vectors, product_vectors), strict=True
    ):
        assert_same_vectors(actual, expected)
    counts_df = result_df.where("kind = 'user'").select("id", "rating_count")
    assert_same_rows(counts_df, Counter(user for user, _, _ in rows).items())


@pytest.mark.usefixtures("any_layout")
def test_fold_in_solves_only_products_without_valid_vector(spark, odd_shop):
    stored_vectors = load_stored_vectors(odd_shop, "product")
    rows = [
        row
        for row in swap_user_and_product(to_rating_triples(odd_shop.ratings()))
        if row[0] not in stored_vectors
    ]
    actual = collect_vectors(
        models.fold_in_products(spark, odd_shop.root), "product_id"
    )
    assert len(actual) == 8
    assert_same_vectors(actual, refit(rows, load_stored_vectors(odd_shop, "user")))


@pytest.mark.usefixtures("any_layout")
def test_implicit_product_vectors_match_dense_weighted_least_squares(odd_shop):
    settings = AlsSettings(rank=6, iterations=2, implicit=True)
    model = als.fit(odd_shop.ratings(), settings)
    user_vectors = collect_vectors(model.users)
    product_vectors = collect_vectors(model.products)
    interaction_counts = Counter(
        (user, product) for user, product, _ in to_rating_triples(odd_shop.ratings())
    )
    design_matrix = np.array(list(user_vectors.values()))

    def solve_product_vector(product: int) -> np.ndarray:
        counts = np.array([interaction_counts[user, product] for user in user_vectors])
        weighted = design_matrix.T * (1 + counts)
        penalty = settings.regularisation * counts.sum() * np.eye(settings.rank)
        return np.linalg.solve(
            weighted @ design_matrix + penalty, weighted @ (counts > 0)
        )

    assert_same_vectors(
        product_vectors,
        {product: solve_product_vector(product) for product in product_vectors},
        1e-4,
    )


@pytest.mark.usefixtures("any_layout")
def test_saved_model_reloads_with_settings_and_training_errors(odd_shop, target):
    settings = AlsSettings(rank=5, iterations=3, regularisation=0.05)
    model = saved.train(odd_shop.ratings(), target, settings)
    pairs_df = filter_trainable(odd_shop.ratings())
    assert_same_rows(
        saved.load_model(target).predict(pairs_df), model.predict(pairs_df)
    )
    assert (
        AlsSettings(
            *saved.get_live_model_warehouse(target).read(saved.MODEL_SETTINGS).first()
        )
        == settings
    )

    errors = dict(
        saved.get_live_model_warehouse(target).read(saved.TRAINING_ERRORS).collect()
    )
    final_rmse = brute_force.rmse(
        to_rating_triples(pairs_df),
        collect_vectors(model.users),
        collect_vectors(model.products),
    )
    assert errors[1] > errors[2] > errors[3] == pytest.approx(final_rmse, rel=1e-5)


def test_model_depends_on_seed_but_not_block_layout(odd_shop, monkeypatch):
    def fit_product_vectors(seed: int) -> brute_force.Vectors:
        settings = AlsSettings(rank=4, iterations=2, seed=seed)
        return collect_vectors(als.fit(odd_shop.ratings(), settings).products)

    seed1_vectors = fit_product_vectors(1)
    seed2_vectors = fit_product_vectors(2)
    monkeypatch.setattr(rating_blocks, "MIN_BLOCK_PAIRS", 10)
    assert_same_vectors(fit_product_vectors(1), seed1_vectors, 1e-4)
    assert not np.allclose(seed1_vectors[500], seed2_vectors[500], atol=1e-2)


@pytest.mark.parametrize("query", [models.train_als, models.train_als_spark_ml])
def test_training_rmse_is_below_half_of_score_stddev(spark, sample_shop, query):
    rows = to_rating_triples(sample_shop.ratings())
    user_vectors, product_vectors = split_vectors_by_kind(
        query(spark, sample_shop.root)
    )
    assert user_vectors.keys() == {user for user, _, _ in rows}
    assert (
        product_vectors.keys()
        == filter_valid_vectors(product_vectors).keys()
        == {product for _, product, _ in rows}
    )
    assert (
        brute_force.rmse(rows, user_vectors, product_vectors)
        < np.std([row[2] for row in rows]) / 2
    )


def test_best_grid_search_model_beats_mean_baseline(spark, sample_shop):
    rows = models.tune_als(spark, sample_shop.root).collect()
    (best,) = [row for row in rows if row.is_best]
    assert len({(row.factor_rank, row.reg_lambda) for row in rows}) == 12
    assert best.train_rows + best.test_rows == len(
        to_rating_triples(sample_shop.ratings())
    )
    assert min(row.rmse for row in rows) == best.rmse < best.baseline_rmse


def test_holdout_predictions_beat_mean_and_are_null_only_for_cold_start_ids(
    spark, sample_shop
):
    users, products, scores = zip(
        *to_rating_triples(sample_shop.ratings().where(TRAIN_FILTER)), strict=True
    )
    users, products = set(users), set(products)

    result = models.als_holdout_predictions(spark, sample_shop.root).collect()
    assert_same_rows(
        [row[:4] for row in result],
        filter_trainable(sample_shop.ratings()).where(HOLDOUT_FILTER),
    )
    for row in result:
        assert (row.prediction is not None) == (
            row.user_id in users and row.product_id in products
        )
    scored = np.array(
        [(row.score, row.prediction) for row in result if row.prediction is not None]
    )
    actual, predicted = scored.T
    assert np.mean((actual - predicted) ** 2) < np.mean((actual - np.mean(scores)) ** 2)


def test_implicit_recommendations_beat_random_baseline(spark, sample_shop):
    rated_pairs = {
        (user, product) for user, product, _ in to_rating_triples(sample_shop.ratings())
    }
    event_pairs = {
        (user, product) for user, product, _ in to_rating_triples(sample_shop.events())
    }
    products = {product for _, product in rated_pairs}
    rated_counts = Counter(user for user, _ in rated_pairs)
    unrated_counts = {
        user: len(products) - count for user, count in rated_counts.items()
    }

    rows = models.als_implicit(spark, sample_shop.root).collect()
    assert Counter(row.user_id for row in rows) == {
        u: min(20, n) for u, n in unrated_counts.items()
    }
    assert not rated_pairs & {(row.user_id, row.product_id) for row in rows}
    assert all(
        row.hit == ((row.user_id, row.product_id) in event_pairs) for row in rows
    )
    eligible_event_users = [
        user
        for user, product in event_pairs - rated_pairs
        if user in unrated_counts and product in products
    ]
    assert sum(row.hit for row in rows) >= 2 * sum(
        20 / unrated_counts[user] for user in eligible_event_users
    )


@pytest.mark.slow
def test_implicit_recommendations_beat_popularity_baseline_on_large_catalog(
    spark, sample_root
):
    warehouse = InputWarehouse(spark, str(sample_root / "sf0.1"))
    ratings = to_rating_triples(warehouse.ratings())
    rated_pairs = {(user, product) for user, product, _ in ratings}
    event_pairs = {
        (user, product) for user, product, _ in to_rating_triples(warehouse.events())
    }
    popular_products = [
        product for product, _ in Counter(row[1] for row in ratings).most_common()
    ]
    assert len(popular_products) >= 4_000
    baseline_hits = sum(
        (user, product) in event_pairs
        for user in {user for user, _ in rated_pairs}
        for product in islice(
            (
                candidate
                for candidate in popular_products
                if (user, candidate) not in rated_pairs
            ),
            20,
        )
    )
    assert (
        models.als_implicit(spark, warehouse.root).where("hit").count() > baseline_hits
    )


def test_implicit_recommendations_include_all_unrated_products_in_small_catalog(
    spark, tmp_path
):
    all_pairs = {(user, product) for user in range(12) for product in range(8)}
    rated_pairs = set(random.Random(1).sample(sorted(all_pairs), 45))
    data_dir = write_tables(
        tmp_path, {"ratings": [(*pair, 1.0, 0) for pair in rated_pairs]}
    )
    rows = models.als_implicit(spark, data_dir).collect()
    assert_same_rows(
        [(row.user_id, row.product_id) for row in rows], all_pairs - rated_pairs
    )
    assert min(row.score for row in rows) < 0


def test_resumed_training_matches_single_run(odd_shop, target):
    one_iteration = AlsSettings(iterations=1)
    two_iterations = AlsSettings(iterations=2)
    saved.continue_training(odd_shop.ratings(), odd_shop, target, one_iteration)
    resumed_model = saved.continue_training(
        odd_shop.ratings(), target, target, one_iteration
    )
    single_run_model = als.fit(
        odd_shop.ratings(), two_iterations, saved.load_product_vectors(odd_shop)
    )
    assert_same_vectors(
        collect_vectors(resumed_model.products),
        collect_vectors(single_run_model.products),
        1e-4,
    )


def test_biases_match_ten_python_iterations(spark, odd_shop):
    rows = to_rating_triples(odd_shop.ratings())
    mean, user_biases, product_biases = brute_force.fit_biases(rows)
    expected = [("mean", 0, len(rows), mean)]
    for kind, key_index, biases in (
        ("user", 0, user_biases),
        ("product", 1, product_biases),
    ):
        counts = Counter(row[key_index] for row in rows)
        expected += [(kind, key, counts[key], bias) for key, bias in biases.items()]
    assert_same_rows(models.bias_baseline(spark, odd_shop.root), expected)


def test_predictors_are_evaluated_on_same_holdout_rows(spark, sample_shop):
    train_rows, holdout_rows = (
        to_rating_triples(sample_shop.ratings().where(condition))
        for condition in (TRAIN_FILTER, HOLDOUT_FILTER)
    )
    mean, user_biases, product_biases = brute_force.fit_biases(train_rows)
    holdout_rows = [
        row
        for row in holdout_rows
        if row[0] in user_biases and row[1] in product_biases
    ]
    residuals = np.array([score - mean for _, _, score in holdout_rows])
    biases = np.array(
        [
            user_biases[user] + product_biases[product]
            for user, product, _ in holdout_rows
        ]
    )

    rows = models.compare_predictors(spark, sample_shop.root).collect()
    metrics = {row.predictor: row[1:] for row in rows}
    for predictor, errors in (("mean", residuals), ("biases", residuals - biases)):
        expected = len(holdout_rows), np.sqrt(np.mean(errors**2)), np.mean(abs(errors))
        assert metrics[predictor] == pytest.approx(expected)
    assert (
        metrics["factors"][0] == len(holdout_rows)
        and metrics["factors"][1] < metrics["mean"][1]
    )


def test_stored_split_contains_each_trainable_row_once(spark, odd_shop):
    split_df = models.split_ratings(spark, odd_shop.root)
    assert_same_rows(split_df.drop("side"), filter_trainable(odd_shop.ratings()))
    assert_same_rows(split_df, random_split(odd_shop.ratings().repartition(7)))
    assert sorted_rows(split_df) != sorted_rows(
        random_split(odd_shop.ratings(), seed=1)
    )


def test_split_assigns_duplicate_rows_independently(spark):
    num_rows = 250_000
    ratings_df = spark.range(num_rows).selectExpr(
        "1L user_id", "2L product_id", "3d score", "4L ts"
    )
    split_counts = dict(random_split(ratings_df).groupBy("side").count().collect())
    assert sum(split_counts.values()) == num_rows
    assert abs(split_counts["test"] / num_rows - 0.2) < 2.5 / num_rows**0.5


def test_settings_reject_zero_regularisation():
    with pytest.raises(ValueError, match="must be positive"):
        AlsSettings(regularisation=0)


def test_training_leaves_no_shuffled_vectors_on_disk(spark, shuffle_bytes):
    num_users, rank = 2_000, 200
    ratings_df = spark.range(2 * num_users).selectExpr(
        "id div 2 AS user_id",
        "pmod(xxhash64(id), 300) AS product_id",
        "1d + id % 5 AS score",
    )
    assert (
        als.fit(ratings_df, AlsSettings(rank, iterations=2)).users.count() == num_users
    )
    assert shuffle_bytes() < 4 * rank * num_users / 2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiled_prediction_avoids_join_and_matches_join_results(spark, monkeypatch, how):
    rng = random.Random(3)

    def make_vectors_df(ids):
        rows = [(entity_id, [rng.random() for _ in range(6)]) for entity_id in ids]
        return create_local_df(spark, rows, "id bigint, features array<float>")

    model = factors.FactorModel(
        make_vectors_df([*range(30), 7, None]), make_vectors_df([*range(20), 3])
    )
    ids = [None, *range(33)]
    rows = [
        (rng.choice(ids), rng.choice(["a", None]), rng.choice(ids)) for _ in range(900)
    ]
    pairs_df = create_local_df(
        spark, rows, "user_id int, note string, product_id bigint"
    )
    joined_df = model.predict(pairs_df, how)
    monkeypatch.setattr(factors, "MIN_TILED_VECTORS", 0)
    tiled_df = model.predict(pairs_df, how)
    assert "Join" not in executed_plan(tiled_df)
    assert tiled_df.dtypes == joined_df.dtypes and Counter(
        tiled_df.collect()
    ) == Counter(joined_df.collect())
