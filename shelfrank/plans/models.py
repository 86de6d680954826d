"""Training, tuning, saving and loading factor models."""

from collections.abc import Callable
from dataclasses import astuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators import als, tuning
from shelfrank.operators.als import FittedModel
from shelfrank.operators.factors import FactorModel, select_valid_vectors
from shelfrank.operators.ratings import build_dense_index, random_split
from shelfrank.session import run_concurrently, create_local_df
from shelfrank.settings import RANK, SEED, AlsSettings, ParamGrid
from shelfrank.sources.keys import KeySet
from shelfrank.sources.releases import ReleaseStore
from shelfrank.sources.scratch import materialize
from shelfrank.sources.table import Table
from shelfrank.sources.warehouse import Warehouse
from shelfrank.tables import PRODUCT_FACTORS, RATING_DDL, USER_FACTORS

Solver = Callable[[DataFrame, AlsSettings], FittedModel]

# The saved model's hyperparameters (a single row) and its training error after each iteration.
MODEL_SETTINGS = Table(
    "model_settings",
    "rank int, iterations int, regularisation double, implicit boolean, seed bigint",
    versioned=True,
)
TRAINING_ERRORS = Table("training_errors", "iteration int, train_rmse double")

GRID_RESULTS = Table("grid_results", tuning.GRID_RESULT_DDL)

TRAIN_RATINGS = Table("train_ratings", RATING_DDL)
TEST_RATINGS = Table("test_ratings", RATING_DDL)

USER_INDEX = Table("user_index", "id bigint, idx int, rating_count bigint")
PRODUCT_INDEX = Table("product_index", USER_INDEX.ddl)


def train(
    ratings: DataFrame,
    target: Warehouse,
    settings: AlsSettings = AlsSettings(),
    solver: Solver = als.fit,
) -> FittedModel:
    """Fit a model on the ratings and save it."""
    model = solver(ratings, settings)
    save_model(model, target)
    return model


def continue_training(
    ratings: DataFrame,
    source: Warehouse,
    target: Warehouse,
    settings: AlsSettings = AlsSettings(),
) -> FittedModel:
    """Fit and save a model, warm-starting from the product vectors in ``source``."""
    initial_vectors = select_valid_vectors(
        get_live_model_warehouse(source).read(PRODUCT_FACTORS),
        "product_id",
        settings.rank,
    )
    model = als.fit(ratings, settings, initial_vectors)
    save_model(model, target)
    return model


def tune(
    ratings: DataFrame, target: Warehouse, grid: ParamGrid = ParamGrid()
) -> AlsSettings:
    """Run a grid search, write each combination's hold-out error and return the best settings."""
    best_settings, results = tuning.grid_search(ratings, grid)
    target.write(GRID_RESULTS, results.coalesce(1))
    return best_settings


def get_model_releases(warehouse: Warehouse) -> ReleaseStore:
    return ReleaseStore(warehouse, "model")


def save_model(model: FittedModel, target: Warehouse) -> None:
    """Write all of the model's tables, then atomically publish it as the live model."""
    get_model_releases(target).add(build_model_tables(model))


def get_live_model_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return the live release's warehouse, or ``warehouse`` itself if the model was imported.

    Reads from the result see a single model version, even if another is saved concurrently.
    """
    releases = get_model_releases(warehouse).current().values()
    return next((release.tables for release in releases if release.is_live), warehouse)


def save_vectors(
    users: DataFrame, products: DataFrame, origin: Warehouse, target: Warehouse
) -> None:
    """Publish the user and product factors as the live model, with the settings from ``origin``."""
    if origin.exists(MODEL_SETTINGS):
        settings = origin.read(MODEL_SETTINGS)
        errors = origin.read(TRAINING_ERRORS)
    else:
        settings = create_local_df(
            target.spark, [(RANK, None, None, None, None)], MODEL_SETTINGS.ddl
        )
        errors = create_local_df(target.spark, [], TRAINING_ERRORS.ddl)
    factor_tables = {USER_FACTORS: users, PRODUCT_FACTORS: products}
    get_model_releases(target).add(
        factor_tables | {MODEL_SETTINGS: settings, TRAINING_ERRORS: errors}
    )


def build_model_tables(model: FittedModel) -> dict[Table, DataFrame]:
    """Return the DataFrames to write for a model, keyed by table."""
    spark = model.users.sparkSession
    return {
        USER_FACTORS: model.users.withColumnRenamed("id", "user_id"),
        PRODUCT_FACTORS: model.products.withColumnRenamed("id", "product_id"),
        MODEL_SETTINGS: create_local_df(
            spark, [astuple(model.settings)], MODEL_SETTINGS.ddl
        ),
        TRAINING_ERRORS: model.errors,
    }


def load_model(
    warehouse: Warehouse, users: KeySet | None = None, products: KeySet | None = None
) -> FactorModel:
    """Load the valid vectors of a saved or imported model, optionally filtered by id."""
    model_warehouse = get_live_model_warehouse(warehouse)
    rank = load_model_rank(model_warehouse)
    return FactorModel(
        select_valid_vectors(
            model_warehouse.read(USER_FACTORS, users), "user_id", rank
        ),
        select_valid_vectors(
            model_warehouse.read(PRODUCT_FACTORS, products), "product_id", rank
        ),
    )


def load_product_vectors(warehouse: Warehouse) -> DataFrame:
    """Load only the valid product vectors; the warehouse need not contain user vectors."""
    model_warehouse = get_live_model_warehouse(warehouse)
    return select_valid_vectors(
        model_warehouse.read(PRODUCT_FACTORS),
        "product_id",
        load_model_rank(model_warehouse),
    )


def load_model_rank(warehouse: Warehouse) -> int:
    """Return the saved model's rank, or the default for an imported model without settings."""
    model_warehouse = get_live_model_warehouse(warehouse)
    return (
        model_warehouse.read(MODEL_SETTINGS).first()["rank"]
        if model_warehouse.exists(MODEL_SETTINGS)
        else RANK
    )


def store_split(
    ratings: DataFrame,
    target: Warehouse,
    test_fraction: float = ParamGrid.test_share,
    seed: int = SEED,
) -> None:
    """Split the ratings randomly and overwrite the training and test tables."""
    split = materialize(random_split(ratings, test_fraction, seed))
    is_test = F.col("side") == "test"
    target.write_all(
        {TRAIN_RATINGS: split.where(~is_test), TEST_RATINGS: split.where(is_test)}
    )


def store_id_indexes(ratings: DataFrame, target: Warehouse) -> None:
    """Overwrite the dense id indexes, which let tools limited to 32-bit ids use the ratings."""
    run_concurrently(
        target.spark,
        [
            lambda: target.write(USER_INDEX, build_dense_index(ratings, "user_id")),
            lambda: target.write(
                PRODUCT_INDEX, build_dense_index(ratings, "product_id")
            ),
        ],
    )
