"""Alternating least squares (ALS) on DataFrames.

Optimises the same objective as Spark ML's estimator (see ``spark_ml``). Unlike the estimator, this
supports 64-bit ids, handles skew by spreading a popular product's ratings over many tasks, and can
warm-start from stored vectors.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import VectorFormat
from shelfrank.functions.numbers import deterministic_uniform
from shelfrank.functions.ridge import RidgeSolver
from shelfrank.operators.factors import FactorModel
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.rating_blocks import RatingBlocks
from shelfrank.operators.ratings import OTHER_KEY, aggregate_pair_totals
from shelfrank.session import create_local_df, get_parallelism
from shelfrank.settings import AlsSettings
from shelfrank.sources.scratch import IterationScope

logger = logging.getLogger(__name__)

VECTOR_COLUMNS = ("id", "rating_count", "features")

_ERRORS_DDL = "iteration int, train_rmse double"

# Offset added to the first component of every random initial vector, so that the mean score is
# captured from the first iteration.
_COMMON_COMPONENT = 0.5


@dataclass(frozen=True)
class FittedModel(FactorModel):
    """A factor model with its settings, training errors and a ``rating_count`` per vector.

    ``errors`` has columns ``iteration, train_rmse``. The RMSE is null for implicit feedback.
    """

    settings: AlsSettings
    errors: DataFrame


def fit(
    ratings: DataFrame,
    settings: AlsSettings = AlsSettings(),
    start: DataFrame | None = None,
) -> FittedModel:
    """Fit an ALS model on the trainable ratings, including repeated user-product pairs.

    Product vectors are initialised randomly by default. If ``start`` (``id, features``) is given,
    they are initialised from it, with zeros for missing ids, and the model uses double precision.
    """
    pairs = aggregate_pair_totals(ratings)
    if settings.implicit:
        # A rated pair has preference 1 and confidence 1 + rating_count (Hu et al., 2008).
        pairs = pairs.withColumn("score_sum", F.col("rating_count") + 1.0)
    with RatingBlocks(pairs, settings.rank, get_parallelism(ratings)) as blocks:
        return fit_als(blocks, settings, start)


def fit_als(
    blocks: RatingBlocks,
    settings: AlsSettings,
    start: DataFrame | None = None,
    trial: bool = False,
) -> FittedModel:
    """Alternately solve for user and product vectors, ``settings.iterations`` times.

    Each iteration's output is retained until the next is materialised, so losing an executor costs
    at most one iteration. Vectors are serialised as bytes between iterations. A ``trial`` model is
    evaluated on held-out ratings and discarded, so its vectors stay serialised and its training
    errors are null.
    """
    element_type = "float" if start is None else "double"

    def solve(key: str, fixed: DataFrame, fmt: VectorFormat, stored: bool) -> DataFrame:
        gram = (
            _compute_gram_matrix(fixed, settings.rank, fmt)
            if settings.implicit
            else None
        )
        return blocks.solve(
            key, fixed, RidgeSolver(settings.regularisation, gram), fmt, stored
        )

    products = _init_vectors(blocks.ids("product_id"), settings, start)
    spark = products.sparkSession
    # With more blocks than cores, one side's shuffle is freed before the other's is written.
    store_users = settings.implicit or blocks.count > get_parallelism(products)
    scope, rmse_history = IterationScope(spark), []
    for iteration in range(1, settings.iterations + 1):
        is_last = iteration == settings.iterations
        fmt = VectorFormat(element_type, trial or not is_last)
        with scope.step():
            users = solve("user_id", products, fmt, stored=is_last or store_users)
            products = solve("product_id", users, fmt, stored=True)
        rmse_history.append(
            (
                iteration,
                None if trial or settings.implicit else _compute_train_rmse(products),
            )
        )
        logger.info("finished iteration %d of %s", iteration, settings)

    errors = create_local_df(
        spark, [] if blocks.is_empty else rmse_history, _ERRORS_DDL
    )
    return FittedModel(
        users.select(*VECTOR_COLUMNS),
        products.select(*VECTOR_COLUMNS),
        settings,
        errors,
    )


def fold_in(
    ratings: DataFrame,
    key: str,
    fixed: DataFrame,
    settings: AlsSettings = AlsSettings(),
) -> DataFrame:
    """Compute double-precision vectors for the ids in column ``key``, with the other side fixed.

    Ratings whose other id has no vector in ``fixed`` are ignored.
    """
    other_key = OTHER_KEY[key]
    known_ids = fixed.select(F.col("id").alias(other_key))
    pairs = lookup_join(
        aggregate_pair_totals(ratings), known_ids, other_key, "left_semi"
    )
    blocks = RatingBlocks(pairs, settings.rank, get_parallelism(ratings))
    fixed_with_blocks = blocks.ids(other_key).join(fixed.select("id", "features"), "id")
    vectors = blocks.solve(
        key, fixed_with_blocks, RidgeSolver(settings.regularisation), VectorFormat()
    )
    return vectors.select(*VECTOR_COLUMNS)


def fold_in_new_products(
    ratings: DataFrame, model: FactorModel, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Compute vectors for rated products that are missing from the model."""
    known_ids = model.products.select(F.col("id").alias("product_id"))
    new_ratings = lookup_join(ratings, known_ids, "product_id", "left_anti")
    return fold_in(new_ratings, "product_id", model.users, settings)


def _compute_train_rmse(vectors: DataFrame) -> float | None:
    mse = F.greatest(F.sum("squared_error"), F.lit(0.0)) / F.sum("rating_count")
    return vectors.agg(F.sqrt(mse)).first()[0]


def _init_vectors(
    ids: DataFrame, settings: AlsSettings, start: DataFrame | None
) -> DataFrame:
    if start is None:
        return ids.withColumn("features", _random_vector(settings))
    zeros = F.array_repeat(F.lit(0.0), settings.rank)
    features = F.coalesce(F.col("features").cast("array<double>"), zeros)
    return ids.join(start.select("id", "features"), "id", "left").withColumn(
        "features", features
    )


def _random_vector(settings: AlsSettings) -> Column:
    """Build a pseudorandom vector of roughly unit norm, deterministic for a given id and seed."""
    noise_scale = math.sqrt(12 / settings.rank)

    def random_component(index: Column) -> Column:
        noise = (deterministic_uniform(settings.seed, "id", index) - 0.5) * noise_scale
        return (noise + F.when(index == 1, _COMMON_COMPONENT).otherwise(0.0)).cast(
            "float"
        )

    return F.transform(F.sequence(F.lit(1), F.lit(settings.rank)), random_component)


def _compute_gram_matrix(
    vectors: DataFrame, rank: int, fmt: VectorFormat
) -> np.ndarray:
    """Compute the Gram matrix (sum of outer products), which accounts for all unrated pairs."""

    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((rank, rank))
        for batch in batches:
            matrix = fmt.decode(batch["features"]).astype(np.float64)
            gram += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(gram.size), "value": gram.ravel()})

    partial_sums = vectors.select("features").mapInArrow(
        compute_partition_gram, "cell bigint, value double"
    )
    gram = np.zeros((rank, rank))
    for cell, value in partial_sums.groupBy("cell").sum("value").collect():
        gram.flat[cell] = value
    return gram
