"""Latent factor model that predicts a score as the dot product of user and product vectors."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import dot, is_valid_vector
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.predictions import PairTiles
from shelfrank.session import run_concurrently, get_parallelism
from shelfrank.settings import RANK
from shelfrank.sources.scratch import materialize_and_free_shuffles

# Models with fewer vectors than this predict with a join instead of tiling.
MIN_TILED_VECTORS = 10_000


def select_valid_vectors(factors: DataFrame, key: str, rank: int = RANK) -> DataFrame:
    """Return ``id, features`` for the stored vectors that have exactly ``rank`` finite values."""
    valid_factors = factors.where(is_valid_vector(F.col("features"), rank))
    return valid_factors.select(F.col(key).alias("id"), "features")


def union_users_and_products(users: DataFrame, products: DataFrame) -> DataFrame:
    """Union user and product rows, adding a leading ``kind`` discriminator column."""
    users = users.select(F.lit("user").alias("kind"), "*")
    return users.unionByName(products.select(F.lit("product").alias("kind"), "*"))


@dataclass(frozen=True)
class FactorModel:
    """Valid user and product factors, each with the columns ``id`` and ``features``."""

    users: DataFrame
    products: DataFrame

    def with_vectors(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``user_vector, product_vector`` to rows with a ``user_id`` and a ``product_id``."""
        users = self.users.selectExpr("id AS user_id", "features AS user_vector")
        products = self.products.selectExpr(
            "id AS product_id", "features AS product_vector"
        )
        return lookup_join(
            lookup_join(pairs, users, "user_id", how), products, "product_id", how
        )

    def predict(self, pairs: DataFrame, how: str = "inner") -> DataFrame:
        """Add the unclipped ``prediction`` to rows with a ``user_id`` and a ``product_id``.

        Rows missing either vector are dropped. With ``how="left"`` they are kept with a null
        prediction, and ``has_user`` indicates whether the user vector was found.

        A join shuffles a vector with every row, so tiling is used when it shuffles fewer vectors.
        """
        (num_users, num_user_values), (num_products, num_product_values) = self._sizes
        if num_users + num_products >= MIN_TILED_VECTORS and not pairs.isStreaming:
            pairs = materialize_and_free_shuffles(pairs)
            num_pairs = pairs.count()
            tiles = PairTiles.sized(
                num_user_values, num_product_values, num_pairs, get_parallelism(pairs)
            )
            if tiles.copies(num_users, num_products) < num_pairs:
                predictions = tiles.predict(pairs, self.users, self.products, how)
                return predictions if how == "left" else predictions.drop("has_user")
        prediction_cols = [
            dot(F.col("user_vector"), F.col("product_vector")).alias("prediction")
        ]
        if how == "left":
            prediction_cols.append(F.col("user_vector").isNotNull().alias("has_user"))
        return self.with_vectors(pairs, how).select(*pairs.columns, *prediction_cols)

    @cached_property
    def _sizes(self) -> list[tuple[int, int]]:
        """The vector count and total element count, for users and then for products."""
        size_aggs = F.count("*"), F.zeroifnull(F.sum(F.size("features")))
        actions = [
            factors.agg(*size_aggs).first for factors in (self.users, self.products)
        ]
        return run_concurrently(self.users.sparkSession, actions)
