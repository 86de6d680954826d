"""Factor model recommendations: products for users, users for products, and similar products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.vectors import is_nonzero_vector
from shelfrank.operators import cells
from shelfrank.operators.factors import FactorModel
from shelfrank.operators.ratings import get_rated_pairs
from shelfrank.operators.search import (
    find_top_dot_products,
    full_tiling,
    build_lists_above_threshold,
    find_pairs_above_threshold,
    build_triangular_tiling,
)
from shelfrank.settings import LIST_LENGTH, SEED, SIMILARITY_THRESHOLD

_USER_LIST_COLUMNS = ("user_id", "pos", "product_id", "score")
_PRODUCT_PAIR_COLUMNS = ("product_id", "other_id", "sim")


def top_products(
    model: FactorModel,
    length: int = LIST_LENGTH,
    without: DataFrame | None = None,
    positive_only: bool = True,
) -> DataFrame:
    """Return each user's top products by predicted score, breaking ties by lower id.

    Pairs present in the ``without`` ratings are excluded before truncating to ``length``.
    """
    excluded_pairs = (
        None if without is None else get_rated_pairs(without).toDF("id", "other_id")
    )
    top_k = find_top_dot_products(
        model.users, model.products, length, excluded_pairs, positive_only
    )
    return top_k.toDF(*_USER_LIST_COLUMNS)


def approximate_top_products(
    model: FactorModel,
    length: int = LIST_LENGTH,
    recall: float = cells.RECALL,
    seed: int = SEED,
) -> DataFrame:
    """Approximate ``top_products`` at roughly the given ``recall``, without scoring every pair."""
    top_k = cells.approximate_best(model.users, model.products, length, recall, seed)
    return top_k.toDF(*_USER_LIST_COLUMNS)


def top_users(
    model: FactorModel, without: DataFrame, length: int = LIST_LENGTH
) -> DataFrame:
    """Return each product's top users by positive prediction, excluding pairs in ``without``."""
    excluded_pairs = get_rated_pairs(without).toDF("other_id", "id")
    top_k = find_top_dot_products(model.products, model.users, length, excluded_pairs)
    return top_k.toDF("product_id", "pos", "user_id", "score")


def similar_pairs(
    products: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all ordered pairs of different products with cosine similarity > ``threshold``."""
    return find_pairs_above_threshold(
        _filter_nonzero_vectors(products), threshold
    ).toDF(*_PRODUCT_PAIR_COLUMNS)


def nested_similar_pairs(
    products: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return the full result of ``similar_pairs`` as a ranked similarity store."""
    return build_lists_above_threshold(_filter_nonzero_vectors(products), threshold)


def approximate_similar_pairs(
    products: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    recall: float = cells.RECALL,
    seed: int = SEED,
) -> DataFrame:
    """Approximate ``similar_pairs`` at roughly the given ``recall``, without scoring every pair."""
    return cells.approximate_pairs_above(products, threshold, recall, seed).toDF(
        *_PRODUCT_PAIR_COLUMNS
    )


def nearest_neighbors(products: DataFrame, length: int = LIST_LENGTH) -> DataFrame:
    """Return each product's nearest other products by cosine similarity, with no threshold."""
    products = _filter_nonzero_vectors(products)
    neighbors = full_tiling(products, products).best(
        length, cosine=True, positive_only=False
    )
    return neighbors.toDF("product_id", "pos", "other_id", "sim")


def sweep_thresholds(products: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute the similarity table's size and coverage at each threshold in a single search."""
    neighbor_counts = build_triangular_tiling(
        _filter_nonzero_vectors(products)
    ).count_above(thresholds)

    def build_summary(threshold: float, list_size: Column) -> Column:
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.count("*").alias("products"),
            F.count_if(list_size > 0).alias("covered"),
            F.zeroifnull(F.sum(list_size)).alias("pairs"),
            F.zeroifnull(F.max(list_size)).alias("longest_list"),
        )

    summaries = [
        build_summary(threshold, F.col("counts")[i])
        for i, threshold in enumerate(thresholds)
    ]
    return neighbor_counts.agg(F.array(*summaries).alias("rows")).select(
        F.inline("rows")
    )


def _filter_nonzero_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.where(is_nonzero_vector(F.col("features")))
