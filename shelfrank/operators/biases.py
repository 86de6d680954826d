"""Baseline predictor for evaluating factor models: global mean plus user and product biases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.factors import union_users_and_products
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ratings import OTHER_KEY, aggregate_pair_totals
from shelfrank.session import create_local_df
from shelfrank.sources.scratch import IterationScope, materialize


def fit_biases(
    ratings: DataFrame, iterations: int = 10, damping: float = 10.0
) -> DataFrame:
    """Return ``kind, id, rating_count, bias`` per user and product, plus one row of kind 'mean'.

    Each iteration sets all product biases and then all user biases to their mean residual, shrunk
    toward zero as if each id had ``damping`` additional ratings with zero residual.
    """
    pairs = materialize(aggregate_pair_totals(ratings).drop("square_sum"))
    count = F.sum("rating_count")
    num_ratings, global_mean = pairs.agg(count, F.sum("score_sum") / count).first()

    def compute_biases(key: str, fixed_biases: DataFrame | None) -> DataFrame:
        joined = pairs.withColumn("bias", F.lit(0.0))
        if fixed_biases is not None:
            other_key = OTHER_KEY[key]
            joined = lookup_join(
                pairs, fixed_biases.selectExpr(f"id AS {other_key}", "bias"), other_key
            )
        residual = F.col("score_sum") - F.col("rating_count") * (
            F.lit(global_mean) + F.col("bias")
        )
        return joined.groupBy(F.col(key).alias("id")).agg(
            count.alias("rating_count"),
            (F.sum(residual) / (count + damping)).alias("bias"),
        )

    scope = IterationScope(ratings.sparkSession)
    users = None
    for _ in range(iterations):
        with scope.step():
            products = materialize(compute_biases("product_id", users))
        users = compute_biases("user_id", products)
    mean_row = create_local_df(
        ratings.sparkSession,
        [("mean", 0, num_ratings, global_mean)] if num_ratings else [],
        "kind string, id bigint, rating_count bigint, bias double",
    )
    return union_users_and_products(users, products).unionByName(mean_row)


def predict(biases: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add the ``mean`` and ``biases`` prediction columns to user-product pairs.

    Ids missing from the ``fit_biases`` output get a bias of zero.
    """
    joined, kind = pairs, F.col("kind")
    for entity in ("user", "product"):
        entity_biases = biases.where(kind == entity).selectExpr(
            f"id AS {entity}_id", f"bias AS {entity}_bias"
        )
        joined = lookup_join(joined, entity_biases, f"{entity}_id", "left")
    global_mean = biases.where(kind == "mean").select("bias").scalar()
    prediction = (
        F.col("mean") + F.zeroifnull("user_bias") + F.zeroifnull("product_bias")
    )
    joined = joined.withColumn("mean", global_mean)
    return joined.select(*pairs.columns, "mean", prediction.alias("biases"))
