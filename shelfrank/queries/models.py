"""Queries for training, tuning and evaluating matrix factorization models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import als, biases, evaluation, recommend, spark_ml, tuning
from shelfrank.operators.factors import union_users_and_products
from shelfrank.operators.ratings import PAIR_KEY, get_rated_pairs, filter_trainable
from shelfrank.plans import models, nightly, offline, release
from shelfrank.queries import sql
from shelfrank.queries.inputs import InputWarehouse
from shelfrank.settings import LIST_LENGTH, AlsSettings
from shelfrank.sources.table import Table
from shelfrank.sources.warehouse import Warehouse
from shelfrank.tables import PRODUCT_FACTORS, SIMILAR_LISTS, USER_RECS

# Ratings from 2024-10-01 00:00 UTC on are held out, and predicted by a model with these settings.
HOLDOUT_START = 1_727_740_800
HOLDOUT_SETTINGS = AlsSettings(regularisation=0.1)


def offline_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the offline job and return user and product vectors with their stored recommendations."""
    target = Warehouse.scratch(spark)
    model = offline.refresh_offline(InputWarehouse(spark, data_dir).ratings(), target)

    def join_recommendations(vectors: DataFrame, table: Table) -> DataFrame:
        recs = target.read(table).toDF("id", "recs")
        top_recs = recs.withColumns(
            {"size": F.size("recs"), "recs": F.slice("recs", 1, LIST_LENGTH)}
        )
        return vectors.join(top_recs, "id", "left").select(
            "id",
            "features",
            F.zeroifnull("size").cast("bigint").alias("list_size"),
            F.coalesce("recs", F.array()).alias("recs"),
        )

    users = join_recommendations(model.users, USER_RECS)
    return union_users_and_products(
        users, join_recommendations(model.products, SIMILAR_LISTS)
    )


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline on both input files and report on each rated product."""
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    nightly.run_nightly(inputs.delivered_files, target, run_id="first")
    return nightly.product_report(target)


def tune_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search twelve ALS configurations and return their holdout errors, flagging the best."""
    target = Warehouse.scratch(spark)
    models.tune(InputWarehouse(spark, data_dir).ratings(), target)
    return target.read(models.GRID_RESULTS)


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an 80/20 train/test split and return each row labelled with its split."""
    target = Warehouse.scratch(spark)
    models.store_split(InputWarehouse(spark, data_dir).ratings(), target)
    train = target.read(models.TRAIN_RATINGS).withColumn("side", F.lit("train"))
    return train.unionByName(
        target.read(models.TEST_RATINGS).withColumn("side", F.lit("test"))
    )


def train_als(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the ALS model, and return its user and product vectors."""
    model = models.train(
        InputWarehouse(spark, data_dir).ratings(), Warehouse.scratch(spark)
    )
    return union_users_and_products(model.users, model.products)


def train_als_spark_ml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train as in ``train_als``, but use Spark ML's estimator with the dense ID index."""
    ratings = InputWarehouse(spark, data_dir).ratings()
    model = models.train(ratings, Warehouse.scratch(spark), solver=spark_ml.fit)
    return union_users_and_products(model.users, model.products)


def release_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release a new model if it outperforms the stored model on live ratings.

    Return the vectors, RMSE and live status of both versions.
    """
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    release.adopt_model(inputs, target)
    decision = release.release_if_better(inputs.ratings(), inputs.events(), target)
    releases = models.get_model_releases(target).current()

    def describe_version(version: int, rmse: float | None) -> DataFrame:
        model = models.load_model(releases[version].tables)
        return union_users_and_products(model.users, model.products).select(
            F.lit(version).alias("model_version"),
            "*",
            F.lit(decision["trials"]).cast("bigint").alias("trials"),
            F.lit(rmse).cast("double").alias("rmse"),
            F.lit(releases[version].is_live).alias("is_live"),
        )

    return describe_version(1, decision["previous_rmse"]).unionByName(
        describe_version(2, decision["rmse"])
    )


def als_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start ALS training from the stored product vectors."""
    inputs = InputWarehouse(spark, data_dir)
    model = models.continue_training(inputs.ratings(), inputs, Warehouse.scratch(spark))
    return union_users_and_products(model.users, model.products)


def als_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout ratings with predictions from a model trained on earlier ratings."""
    ratings = InputWarehouse(spark, data_dir).ratings()
    return tuning.predict_future(ratings, HOLDOUT_START, HOLDOUT_SETTINGS)


def compare_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of the ALS model and two simple baselines on the time-based holdout."""
    ratings = InputWarehouse(spark, data_dir).ratings()
    return tuning.compare_on_future(ratings, HOLDOUT_START, HOLDOUT_SETTINGS)


def als_implicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend unrated products with implicit-feedback ALS and flag those the user later rated."""
    inputs = InputWarehouse(spark, data_dir)
    ratings = filter_trainable(inputs.ratings())
    model = als.fit(ratings, AlsSettings(implicit=True))
    recs = recommend.top_products(model, without=ratings, positive_only=False)
    hits = get_rated_pairs(inputs.events()).withColumn("hit", F.lit(True))
    return (
        recs.join(hits, list(PAIR_KEY), "left")
        .select(*recs.columns, "hit")
        .fillna(False)
    )


def fold_in_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute vectors for rated products missing from the stored model, without retraining."""
    inputs = InputWarehouse(spark, data_dir)
    vectors = als.fold_in_new_products(inputs.ratings(), models.load_model(inputs))
    return vectors.withColumnRenamed("id", "product_id")


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the baseline predictor: the global mean score plus user and product biases."""
    return biases.fit_biases(InputWarehouse(spark, data_dir).ratings())


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every rated user-product pair for which the stored model has both vectors."""
    inputs = InputWarehouse(spark, data_dir)
    return models.load_model(inputs).predict(get_rated_pairs(inputs.ratings()))


PREDICT_RATINGS_SQL = f"""
SELECT user_id, product_id, list_dot_product(u.v, p.v) AS prediction
FROM (SELECT DISTINCT user_id, product_id FROM ratings)
JOIN {sql.USER_VECTORS} u USING (user_id) JOIN {sql.PRODUCT_VECTORS} p USING (product_id)
"""


def model_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's RMSE and MAE, and count the ratings it cannot score."""
    inputs = InputWarehouse(spark, data_dir)
    return evaluation.error_summary(inputs.ratings(), models.load_model(inputs))


MODEL_RMSE_SQL = f"""
SELECT count(*) AS rating_count, count(*) - count(v) AS no_user,
       count(v) - count(miss) AS no_product, count(miss) AS scored_rows,
       sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae
FROM (SELECT u.v, score - list_dot_product(u.v, p.v) AS miss FROM {sql.TRAINABLE}
      LEFT JOIN {sql.USER_VECTORS} u USING (user_id)
      LEFT JOIN {sql.PRODUCT_VECTORS} p USING (product_id))
"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for the stored model against the products users later liked."""
    inputs = InputWarehouse(spark, data_dir)
    return evaluation.ranking_measures(models.load_model(inputs), inputs.events())


RANKING_QUALITY_SQL = f"""
WITH liked AS (
    SELECT user_id, pos, unnest([5, 10, 20]) AS k
    FROM (SELECT DISTINCT user_id, product_id FROM {sql.EVENTS} WHERE score > 3)
    JOIN {sql.USER_VECTORS} USING (user_id) LEFT JOIN {sql.USER_LISTS} USING (user_id, product_id)),
per_user AS (
    SELECT k, user_id, count(*) AS liked, count(*) FILTER (pos <= k) AS hits,
           coalesce(sum(1 / log2(pos + 1)) FILTER (pos <= k), 0) AS gain
    FROM liked GROUP BY k, user_id)
SELECT k, count(user_id) AS users, avg(hits / k) AS precision_at_k,
       avg(hits / liked) AS recall_at_k, avg(sign(hits)) AS hit_rate,
       avg(gain / list_sum(list_transform(range(least(k, liked)), lambda i: 1 / log2(i + 2))))
           AS ndcg
FROM (SELECT unnest([5, 10, 20]) AS k) LEFT JOIN per_user USING (k) GROUP BY k
"""


def recommendation_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each product is recommended and rated, to reveal popularity bias."""
    inputs = InputWarehouse(spark, data_dir)
    recs = recommend.top_products(models.load_model(inputs))
    products = models.get_live_model_warehouse(inputs).read(PRODUCT_FACTORS)
    return evaluation.exposure(recs, inputs.ratings(), products)


RECOMMENDATION_EXPOSURE_SQL = f"""
SELECT product_id, count(rated) AS rating_count, count(pos) AS recommended_to,
       count(*) FILTER (pos = 1) AS first_for, avg(pos) AS mean_pos
FROM (SELECT product_id, 1 AS rated FROM ratings WHERE product_id IS NOT NULL
      UNION ALL BY NAME SELECT product_id FROM product_factors
      UNION ALL BY NAME SELECT product_id, pos FROM {sql.USER_LISTS})
GROUP BY product_id
"""
