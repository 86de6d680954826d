"""Statistics and reports on the rating history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators import catalog, statistics
from shelfrank.operators.statistics import ALL_TIME
from shelfrank.plans import statistics as stored
from shelfrank.queries import sql
from shelfrank.queries.inputs import InputWarehouse
from shelfrank.sources.warehouse import Warehouse
from shelfrank.tables import RATING_LINES

SHOP_ZONE = "Asia/Shanghai"

_MONTHLY_COUNTS = f"""(
    SELECT {sql.yearmonth("ts")} AS yearmonth, product_id, count(*) AS rating_count
    FROM ratings WHERE product_id IS NOT NULL AND yearmonth IS NOT NULL GROUP BY ALL)"""

_PRODUCT_STATISTICS = """(
    SELECT product_id, count(*) AS rating_count, avg(score) FILTER (isfinite(score)) AS avg_score
    FROM ratings WHERE product_id IS NOT NULL GROUP BY ALL)"""


def rating_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh and union the three popularity tables: counts, monthly counts and mean scores."""
    target = Warehouse.scratch(spark)
    stored.refresh_statistics(InputWarehouse(spark, data_dir).ratings(), target)
    stats = target.read(stored.MONTHLY_COUNTS).select(
        F.lit("monthly").alias("statistic"), "*"
    )
    for name, table in (
        ("count", stored.RATING_COUNTS),
        ("average", stored.MEAN_SCORES),
    ):
        labels = {"statistic": F.lit(name), "yearmonth": F.lit(ALL_TIME)}
        stats = stats.unionByName(
            target.read(table).withColumns(labels), allowMissingColumns=True
        )
    return stats


RATING_STATISTICS_SQL = f"""
SELECT 'monthly' AS statistic, product_id, yearmonth, rating_count, NULL AS avg_score
FROM {_MONTHLY_COUNTS}
UNION ALL SELECT 'count', product_id, 0, rating_count, NULL FROM {_PRODUCT_STATISTICS}
UNION ALL SELECT 'average', product_id, 0, NULL, avg_score FROM {_PRODUCT_STATISTICS}
"""


def monthly_counts_local_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ratings per product and month in the shop's time zone, using Spark SQL."""
    target = Warehouse.scratch(spark)
    stored.refresh_local_monthly_counts(
        InputWarehouse(spark, data_dir).ratings(), target, SHOP_ZONE
    )
    return target.read(stored.LOCAL_MONTHLY_COUNTS)


MONTHLY_COUNTS_LOCAL_ZONE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY yearmonth DESC, rating_count DESC, product_id) AS pos
FROM (SELECT {sql.yearmonth("ts", SHOP_ZONE)} AS yearmonth, product_id, count(*) AS rating_count
      FROM ratings WHERE product_id IS NOT NULL AND yearmonth IS NOT NULL GROUP BY ALL)
"""


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most rated products per month, with their share of that month's ratings."""
    return statistics.monthly_leaders(
        statistics.monthly_counts(InputWarehouse(spark, data_dir).ratings())
    )


MONTHLY_TOP_PRODUCTS_SQL = f"""
SELECT yearmonth, {sql.row_position("yearmonth", "rating_count DESC, product_id")}, product_id,
       rating_count, rating_count / sum(rating_count) OVER (PARTITION BY yearmonth) AS month_share
FROM {_MONTHLY_COUNTS} QUALIFY pos <= 20
"""


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 products per month by month-over-month increase in rating count."""
    return statistics.monthly_risers(
        statistics.monthly_counts(InputWarehouse(spark, data_dir).ratings())
    )


TRENDING_PRODUCTS_SQL = f"""
WITH counts AS (SELECT *, yearmonth // 100 * 12 + yearmonth % 100 AS months FROM {_MONTHLY_COUNTS}),
gains AS (
    SELECT now.yearmonth, now.product_id, now.rating_count,
           coalesce(before.rating_count, 0) AS previous_count,
           now.rating_count - previous_count AS gain
    FROM counts now
    LEFT JOIN counts before
        ON before.product_id = now.product_id AND before.months = now.months - 1)
SELECT yearmonth, {sql.row_position("yearmonth", "gain DESC, product_id")}, product_id, rating_count,
       previous_count, gain
FROM gains WHERE gain > 0 QUALIFY pos <= 20
"""


def best_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by Bayesian average so that a few high scores do not outrank many good ones."""
    return statistics.damped_ranking(InputWarehouse(spark, data_dir).ratings())


BEST_RATED_PRODUCTS_SQL = """
WITH scored AS (SELECT * FROM ratings WHERE product_id IS NOT NULL AND isfinite(score))
SELECT *, row_number() OVER (ORDER BY round(damped_score, 9) DESC, product_id) AS pos
FROM (SELECT product_id, count(*) AS rating_count, avg(score) AS avg_score,
             (sum(score) + 10 * (SELECT avg(score) FROM scored)) / (count(*) + 10) AS damped_score
      FROM scored GROUP BY product_id)
"""


def category_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most rated products per category, for cold-start users."""
    inputs = InputWarehouse(spark, data_dir)
    return catalog.get_top_products_by_category(
        catalog.get_latest_products(inputs.products().drop("image_url", "tags")),
        statistics.product_statistics(inputs.ratings()),
    )


CATEGORY_TOP_PRODUCTS_SQL = f"""
SELECT category, {sql.row_position("category", "rating_count DESC, product_id")}, product_id, name,
       rating_count, avg_score
FROM (SELECT product_id, name, unnest({sql.split_labels("categories")}) AS category FROM {sql.CATALOG})
JOIN {_PRODUCT_STATISTICS} USING (product_id) QUALIFY pos <= 20
"""


def user_rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's rating history to identify sparse or suspiciously high activity."""
    return statistics.user_profiles(InputWarehouse(spark, data_dir).ratings())


USER_RATING_PROFILES_SQL = f"""
SELECT user_id, count(*) AS rating_count, count(DISTINCT product_id) AS products,
       avg(score) AS avg_score, count(*) FILTER (score > 3) AS liked,
       count(*) FILTER (score <= 3) AS disliked,
       min(ts) FILTER (ts BETWEEN 0 AND 253402300799) AS first_ts,
       max(ts) FILTER (ts BETWEEN 0 AND 253402300799) AS last_ts
FROM {sql.TRAINABLE} GROUP BY user_id
"""


def update_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the historical statistics with the rating file and return the result."""
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    stored.start_totals(inputs.ratings(), target)
    stored.add_delivery(inputs.read(RATING_LINES), target)
    return stored.current_statistics(target)


UPDATE_STATISTICS_SQL = sql.period_statistics(sql.DELIVERED_RATINGS)


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct raters per product from stored sketches."""
    target = Warehouse.scratch(spark)
    stored.refresh_rater_sketches(InputWarehouse(spark, data_dir).ratings(), target)
    sketches = target.read(stored.RATER_SKETCHES)
    all_time_raters = statistics.raters_between(sketches).withColumn(
        "yearmonth", F.lit(ALL_TIME)
    )
    return statistics.monthly_raters(sketches).unionByName(all_time_raters)


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of rating activity to measure sparsity and skew."""
    return statistics.activity_quantiles(InputWarehouse(spark, data_dir).ratings())
