"""Tests for joins, ranking and partitioning on skewed keys."""

import pytest
from pyspark.sql import functions as F

from shelfrank.operators import joins, ranking, rating_blocks
from shelfrank.operators.ratings import aggregate_pair_totals
from shelfrank.queries import popularity
from tests.compare import assert_same_rows, executed_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 30,000 rows, about a third of which have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(0, 30_000, numPartitions=8).select(
        "id", key.cast("bigint").alias("key")
    )


def largest_partition_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_lookup_join_allows_aqe_skew_optimization_between_aggregations(
    skewed, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "32")
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    joined_df = joins.lookup_join(skewed, skewed.groupBy("key").count(), "key")
    totals_df = joined_df.groupBy("key").agg(F.sum("id"), F.max("count"))
    assert "skew=true" in executed_plan(totals_df)
    assert_same_rows(totals_df, skewed.groupBy("key").agg(F.sum("id"), F.count("*")))


def test_salted_join_distributes_key_skewed_on_both_sides(skewed, configure):
    configure("spark.sql.shuffle.partitions", "16")
    left_df = skewed.where("id < 900")
    right_df = skewed.where("id < 600").withColumnRenamed("id", "other")
    joined_df = joins.salted_join(left_df, right_df, ["key"], rows_per_piece=20)
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert largest_partition_share(joined_df) < 0.2


def test_salted_join_handles_too_many_skewed_keys_to_broadcast(skewed, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    left_df = skewed.where("id < 3000 AND key > 0")
    assert joins.find_skewed_keys(left_df, ["key"], 2).count() == 499
    right_df = left_df.withColumnRenamed("id", "other")
    assert_same_rows(
        joins.salted_join(left_df, right_df, ["key"], 2), left_df.join(right_df, "key")
    )


def test_global_row_numbers_are_consecutive_across_partitions(skewed, configure):
    configure("spark.sql.shuffle.partitions", "12")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = ranking.add_global_row_number(skewed, ["key", F.desc("id")], "row")
    sorted_rows = sorted(skewed.collect(), key=lambda row: (row.key, -row.id))
    assert len(numbered_df.inputFiles()) == 12
    assert_same_rows(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)],
    )


def test_top_per_group_applies_limit_before_shuffle(skewed):
    plan = executed_plan(ranking.top_per_group(skewed, ["key"], ["id"], 5))
    assert "row_number(), 5, Partial" in plan


def test_skewed_product_is_distributed_across_all_training_blocks(skewed, monkeypatch):
    monkeypatch.setattr(rating_blocks, "MIN_BLOCK_PAIRS", 100)
    monkeypatch.setattr(rating_blocks, "MAX_BLOCK_PAIRS", 2_500)
    ratings_df = skewed.selectExpr("id AS user_id", "key AS product_id", "4d AS score")
    blocks = rating_blocks.RatingBlocks(
        aggregate_pair_totals(ratings_df), rank=2, tasks=4
    )
    product_blocks_df = (
        blocks.ids("product_id")
        .withColumn("block", F.spark_partition_id())
        .where("id = 0")
    )
    assert {row.block for row in product_blocks_df.collect()} == set(range(12))


@pytest.mark.parametrize(
    "query",
    [popularity.trending_products],
)
def test_plan_has_no_python_udf_or_single_partition_exchange(
    spark, small_shop, configure, query
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = executed_plan(query(spark, small_shop.root))
    for forbidden_operator in (
        "Python",
        "Arrow",
        "SinglePartition",
        "Broadcast",
        "Cartesian",
    ):
        assert forbidden_operator not in plan
