"""Track the most frequent products in bounded memory.

Implements a mergeable Misra-Gries summary (Agarwal et al., 2012), stored as a single row (or no
rows before the first update). Counters never overestimate, and underestimate by at most
``undercount``. With ``k`` counters, that error is bounded by ``total / (k + 1)`` regardless of how
the input is batched.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_COUNTERS = 1_000
MIN_SHARE = 0.002

SUMMARY_DDL = "counters array<struct<count: bigint, product_id: bigint>>, total bigint, undercount bigint"


def update_summary(
    summary: DataFrame, counts: DataFrame, num_counters: int = NUM_COUNTERS
) -> DataFrame:
    """Merge exact counts (``product_id, count``) into the summary and return the result."""
    top_counts = (
        counts.unionByName(summary.select(F.inline("counters")))
        .groupBy("product_id")
        .agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "product_id")
        .limit(num_counters + 1)
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "product_id")), False).alias(
                "largest"
            )
        )
    )
    # Subtracting the first count over capacity from all counts leaves at most ``num_counters``.
    decrement = F.zeroifnull(F.get("largest", num_counters)["count"])
    retained_counters = F.filter(
        "largest", lambda counter: counter["count"] > decrement
    )
    updated_counters = F.transform(
        retained_counters,
        lambda counter: counter.withField("count", counter["count"] - decrement),
    )
    return top_counts.select(
        updated_counters.alias("counters"),
        (_scalar_sum(summary, "total") + _scalar_sum(counts, "count")).alias("total"),
        (_scalar_sum(summary, "undercount") + decrement).alias("undercount"),
    )


def get_frequent_products(
    summary: DataFrame, min_share: float = MIN_SHARE
) -> DataFrame:
    """Return ``product_id, estimate, total_messages`` for products that may meet ``min_share``."""
    counters = summary.select(F.inline("counters"), "total", "undercount")
    min_count = F.col("total") * F.lit(Decimal(str(min_share)))
    return counters.where(F.col("count") + F.col("undercount") >= min_count).selectExpr(
        "product_id", "count AS estimate", "total AS total_messages"
    )


def _scalar_sum(df: DataFrame, column: str) -> Column:
    return df.agg(F.zeroifnull(F.sum(column))).scalar()
