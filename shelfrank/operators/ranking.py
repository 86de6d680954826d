"""Per-group and global ranking, and conversion between flat and nested ranked lists."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfrank.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, top_k: int
) -> DataFrame:
    """Return the first ``top_k`` rows of each group, with a 1-based ``pos``.

    Spark also applies the limit before the shuffle, so even a skewed group shuffles at most
    ``top_k`` rows from each input partition.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("pos", position).where(F.col("pos") <= top_k)


def add_global_row_number(
    df: DataFrame, order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based row number in the given order, without shuffling to a single partition.

    Rows are range-partitioned, sorted and numbered within each partition. That result is
    materialized so that task retries cannot change the numbering, then a per-partition offset is
    added.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "sort_partition": F.spark_partition_id(),
                output_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        numbered.groupBy("sort_partition")
        .agg(F.min(output_col), F.count("*"))
        .collect()
    )
    offsets = np.zeros(
        max((row[0] for row in partition_stats), default=0) + 1, dtype=np.int64
    )
    next_row_number = 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset = F.lit(offsets)[F.col("sort_partition")]
    return numbered.withColumn(output_col, F.col(output_col) + offset).drop(
        "sort_partition"
    )


def collect_in_order(*fields: Column | str) -> Column:
    """Aggregate the rows of a ranked list into an array of structs ordered by ``pos``."""
    entry = F.struct("pos", F.struct(*fields).alias("entry"))
    return F.sort_array(F.collect_list(entry)).getField("entry")


def nest_lists(entries: DataFrame, *keys: str) -> DataFrame:
    """Collect ``pos, product_id, score`` rows into one ordered ``recs`` array per key."""
    return entries.groupBy(*keys).agg(
        collect_in_order("product_id", "score").alias("recs")
    )


def unnest_lists(
    lists: DataFrame, column: str = "recs", keep_empty: bool = False
) -> DataFrame:
    """Explode each list into one row per entry, with a 1-based ``pos``.

    With ``keep_empty``, an empty list produces one row with ``pos`` 0 and null entry fields.
    """
    other_cols = [name for name in lists.columns if name != column]
    # With a non-outer explode, Catalyst would infer a filter that evaluates the list twice more.
    entries = lists.select(
        *other_cols, F.posexplode_outer(column).alias("index", "entry")
    )
    if not keep_empty:
        entries = entries.where(F.col("index").isNotNull())
    return entries.select(
        *other_cols, F.zeroifnull(F.col("index") + 1).alias("pos"), "entry.*"
    )


def latest_per_key(
    df: DataFrame, key: str, order_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order_col`` per key, followed by any extra aggregates."""
    value_struct = F.struct(*[name for name in df.columns if name != key])
    latest_rows = df.groupBy(key).agg(
        F.max_by(value_struct, order_col).alias("row"), *extra_aggs
    )
    return latest_rows.select(key, "row.*", *latest_rows.columns[2:])
