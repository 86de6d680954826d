"""Hash bucketing of tables by lookup key.

Rows are hash-partitioned into bucket folders and sorted by key within each bucket. The bucket
count grows with the table while bucket size stays constant, so a lookup reads at most one bucket
per key regardless of table size.
"""

import math

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter

from shelfrank.functions.numbers import hash_bucket
from shelfrank.sources.keys import KeySet

BUCKET_BYTES = 8 << 20

_BUCKET_COLUMN = "key_bucket"
_UNKNOWN_SIZE = 2**63 - 1


def bucket_count(total_bytes: int, bucket_bytes: int) -> int:
    return max(1, math.ceil(total_bytes / bucket_bytes))


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the size of ``df`` from optimizer statistics without executing it.

    Spark estimates a join as the product of its input sizes, so the result is capped at the total
    known input size.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    nodes = [plan, *map(leaves.apply, range(leaves.size()))]
    plan_size, *leaf_sizes = (int(str(node.stats().sizeInBytes())) for node in nodes)
    return min(plan_size, sum(size for size in leaf_sizes if size < _UNKNOWN_SIZE))


def writer(df: DataFrame, key: str | None, num_buckets: int) -> DataFrameWriter:
    """Return a writer that overwrites a folder with ``df`` split into ``num_buckets`` buckets."""
    if num_buckets == 1:
        return (df.sortWithinPartitions(key) if key else df).write.mode("overwrite")
    # Rebalance so that a skewed bucket is split across several write tasks.
    bucketed_df = (
        df.withColumn(_BUCKET_COLUMN, hash_bucket(num_buckets, key))
        .hint("rebalance", _BUCKET_COLUMN)
        .sortWithinPartitions(_BUCKET_COLUMN, key)
    )
    df_writer = bucketed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    )
    return df_writer.partitionBy(_BUCKET_COLUMN)


def load(
    reader: DataFrameReader, bucket_counts: dict[str, int], keys: KeySet | None
) -> DataFrame:
    """Read the folders in ``bucket_counts``, pruning buckets by ``keys`` before listing files."""
    paths = []
    for folder, count in bucket_counts.items():
        if keys is not None and count > 1:
            # Include the folder's metadata file so that the glob always matches; Spark skips it.
            patterns = [
                "_*.json",
                *(f"{_BUCKET_COLUMN}={bucket}" for bucket in keys.buckets(count)),
            ]
            folder = f"{folder}/{{{','.join(patterns)}}}"
        paths.append(folder)
    return reader.option("recursiveFileLookup", "true").load(paths)
