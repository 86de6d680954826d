"""Join and repartitioning helpers for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import hash_bucket
from shelfrank.session import get_parallelism
from shelfrank.sources.scratch import materialize


def repartition_for_parallelism(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to use every core before a step that is expensive relative to its input size."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(get_parallelism(df), shuffle_partitions), *keys)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with few rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and
    otherwise splits the skewed partitions of ``df``. Skew handling only applies when the join has
    its own two shuffles, not when it shares a partitioning with an adjacent aggregation or window.
    Recomputing the keys before and after the join prevents that sharing.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    recomputed_keys = {key: F.greatest(key, key) for key in keys}
    joined = df.withColumns(recomputed_keys).join(
        lookup.withColumns(recomputed_keys), keys, how
    )
    return joined.withColumns(recomputed_keys)


def find_skewed_keys(
    df: DataFrame, keys: Sequence[str], rows_per_piece: int
) -> DataFrame:
    """Return the keys with more than ``rows_per_piece`` rows and their salt counts (``pieces``).

    The result is materialized so that Spark knows its size and broadcasts it only if it is small.
    """
    return materialize(
        df.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_piece).cast("int").alias("pieces"))
        .where(F.col("pieces") > 1)
    )


def with_salt_counts(
    df: DataFrame, skewed_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the salt count (``pieces``) from ``find_skewed_keys``, defaulting to 1 for other keys."""
    return df.join(skewed_keys, list(keys), "left").fillna(1, ["pieces"])


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_piece: int = 512
) -> DataFrame:
    """Inner join two DataFrames whose join keys may be skewed on both sides.

    Such a key can produce a huge output from an input too small for AQE to detect as skewed. Each
    side therefore salts its skewed keys and replicates its rows for every salt of the other side.
    Neither side is broadcast, as that would concentrate the work in a few scan tasks.
    """
    skewed_keys = {
        "left_piece": find_skewed_keys(left, keys, rows_per_piece),
        "right_piece": find_skewed_keys(right, keys, rows_per_piece),
    }

    def add_salt_columns(
        df: DataFrame, own_salt_col: str, other_salt_col: str
    ) -> DataFrame:
        hashed_salt = hash_bucket(F.col("pieces"), *df.columns)
        all_salts = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
        for salt_col, salt in (
            (own_salt_col, hashed_salt),
            (other_salt_col, all_salts),
        ):
            df = (
                with_salt_counts(df, skewed_keys[salt_col], keys)
                .withColumn(salt_col, salt)
                .drop("pieces")
            )
        return df

    salted_keys = [*keys, *skewed_keys]
    left = repartition_for_parallelism(
        add_salt_columns(left, "left_piece", "right_piece"), *salted_keys
    ).hint("merge")
    return left.join(
        add_salt_columns(right, "right_piece", "left_piece"), salted_keys
    ).drop(*skewed_keys)
