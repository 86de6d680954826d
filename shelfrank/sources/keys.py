"""Filter large tables by a set of lookup keys."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import hash_bucket
from shelfrank.operators.joins import lookup_join

# Maximum key counts for predicate pushdown and for a broadcast join, respectively.
MAX_LISTED_KEYS = 1_000
MAX_BROADCAST_KEYS = 2_000_000


class KeySet:
    """Keys from one DataFrame column, reusable as a filter on any number of tables.

    Bucket pruning applies regardless of the key count (see ``layout``). Within the matching
    buckets, small key sets are pushed down to the scan, medium ones are broadcast to avoid
    shuffling the table, and large ones use a regular semi join. The keys are counted to choose a
    strategy, unless ``at_most`` gives an upper bound on the row count.
    """

    def __init__(self, df: DataFrame, column: str, at_most: int | None = None) -> None:
        self._is_text = dict(df.dtypes)[column] == "string"
        key = F.col(column).cast("string" if self._is_text else "bigint")
        self._keys = df.select(key.alias("key")).dropna()
        self._rows = self._keys.count() if at_most is None else at_most
        can_push_down = self._rows <= MAX_LISTED_KEYS
        self._listed = (
            {key for (key,) in self._keys.collect()} if can_push_down else None
        )

    def with_prefix(self, prefix: str) -> "KeySet":
        """Return a string key set with ``prefix`` prepended to each key."""
        prefixed_key = F.concat(F.lit(prefix), F.col("key").cast("string")).alias("key")
        return KeySet(self._keys.select(prefixed_key), "key", self._rows)

    def restrict(self, df: DataFrame, column: str) -> DataFrame:
        """Filter ``df`` to rows whose ``column`` value is in the key set."""
        if self._listed is not None and self._is_text:
            return df.where(F.col(column).isin(sorted(self._listed)))
        if self._listed is not None:
            return df.where(_isin_integers(column, self._listed))
        keys_df = self._keys.toDF(column)
        keys_df = (
            F.broadcast(keys_df)
            if self._rows <= MAX_BROADCAST_KEYS
            else keys_df.distinct()
        )
        return lookup_join(df, keys_df, column, "left_semi").select(*df.columns)

    def buckets(self, count: int) -> list[int]:
        """Return the sorted bucket ids that the keys hash to, given ``count`` buckets."""
        bucket_rows = self._keys.select(hash_bucket(count, "key")).distinct().collect()
        return sorted(bucket for (bucket,) in bucket_rows)


def _isin_integers(column: str, values: Iterable[int]) -> Column:
    """Build an integer ``isin`` predicate with one JVM call instead of one call per value."""
    in_list = ", ".join(f"{value:d}" for value in sorted(values))
    return F.expr(f"`{column}` IN ({in_list})") if in_list else F.lit(False)
