"""Column expressions for scores and hashes."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.settings import ORDER_DECIMALS


def is_finite(value: Column) -> Column:
    """Return false for infinities and NaN (which Spark sorts above all numbers); null for null."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value)


def round_for_ordering(column: str) -> Column:
    """Round a computed score so floating-point noise does not affect the sort order.

    Spark's ``round`` does the same via a decimal string, which is too slow for a sort key. Values
    too large to represent that many decimal places are returned unchanged.
    """
    score, scale = F.col(column), 10.0**ORDER_DECIMALS
    return F.when(
        F.abs(score) < 2**53 / scale, F.rint(score * scale) / scale
    ).otherwise(score)


def hash_bucket(buckets: Column | int, *values: Column | str) -> Column:
    """Hash the values to a bucket from 0 to ``buckets - 1`` that is stable across task retries."""
    return F.pmod(F.xxhash64(*values), F.lit(buckets)).cast("int")


def deterministic_uniform(seed: int, *values: Column | str) -> Column:
    """Hash the seed and values uniformly into [0, 1), independent of partitioning and row order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *values), 11) / float(1 << 53)
