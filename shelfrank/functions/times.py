"""Date and time expressions that are independent of the session and system time zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# The last second of the year 9999. Larger values are usually milliseconds.
MAX_EPOCH_SECOND = 253_402_300_799


def is_valid_ts(ts: Column) -> Column:
    return ts.between(0, MAX_EPOCH_SECOND)


def period_start(seconds: Column, period_seconds: int) -> Column:
    """Round ``seconds`` down to a multiple of ``period_seconds``."""
    return seconds - F.pmod(seconds, F.lit(period_seconds))


def utc_date(seconds: Column) -> Column:
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def yearmonth(ts: Column) -> Column:
    """Convert epoch seconds to ``year * 100 + month`` in UTC; null if missing or out of range."""
    day = utc_date(F.when(is_valid_ts(ts), ts))
    return F.year(day) * 100 + F.month(day)


def next_yearmonth(month: Column) -> Column:
    return F.when(month % 100 == 12, month + 100 - 11).otherwise(month + 1)
