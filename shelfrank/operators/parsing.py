"""Parse the shop's text formats into typed rows, in batch or streaming queries.

Every parser keeps all input rows and adds a ``reason`` column, which is null for valid rows and
holds the rejection reason otherwise. Each line is therefore either accepted or rejected, never
both or neither.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import split_literal, to_decimal, to_integer, unpad
from shelfrank.settings import RATING_MARKER, RECENT_KEY_PREFIX, RECENT_LENGTH

RATING_COLUMNS = ("user_id", "product_id", "score", "ts")

# Field positions in "id^name^category ids^external code^image URL^categories^tags".
_PRODUCT_FIELD_COUNT = 7
_PRODUCT_TEXT_FIELD_INDEXES = {"name": 1, "image_url": 4, "categories": 5, "tags": 6}


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).drop("reason")


def filter_rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull())


def parse_product_lines(lines: DataFrame) -> DataFrame:
    """Parse the caret-delimited ``line`` into product columns."""
    fields = F.col("fields")
    text_cols = {
        name: unpad(F.get(fields, index))
        for name, index in _PRODUCT_TEXT_FIELD_INDEXES.items()
    }
    parsed = _with_columns_evaluated_once(
        lines.withColumn(
            "fields", split_literal(F.col("line"), "^", _PRODUCT_FIELD_COUNT + 1)
        ),
        is_short=F.size(fields) < _PRODUCT_FIELD_COUNT,
        product_id=to_integer(F.get(fields, 0)),
    )
    reason = F.coalesce(
        F.when(F.col("is_short"), "too_few_fields"), _first_null_reason("product_id")
    )
    return parsed.withColumns({**text_cols, "reason": reason}).drop(
        "fields", "is_short"
    )


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` (``user,product,score,epoch seconds``) into rating columns."""
    return _parse_ratings(lines, F.col("line"), ",")


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse ``message`` (``user|product|score|epoch seconds``) into rating columns."""
    return _parse_ratings(messages, F.col("message"), "|")


def parse_log_lines(logs: DataFrame, marker: str = RATING_MARKER) -> DataFrame:
    """Extract ``message``: the trimmed text of ``line`` after the first marker, up to the next."""
    parsed = _with_columns_evaluated_once(
        logs, message=unpad(F.get(split_literal(F.col("line"), marker, 3), 1))
    )
    message = F.col("message")
    reason = F.when(message.isNull(), "no_marker").when(message == "", "empty_payload")
    return parsed.withColumn("reason", reason)


def parse_recent_entries(
    recent_lists: DataFrame, length: int = RECENT_LENGTH
) -> DataFrame:
    """Parse the first ``length`` entries (``product:score``) of each user's list, one per row.

    ``pos`` is the 1-based position, newest first. Keys that do not exactly match the format used
    for lookups by user id belong to other applications and are ignored.
    """
    key = F.col("list_key")
    user_id = F.substr(key, F.lit(len(RECENT_KEY_PREFIX) + 1)).try_cast("bigint")
    entries = recent_lists.where(key == build_recent_list_key(user_id)).select(
        user_id.alias("user_id"),
        F.posexplode(F.slice("entries", 1, length)).alias("index", "raw"),
    )
    parsed = _with_columns_evaluated_once(
        entries.withColumn("fields", split_literal(F.col("raw"), ":", 3)),
        product_id=to_integer(F.get("fields", 0)),
        score=to_decimal(F.get("fields", 1)),
    )
    return parsed.select(
        "user_id",
        (F.col("index") + 1).alias("pos"),
        "product_id",
        "score",
        "raw",
        _first_null_reason("product_id", "score").alias("reason"),
    )


def build_recent_list_key(user_id: Column) -> Column:
    """Build the key for a user's list in the recent-ratings store."""
    return F.concat(F.lit(RECENT_KEY_PREFIX), user_id.cast("string"))


def _parse_ratings(df: DataFrame, text: Column, separator: str) -> DataFrame:
    fields = F.col("fields")
    parsed = _with_columns_evaluated_once(
        df.withColumn(
            "fields", split_literal(text, separator, len(RATING_COLUMNS) + 1)
        ),
        is_short=fields.isNull() | (F.size(fields) < len(RATING_COLUMNS)),
        user_id=to_integer(F.get(fields, 0)),
        product_id=to_integer(F.get(fields, 1)),
        score=to_decimal(F.get(fields, 2)),
        ts=to_integer(F.get(fields, 3)),
    )
    reason = F.coalesce(
        F.when(F.col("is_short"), "too_few_fields"), _first_null_reason(*RATING_COLUMNS)
    )
    return parsed.withColumn("reason", reason).drop("fields", "is_short")


def _first_null_reason(*column_names: str) -> Column:
    return F.coalesce(
        *[F.when(F.col(name).isNull(), f"bad_{name}") for name in column_names]
    )


def _with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator so that they are evaluated only once.

    With a plain projection, Catalyst would inline the split and regex expressions into every
    downstream filter on these columns, and each line would be parsed several times.
    """
    row_struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(row_struct)))
