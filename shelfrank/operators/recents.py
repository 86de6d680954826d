"""Users' latest ratings, as rows ``user_id, pos, product_id, score`` with ``pos`` 1 the newest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.operators.parsing import (
    filter_valid_rows,
    parse_recent_entries,
    build_recent_list_key,
)
from shelfrank.operators.ranking import collect_in_order, top_per_group
from shelfrank.operators.ratings import filter_trainable
from shelfrank.settings import RECENT_LENGTH


def from_lists(recent_lists: DataFrame, length: int = RECENT_LENGTH) -> DataFrame:
    """Parse the first ``length`` entries per list in the key-value dump, dropping malformed ones."""
    return filter_valid_rows(parse_recent_entries(recent_lists, length)).drop("raw")


def from_history(ratings: DataFrame, length: int = RECENT_LENGTH) -> DataFrame:
    """Return each user's latest trainable ratings with their ``ts``. Null timestamps sort last."""
    sort_order = [F.desc_nulls_last("ts"), "product_id", "score"]
    latest = top_per_group(filter_trainable(ratings), ["user_id"], sort_order, length)
    return latest.select("user_id", "pos", "product_id", "score", "ts")


def to_lists(recents: DataFrame) -> DataFrame:
    """Convert to the key-value store format: ``list_key`` and ``entries`` of ``product:score``."""
    entries = collect_in_order(F.concat_ws(":", "product_id", "score").alias("text"))
    lists = recents.groupBy("user_id").agg(entries.text.alias("entries"))
    return lists.select(
        build_recent_list_key(F.col("user_id")).alias("list_key"), "entries"
    )


def prepend_events(
    recents: DataFrame, events: DataFrame, length: int = RECENT_LENGTH
) -> DataFrame:
    """Prepend events to each user's list in ``msg_no`` order, keeping up to ``length`` entries.

    The result includes ``msg_no``, which is null for entries that did not come from the stream. It
    can be passed back in with more events, even if they arrive out of order.
    """
    events = events.select("user_id", "product_id", "score", "msg_no")
    entries = recents.withColumnRenamed("pos", "old_pos")
    entries = entries.unionByName(events, allowMissingColumns=True)
    latest = top_per_group(
        entries, ["user_id"], [F.desc_nulls_last("msg_no"), "old_pos"], length
    )
    return latest.select("user_id", "pos", "product_id", "score", "msg_no")
