"""Detect bot-like bursts of ratings from individual accounts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.times import period_start
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.parsing import RATING_COLUMNS
from shelfrank.sources.keys import KeySet
from shelfrank.sources.scratch import materialize
from shelfrank.sources.streams import Channel
from shelfrank.sources.table import Table, merge_by_latest
from shelfrank.sources.versions import BatchId
from shelfrank.sources.warehouse import Warehouse
from shelfrank.streaming.popularity import is_on_time
from shelfrank.streaming.runner import TriggerSettings, build_event_writer
from shelfrank.tables import RATING_DDL

ON_TIME_RATINGS = Table("timely_ratings", RATING_DDL, "user_id", versioned=True)
# Ratings to exclude from statistics and training.
BURST_RATINGS = Table("burst_ratings", RATING_DDL, "user_id", versioned=True)
BURSTS = Table(
    "bursts",
    "user_id bigint, bursts array<struct<first_ts: bigint, last_ts: bigint, "
    "rating_count: bigint, products: bigint, avg_score: double>>",
    "user_id",
    versioned=True,
    merge=merge_by_latest("user_id"),
)


@dataclass(frozen=True)
class BurstSettings:
    """A burst is at least ``size`` ratings, each within ``gap`` seconds of the previous one."""

    gap: int = 30
    size: int = 20


def start_burst_detection(
    source: Channel,
    target: Warehouse,
    trigger: TriggerSettings = TriggerSettings(),
    settings: BurstSettings = BurstSettings(),
) -> list[StreamingQuery]:
    """Detect each user's bursts in deduplicated on-time ratings and store them with their ratings.

    Each batch recomputes its users' bursts from the stored ratings, so a late rating can merge
    two sessions and the result is independent of batch order.
    """

    def append_new_ratings(
        table: Table, ratings_df: DataFrame, user_keys: KeySet, batch_id: BatchId
    ) -> None:
        new_df = ratings_df.join(
            target.read(table, user_keys), list(RATING_COLUMNS), "left_anti"
        )
        target.upsert(table, new_df, batch_id)

    def detect_bursts(events_df: DataFrame, batch_id: BatchId) -> None:
        on_time_df = events_df.where(is_on_time()).select(*RATING_COLUMNS)
        user_keys = KeySet(on_time_df, "user_id")
        append_new_ratings(ON_TIME_RATINGS, on_time_df.distinct(), user_keys, batch_id)
        burst_ratings_df = materialize(
            find_burst_ratings(target.read(ON_TIME_RATINGS, user_keys), settings)
        )
        append_new_ratings(BURST_RATINGS, burst_ratings_df, user_keys, batch_id)
        bursts_df = burst_ratings_df.groupBy("user_id", "first_ts").agg(
            F.max("ts").alias("last_ts"),
            F.count("*").alias("rating_count"),
            F.count_distinct("product_id").alias("products"),
            F.avg("score").alias("avg_score"),
        )
        sorted_bursts = F.sort_array(
            F.collect_list(F.struct(*bursts_df.columns[1:]))
        ).alias("bursts")
        target.upsert(BURSTS, bursts_df.groupBy("user_id").agg(sorted_bursts), batch_id)

    for table in (ON_TIME_RATINGS, BURST_RATINGS, BURSTS):
        target.create(table)
    return trigger.start(build_event_writer(source, target, "bursts", detect_bursts))


def find_burst_ratings(
    ratings_df: DataFrame, settings: BurstSettings = BurstSettings()
) -> DataFrame:
    """Return the ratings that belong to a burst, each with its burst's ``first_ts``.

    Ratings in the same gap-sized time bucket always belong to the same session. Only the buckets
    are sorted, so the sort size per user is bounded by the time span, regardless of rating volume.
    """
    bucketed_df = ratings_df.withColumn(
        "cell", period_start(F.col("ts"), settings.gap + 1)
    )
    bucket_stats_df = bucketed_df.groupBy("user_id", "cell").agg(
        F.min("ts").alias("opens"),
        F.max("ts").alias("closes"),
        F.count("*").alias("ratings"),
    )
    user_window = Window.partitionBy("user_id").orderBy("cell")
    is_same_session = (
        F.col("opens") - F.lag("closes").over(user_window) <= settings.gap
    ).eqNullSafe(True)
    burst_buckets_df = (
        bucket_stats_df.withColumn("begins", F.when(~is_same_session, F.col("opens")))
        .withColumn("first_ts", F.max("begins").over(user_window))
        .withColumn(
            "run", F.sum("ratings").over(Window.partitionBy("user_id", "first_ts"))
        )
        .where(F.col("run") >= settings.size)
    )
    return lookup_join(bucketed_df, burst_buckets_df, ["user_id", "cell"]).select(
        *ratings_df.columns, "first_ts"
    )


def read_bursts(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(BURSTS).select("user_id", F.inline("bursts"))
