"""Popularity metrics updated incrementally from the rating stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR, period_start
from shelfrank.operators import heavy_hitters
from shelfrank.operators.parsing import RATING_COLUMNS
from shelfrank.operators.ranking import collect_in_order, top_per_group
from shelfrank.operators.statistics import monthly_totals
from shelfrank.plans.statistics import RATING_TOTALS, start_totals
from shelfrank.session import cached
from shelfrank.settings import LIST_LENGTH
from shelfrank.sources.keys import KeySet
from shelfrank.sources.scratch import materialize
from shelfrank.sources.streams import Channel
from shelfrank.sources.table import Table, merge_by_latest, merge_by_sum
from shelfrank.sources.versions import BatchId
from shelfrank.sources.warehouse import Warehouse
from shelfrank.streaming.ingest import RATING_EVENTS
from shelfrank.streaming.runner import TriggerSettings, build_event_writer
from shelfrank.tables import RATING_DDL, RATINGS

# In seconds: the trending window duration, its slide interval, and how far event time may lag or
# lead arrival time.
WINDOW_LENGTH = SECONDS_PER_DAY
WINDOW_SLIDE = 6 * SECONDS_PER_HOUR
MAX_LATENESS = SECONDS_PER_DAY
MAX_CLOCK_LEAD = 300

TRENDING = Table(
    "trending",
    "window_start bigint, "
    "products array<struct<product_id: bigint, rating_count: bigint, avg_score: double>>",
    "window_start",
    versioned=True,
    merge=merge_by_latest("window_start"),
)
_WINDOW_TOTALS_KEY = ("window_start", "product_id")
WINDOW_TOTALS = Table(
    "window_totals",
    "window_start bigint, product_id bigint, rating_count bigint, score_sum double",
    "window_start",
    versioned=True,
    merge=merge_by_sum(*_WINDOW_TOTALS_KEY),
)
COUNTED_RATINGS = Table("counted_ratings", RATING_DDL, "ts", versioned=True)
UNTIMELY_EVENTS = Table("untimely_events", RATING_EVENTS.ddl, versioned=True)
HEAVY_HITTERS_SUMMARY = Table(
    "heavy_summary", heavy_hitters.SUMMARY_DDL, versioned=True
)


def start_running_totals(
    source: Channel,
    offline_store: Warehouse,
    target: Warehouse,
    trigger: TriggerSettings = TriggerSettings(),
) -> list[StreamingQuery]:
    """Add every streamed rating to the historical totals, regardless of lateness."""
    start_totals(offline_store.read(RATINGS), target)

    def update_totals(events_df: DataFrame, batch_id: BatchId) -> None:
        target.upsert(RATING_TOTALS, monthly_totals(events_df), batch_id)

    return trigger.start(
        build_event_writer(source, target, "running_totals", update_totals)
    )


def is_on_time() -> Column:
    """Check that event time is within tolerance of arrival time, independent of batching."""
    arrival_ts = F.unix_seconds("received_at")
    return F.col("ts").between(arrival_ts - MAX_LATENESS, arrival_ts + MAX_CLOCK_LEAD)


def start_trending(
    source: Channel,
    target: Warehouse,
    trigger: TriggerSettings = TriggerSettings(),
    top_n: int = LIST_LENGTH,
) -> list[StreamingQuery]:
    """Maintain the most rated products for each sliding event-time window.

    Ratings that fail ``is_on_time`` go to a side table. The job uses tables instead of streaming
    state for counted ratings and totals, and each batch reads only its own timestamps and windows.
    Batches can therefore arrive in any order, and duplicates are detected however late they are.
    """

    def assign_windows(ratings_df: DataFrame) -> DataFrame:
        last_start = period_start(F.col("ts"), WINDOW_SLIDE)
        window_starts = F.sequence(
            last_start - WINDOW_LENGTH + WINDOW_SLIDE, last_start, F.lit(WINDOW_SLIDE)
        )
        return ratings_df.withColumn("window_start", F.explode(window_starts))

    def update_trending(events_df: DataFrame, batch_id: BatchId) -> None:
        target.upsert(UNTIMELY_EVENTS, events_df.where(~is_on_time()), batch_id)
        on_time_df = materialize(
            events_df.where(is_on_time()).select(*RATING_COLUMNS).distinct()
        )
        counted_df = target.read(COUNTED_RATINGS, KeySet(on_time_df, "ts"))
        new_df = materialize(
            on_time_df.join(counted_df, list(RATING_COLUMNS), "left_anti")
        )
        agg_exprs = F.count("*").alias("rating_count"), F.sum("score").alias(
            "score_sum"
        )
        # Write totals first: once the ratings are marked as counted, a replay finds no new rows.
        target.upsert(
            WINDOW_TOTALS,
            assign_windows(new_df).groupBy(*_WINDOW_TOTALS_KEY).agg(*agg_exprs),
            batch_id,
        )
        target.upsert(COUNTED_RATINGS, new_df, batch_id)

        totals_df = target.read(
            WINDOW_TOTALS, KeySet(assign_windows(on_time_df), "window_start")
        )
        order_by = [F.desc("rating_count"), "product_id"]
        top_by_window = top_per_group(
            totals_df, ["window_start"], order_by, top_n
        ).groupBy("window_start")
        avg_score = (F.col("score_sum") / F.col("rating_count")).alias("avg_score")
        products = collect_in_order("product_id", "rating_count", avg_score).alias(
            "products"
        )
        target.upsert(TRENDING, top_by_window.agg(products), batch_id)

    for table in (TRENDING, COUNTED_RATINGS):
        target.create(table)
    return trigger.start(
        build_event_writer(source, target, "trending", update_trending)
    )


def start_heavy_hitters(
    source: Channel,
    target: Warehouse,
    trigger: TriggerSettings = TriggerSettings(),
    counters: int = heavy_hitters.NUM_COUNTERS,
) -> list[StreamingQuery]:
    """Maintain a fixed-size heavy hitters summary of the most rated products."""

    def update_heavy_hitters(events_df: DataFrame, batch_id: BatchId) -> None:
        with cached(events_df.groupBy("product_id").count()) as counts_df:
            summary_df = heavy_hitters.update_summary(
                target.read(HEAVY_HITTERS_SUMMARY), counts_df, counters
            )
            target.write(HEAVY_HITTERS_SUMMARY, summary_df, batch_id)

    target.create(HEAVY_HITTERS_SUMMARY)
    return trigger.start(
        build_event_writer(source, target, "heavy_products", update_heavy_hitters)
    )
