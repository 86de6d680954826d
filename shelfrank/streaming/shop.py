"""Streaming updates to the shop's ratings, recent lists and recommendation documents."""

import time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.operators import recents
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ratings import PAIR_KEY
from shelfrank.plans.documents import append_ratings, read_collection
from shelfrank.session import run_concurrently, create_local_df
from shelfrank.settings import OnlineSettings
from shelfrank.sources.documents import DocumentStore
from shelfrank.sources.keys import KeySet
from shelfrank.sources.scratch import materialize
from shelfrank.sources.streams import Channel
from shelfrank.sources.table import Table
from shelfrank.sources.versions import BatchId
from shelfrank.sources.warehouse import Warehouse
from shelfrank.streaming import ingest
from shelfrank.streaming.ingest import LIVE_RATINGS, LIVE_RECENTS
from shelfrank.streaming.logs import forwarded_folder, start_log_filter
from shelfrank.streaming.online import OnlineJob, online_lists
from shelfrank.streaming.runner import TriggerSettings, start_all
from shelfrank.tables import RECENT_LISTS

# Snapshot of the recent lists before the stream started. Streamed ratings are prepended to these.
EARLIER_RECENTS = Table(
    "earlier_recents",
    "user_id bigint, pos int, product_id bigint, score double",
    "user_id",
    versioned=True,
)
BATCH_TIMES = Table(
    "batch_times",
    "batch_no bigint, events bigint, seconds double, interval_seconds double",
    versioned=True,
)


def start_live_shop(
    log_source: Channel,
    documents: DocumentStore,
    offline_store: Warehouse,
    target: Warehouse,
    trigger: TriggerSettings = TriggerSettings(),
    rules: OnlineSettings = OnlineSettings(),
) -> list[StreamingQuery]:
    """Update the shop's ``documents`` and the target's recent lists from logged ratings.

    Similarity lists and the initial recent lists are read from ``offline_store``.
    """
    message_channel = forwarded_folder(target)
    job = LiveShopJob(offline_store, target, documents, rules, trigger)
    ingest.create_live_ratings(
        read_collection(target.spark, documents, "Rating"), target
    )
    target.create(
        EARLIER_RECENTS,
        recents.from_lists(offline_store.read(RECENT_LISTS), rules.recents),
    )
    ingest.create_live_recents(target.read(EARLIER_RECENTS), target)
    return start_all(
        lambda: start_log_filter(log_source, message_channel, target, trigger),
        lambda: job.start(message_channel, trigger),
    )


class LiveShopJob(OnlineJob):
    """Scores recommendations using stored and streamed data as of the triggering rating.

    The rating collection is mirrored in a table bucketed by user, where streamed ratings retain
    their offsets. All other output is derived from a user's rows in that table, so duplicate
    ratings, replayed batches and out-of-order batches do not change the result.
    """

    name = "live_shop"

    def __init__(
        self,
        offline_store: Warehouse,
        target: Warehouse,
        documents: DocumentStore,
        rules: OnlineSettings,
        trigger: TriggerSettings,
    ) -> None:
        super().__init__(offline_store, target, rules=rules, documents=documents)
        self._pace = trigger

    def process(self, events_df: DataFrame, batch_id: BatchId) -> None:
        start_time = time.monotonic()
        target = self._target
        event_count = events_df.count()
        # Write the collection first: once the ratings are mirrored, a replay finds no new rows.
        new_df = materialize(ingest.new_ratings(target, events_df))
        append_ratings(
            self._documents, new_df.where(F.col("is_stored").isNull()), batch_id
        )
        target.upsert(LIVE_RATINGS, new_df, batch_id)

        batch_user_keys = KeySet(events_df, "user_id", at_most=event_count)
        streamed_df = materialize(
            target.read(LIVE_RATINGS, batch_user_keys).dropna(subset="msg_no")
        )
        accepted_df = streamed_df.join(
            events_df.select("msg_no"), "msg_no", "left_semi"
        )
        user_keys = KeySet(materialize(accepted_df), "user_id", at_most=event_count)
        streamed_df = user_keys.restrict(streamed_df, "user_id")
        recents_df = recents.prepend_events(
            target.read(EARLIER_RECENTS, user_keys), streamed_df, self._rules.recents
        )
        run_concurrently(
            target.spark,
            [
                partial(super().process, streamed_df, batch_id),
                partial(
                    target.upsert,
                    LIVE_RECENTS,
                    ingest.nest_recents(recents_df),
                    batch_id,
                ),
            ],
        )
        metrics = (batch_id.number, event_count, time.monotonic() - start_time, None)
        metrics_df = create_local_df(target.spark, [metrics], BATCH_TIMES.ddl)
        target.upsert(
            BATCH_TIMES,
            metrics_df.withColumn("interval_seconds", self._pace.seconds()),
            batch_id,
        )

    def _decide(
        self, events_df: DataFrame, user_keys: KeySet, batch_id: BatchId
    ) -> DataFrame:
        """Null the counters to avoid double counting: the input is each user's full history."""
        null_counters = dict.fromkeys(
            ("applied", "skipped"), F.lit(None).cast("bigint")
        )
        return (
            super()._decide(events_df, user_keys, batch_id).withColumns(null_counters)
        )

    def _knowledge(
        self, triggering_events_df: DataFrame, user_keys: KeySet
    ) -> tuple[DataFrame, DataFrame]:
        cutoffs_df = triggering_events_df.selectExpr("user_id", "msg_no AS deciding_no")
        history_df = lookup_join(
            self._target.read(LIVE_RATINGS, user_keys), cutoffs_df, "user_id"
        )
        history_df = materialize(
            history_df.where("msg_no IS NULL OR msg_no <= deciding_no")
        )
        initial_recents_df = self._target.read(EARLIER_RECENTS, user_keys)
        recents_df = recents.prepend_events(
            initial_recents_df, history_df.dropna(subset="msg_no"), self._rules.recents
        )
        return recents_df, history_df.select(*PAIR_KEY)


def read_shop_users(documents: DocumentStore, target: Warehouse) -> DataFrame:
    """Return ``user_id, rating_count, recents, recs, log_no`` for every user in the stores."""
    ratings_df = read_collection(target.spark, documents, "Rating").dropna(
        subset="user_id"
    )
    users_df = (
        ratings_df.groupBy("user_id")
        .count()
        .join(target.read(LIVE_RECENTS), "user_id", "full")
        .join(read_collection(target.spark, documents, "StreamRecs"), "user_id", "full")
        .join(online_lists(target).select("user_id", "msg_no"), "user_id", "left")
    )
    entries = F.transform("entries", lambda entry: entry.dropFields("msg_no"))
    return users_df.select(
        "user_id",
        F.zeroifnull("count").alias("rating_count"),
        F.coalesce(entries, F.array()).alias("recents"),
        "recs",
        F.col("msg_no").alias("log_no"),
    )
