"""Shared streaming utilities: triggers, checkpoints and exactly-once batch processing."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfrank.operators.parsing import (
    filter_valid_rows,
    parse_messages,
    filter_rejected_rows,
)
from shelfrank.session import cached, run_concurrently
from shelfrank.settings import BATCH_INTERVAL
from shelfrank.sources import files
from shelfrank.sources.scratch import materialize, scratch_scope
from shelfrank.sources.streams import Channel, KafkaTopic
from shelfrank.sources.table import Table
from shelfrank.sources.versions import BatchId
from shelfrank.sources.warehouse import Warehouse
from shelfrank.tables import RATING_MESSAGES

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, BatchId], None]

_POLL_SECONDS = 0.5


@dataclass(frozen=True)
class TriggerSettings:
    """Trigger a batch every ``interval`` or, with ``drain``, process available data and stop."""

    interval: str = BATCH_INTERVAL
    drain: bool = False

    def seconds(self) -> Column:
        """Return the trigger interval in seconds."""
        interval_end = F.timestamp_seconds(F.lit(0)) + F.lit(self.interval).cast(
            "interval"
        )
        return interval_end.cast("double")

    def start(self, *writers: DataStreamWriter) -> list[StreamingQuery]:
        trigger_options = (
            {"availableNow": True} if self.drain else {"processingTime": self.interval}
        )
        with stopped_on_error() as queries:
            for writer in writers:
                queries.append(writer.trigger(**trigger_options).start())
            if self.drain:
                for query in queries:
                    query.awaitTermination()
        return queries


DRAIN_TRIGGER = TriggerSettings(drain=True)


@contextmanager
def stopped_on_error() -> Iterator[list[StreamingQuery]]:
    """Yield a list for registering queries, and stop them all if the block raises."""
    queries: list[StreamingQuery] = []
    try:
        yield queries
    except BaseException:
        for query in queries:
            query.stop()
        raise


def start_all(*start_fns: Callable[[], list[StreamingQuery]]) -> list[StreamingQuery]:
    """Start the jobs in order. If one fails to start, stop those already running."""
    with stopped_on_error() as queries:
        for start_fn in start_fns:
            queries.extend(start_fn())
    return queries


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with stopped_on_error() as active_queries:
        active_queries.extend(queries)
        while active_queries:
            time.sleep(_POLL_SECONDS)
            for terminated_query in [
                query for query in active_queries if not query.isActive
            ]:
                terminated_query.awaitTermination()
                active_queries.remove(terminated_query)


def build_batch_writer(
    stream_df: DataFrame, target: Warehouse, job_name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its idempotency key to ``handler``.

    The key includes the query ID from Spark's checkpoint, so a batch replayed after a failure is
    detected, while batch 0 of a new checkpoint is not mistaken for a replay.
    """
    checkpoint_dir = target.progress_folder(job_name)

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        start_time = time.monotonic()
        query_id = files.read_json(target.spark, f"{checkpoint_dir}/metadata")["id"]
        with scratch_scope(target.spark):
            handler(batch_df, BatchId(f"{job_name}/{query_id}", batch_number))
        logger.info(
            "%s: batch %d took %.1f s",
            job_name,
            batch_number,
            time.monotonic() - start_time,
        )

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def build_update_writer(
    aggregates_df: DataFrame, target: Warehouse, job_name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that passes each batch's updated aggregate rows to ``handler``.

    Spark updates its state store by computing those rows, so they are materialized exactly once,
    even for a replayed batch that the target tables will skip.
    """

    def process_batch(updates_df: DataFrame, batch_id: BatchId) -> None:
        handler(materialize(updates_df), batch_id)

    return build_batch_writer(
        aggregates_df, target, job_name, process_batch
    ).outputMode("update")


def build_event_writer(
    source: Channel, target: Warehouse, job_name: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that passes valid messages to ``handler`` and quarantines malformed ones.

    The handler receives ``msg_no, received_at, user_id, product_id, score, ts``.
    """
    quarantine_table = get_quarantine_table(job_name)

    def route_messages(parsed_df: DataFrame, batch_id: BatchId) -> None:
        if isinstance(source, KafkaTopic):
            # Deduplicating resent records is stateful, so every batch must be fully computed.
            parsed_df = materialize(parsed_df)
        with cached(parsed_df):
            run_concurrently(
                target.spark,
                [
                    lambda: handler(
                        filter_valid_rows(parsed_df).drop("message"), batch_id
                    ),
                    lambda: target.upsert(
                        quarantine_table, filter_rejected_rows(parsed_df), batch_id
                    ),
                ],
            )

    messages_df = source.read(target.spark, RATING_MESSAGES)
    return build_batch_writer(
        parse_messages(messages_df), target, job_name, route_messages
    )


def get_quarantine_table(job_name: str) -> Table:
    """Return the quarantine table for messages that a job could not parse."""
    return Table(
        f"{job_name}_quarantine",
        f"{RATING_MESSAGES.ddl}, reason string",
        versioned=True,
    )
