"""Tests for streaming jobs across multiple micro-batches, including crash recovery."""

from collections import Counter
from collections.abc import Callable
from datetime import UTC, datetime
from itertools import permutations

import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F
from shelfrank.operators.heavy_hitters import get_frequent_products
from shelfrank.operators.parsing import filter_rejected_rows
from shelfrank.operators.ranking import unnest_lists
from shelfrank.operators.similar_lists import flatten
from shelfrank.plans.models import load_product_vectors
from shelfrank.queries import sql, streams
from shelfrank.session import create_local_df
from shelfrank.sources import versions
from shelfrank.sources.streams import (
    FolderChannel,
    KafkaTopic,
    from_kafka_records,
    parse_channel,
    to_kafka_records,
)
from shelfrank.sources.warehouse import Warehouse
from shelfrank.streaming import bursts, model_tracking, popularity
from shelfrank.streaming.runner import (
    DRAIN_TRIGGER,
    TriggerSettings,
    build_batch_writer,
    await_all,
)
from shelfrank.tables import APP_LOGS, RATING_MESSAGES
from tests.brute_force import (
    assert_same_vectors,
    refit,
    to_rating_triples,
    collect_vectors,
)
from tests.compare import assert_matches_sql, assert_same_rows
from tests.feed import MicroBatchFeed, simulate_crash_before_commit
from tests.shop import write_tables

FAST_PACE = TriggerSettings(interval="100 milliseconds")
BATCH_ORDERS = [
    order if order == (2, 0, 1) else pytest.param(order, marks=pytest.mark.slow)
    for order in permutations(range(3))
]


@pytest.fixture(autouse=True)
def early_merging(monkeypatch):
    """Lower the slot limit so that three batches are enough to trigger table compaction."""
    monkeypatch.setattr(versions, "MAX_LIVE_SLOTS", 2)


@pytest.fixture
def messages(odd_shop, tmp_path) -> MicroBatchFeed:
    return MicroBatchFeed(odd_shop.location(RATING_MESSAGES), tmp_path / "messages")


@pytest.fixture
def log_lines(odd_shop, tmp_path) -> MicroBatchFeed:
    return MicroBatchFeed(odd_shop.location(APP_LOGS), tmp_path / "logs")


def run_with_crash(
    feed: MicroBatchFeed,
    target: Warehouse,
    start: Callable[[FolderChannel], object],
    order: tuple = (0, 1, 2),
) -> None:
    """Run the first batch, simulate a crash before its checkpoint commit, then restart on all batches."""
    feed.deliver(order[0])
    start(feed.channel)
    simulate_crash_before_commit(target)
    feed.deliver(*order[1:])
    start(feed.channel)


def test_trending_counts_all_on_time_ratings_without_streaming_state(
    odd_shop, messages, target
):
    def start_stream(source):
        (query,) = popularity.start_trending(source, target, DRAIN_TRIGGER)
        assert query.lastProgress.stateOperators == []

    run_with_crash(messages, target, start_stream, order=(2, 0, 1))
    entries_df = unnest_lists(target.read(popularity.TRENDING), "products")
    assert_matches_sql(entries_df, streams.STREAM_TRENDING_WINDOWS_SQL, odd_shop.root)
    is_on_time = f"ts - {sql.ARRIVAL_TS} BETWEEN -86400 AND 300"
    quarantined_sql = f"SELECT msg_no FROM {sql.EVENTS} WHERE NOT {is_on_time}"
    quarantined_df = target.read(popularity.UNTIMELY_EVENTS).select("msg_no")
    assert assert_matches_sql(quarantined_df, quarantined_sql, odd_shop.root) > 0


def test_heavy_hitter_estimates_stay_within_error_bounds(odd_shop, messages, target):
    def start_stream(source):
        popularity.start_heavy_hitters(source, target, DRAIN_TRIGGER, counters=20)

    run_with_crash(messages, target, start_stream)
    exact_counts = Counter(
        product_id for _, product_id, _ in to_rating_triples(odd_shop.events())
    )
    (heavy_hitter,) = get_frequent_products(
        target.read(popularity.HEAVY_HITTERS_SUMMARY), min_share=0.1
    ).collect()
    ((product_id, count),) = exact_counts.most_common(1)
    assert (heavy_hitter.product_id, heavy_hitter.total_messages) == (
        product_id,
        exact_counts.total(),
    )
    assert 0 < count - heavy_hitter.estimate <= exact_counts.total() / 20


def test_heavy_hitters_approximate_exact_counts_on_sample_stream(spark, sample_shop):
    exact_counts = Counter(
        product_id for _, product_id, _ in to_rating_triples(sample_shop.events())
    )
    error_bound = exact_counts.total() / 1_000
    rows = streams.stream_heavy_products(spark, sample_shop.root).collect()
    assert {row.product_id for row in rows} >= {
        key for key in exact_counts if exact_counts[key] >= 2 * error_bound
    }
    for product_id, estimate, _ in rows:
        assert (
            exact_counts[product_id]
            >= error_bound
            >= abs(estimate - exact_counts[product_id])
        )


def test_daily_model_error_is_aggregated_across_batches(odd_shop, messages, target):
    def start_stream(source):
        model_tracking.start_error_tracking(source, odd_shop, target, DRAIN_TRIGGER)

    run_with_crash(messages, target, start_stream)
    daily_errors_df = model_tracking.read_daily_errors(target)
    assert_matches_sql(daily_errors_df, streams.STREAM_MODEL_ERROR_SQL, odd_shop.root)


def test_user_fold_in_fits_stored_and_streamed_ratings(
    spark, odd_shop, messages, target
):
    def start_stream(source):
        model_tracking.start_user_fold_in(source, odd_shop, target, DRAIN_TRIGGER)

    run_with_crash(messages, target, start_stream)
    product_vectors = collect_vectors(load_product_vectors(odd_shop))
    streamed_ratings = to_rating_triples(odd_shop.events())
    active_user_ids = {
        user_id
        for user_id, product_id, _ in streamed_ratings
        if product_id in product_vectors
    }
    ratings = streamed_ratings + to_rating_triples(odd_shop.ratings())
    ratings = [
        row
        for row in ratings
        if row[0] in active_user_ids and row[1] in product_vectors
    ]
    incremental_df = target.read(model_tracking.LIVE_USER_FACTORS)
    for result_df in (
        incremental_df,
        streams.stream_fold_in_users(spark, odd_shop.root),
    ):
        assert_same_vectors(
            collect_vectors(result_df, "user_id"), refit(ratings, product_vectors)
        )
        assert_same_rows(
            result_df.drop("features"), Counter(row[0] for row in ratings).items()
        )


def test_late_rating_merges_two_sessions_into_one_burst(tmp_path, target):
    received_at = datetime.fromtimestamp(200, UTC)
    event_times = [0, 30, 30, 90, 100, 110, 60, 141, 501]
    rows = [
        (n, received_at, f"7|{n % 3}|{n % 2 + 1}|{ts}")
        for n, ts in enumerate(event_times)
    ]
    write_tables(tmp_path, {"rating_messages": rows})
    feed = MicroBatchFeed(str(tmp_path / "rating_messages.parquet"), tmp_path / "feed")

    def start_stream(source):
        bursts.start_burst_detection(
            source, target, DRAIN_TRIGGER, bursts.BurstSettings(size=3)
        )

    run_with_crash(feed, target, start_stream, order=(0, 1, 0, 2))
    assert_same_rows(bursts.read_bursts(target), [(7, 0, 110, 7, 3, 10 / 7)])
    assert_same_rows(
        target.read(bursts.BURST_RATINGS).select("ts"),
        zip(event_times[:7], strict=True),
    )


def test_continuous_retraining_serves_lists_from_models_that_beat_mean_baseline(
    spark, sample_shop
):
    entries_df = streams.continuous_retraining(spark, sample_shop.root)
    metrics_df = (
        entries_df.where("pos > 0")
        .select("sim_version", "rmse", "baseline_rmse")
        .distinct()
    )
    errors_by_version = {version: errors for version, *errors in metrics_df.collect()}
    assert errors_by_version.keys() == {None, 1, 2, 3}
    assert all(
        errors_by_version[version][0] < errors_by_version[version][1]
        for version in (2, 3)
    )


def test_query_failure_stops_other_queries(spark, messages, target):
    def fail_batch(*_):
        raise ValueError("broken handler")

    messages.deliver(0)
    stream_df = messages.channel.read(spark, RATING_MESSAGES)
    queries = FAST_PACE.start(
        build_batch_writer(stream_df, target, "fine", lambda *_: None),
        build_batch_writer(stream_df, target, "broken", fail_batch),
    )
    with pytest.raises(StreamingQueryException, match="broken handler"):
        await_all(queries)
    assert not any(query.isActive for query in queries)


def test_parse_channel_supports_kafka_and_folder_uris():
    topic = parse_channel(
        "kafka://a.example:9092,b.example:9092/ratings?records_per_batch=500"
    )
    assert topic == KafkaTopic(
        "a.example:9092,b.example:9092", "ratings", records_per_batch=500
    )
    assert parse_channel("hdfs://nn/logs?format=json") == FolderChannel(
        "hdfs://nn/logs", "json"
    )


def test_messages_round_trip_through_kafka_records(odd_shop):
    sent_df = odd_shop.read(RATING_MESSAGES).withColumn("msg_key", F.lit("key"))
    msg_no = F.col("headers")[0].value.cast("string").cast("bigint")
    kafka_metadata = {
        "offset": msg_no,
        "partition": F.lit(3),
        "timestamp": F.current_timestamp(),
    }
    received_df = from_kafka_records(
        to_kafka_records(sent_df).withColumns(kafka_metadata), RATING_MESSAGES
    )
    assert received_df.dtypes == odd_shop.read(RATING_MESSAGES).dtypes
    ordered_messages = [
        df.orderBy("msg_no").select("message").collect()
        for df in (sent_df, received_df)
    ]
    assert ordered_messages[0] == ordered_messages[1]
    assert_same_rows(received_df, sent_df.drop("msg_key"))


def test_kafka_records_are_ordered_by_timestamp_across_partitions(spark):
    def collect_log_rows(*record_metadata):
        rows = [
            (
                partition,
                offset,
                datetime(2025, 1, 1, 0, 0, second, tzinfo=UTC),
                b"%d" % n,
                None,
            )
            for n, (partition, offset, second) in enumerate(record_metadata)
        ]
        schema = (
            "partition int, offset bigint, timestamp timestamp, value binary, "
            "headers array<struct<key: string, value: binary>>"
        )
        return (
            from_kafka_records(create_local_df(spark, rows, schema), APP_LOGS)
            .orderBy("log_no")
            .collect()
        )

    log_rows = collect_log_rows((5, 900_000, 1), (5, 900_001, 1), (6, 7, 1), (0, 3, 2))
    assert [row.line for row in log_rows] == ["0", "1", "2", "3"]
    with pytest.raises(PySparkException, match="partitions at most"):
        collect_log_rows((1_024, 0, 0))
    assert KafkaTopic("broker", "log").read_options(spark)["minPartitions"] > 1
