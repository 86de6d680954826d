"""Streaming queries, each run until the archived stream is fully consumed."""

from pyspark.sql import DataFrame, SparkSession

from shelfrank.operators.heavy_hitters import get_frequent_products
from shelfrank.operators.parsing import RATING_COLUMNS
from shelfrank.operators.ranking import unnest_lists
from shelfrank.operators.serving import latest_documents
from shelfrank.operators.similar_lists import rank_lists
from shelfrank.plans.documents import export_collections
from shelfrank.plans.models import load_product_vectors
from shelfrank.plans.offline import similar_lists_of
from shelfrank.plans.statistics import current_statistics
from shelfrank.queries import sql
from shelfrank.queries.inputs import InputWarehouse
from shelfrank.sources.documents import DocumentStore
from shelfrank.sources.scratch import new_scratch_folder
from shelfrank.sources.warehouse import Warehouse
from shelfrank.streaming import (
    bursts,
    ingest,
    live,
    logs,
    model_tracking,
    popularity,
    shop,
)
from shelfrank.streaming.online import (
    OnlineJob,
    StatefulOnlineJob,
    online_entries,
    online_lists,
)
from shelfrank.streaming.retraining import RETRAINING_LOG
from shelfrank.streaming.runner import DRAIN_TRIGGER
from shelfrank.streaming.similarity import PublishedSimilarity
from shelfrank.tables import STORED_RECS

# 2025-01-01 00:00 UTC in epoch seconds.
SWAP_TIME = 1_735_689_600


def _latest_trigger_events(events: str) -> str:
    return f"""(
        SELECT * FROM {events} WHERE product_id IN (SELECT product_id FROM similar_lists)
        QUALIFY msg_no = max(msg_no) OVER (PARTITION BY user_id))"""


def _stored_entries(scores: str, extra_columns: str = "") -> str:
    """Build SQL for the stored entries by joining the events in ``deciding`` to their scores."""
    return f"""
    SELECT user_id, coalesce(pos, 0) AS pos, candidate_id AS product_id, scored.score {extra_columns}
    FROM deciding LEFT JOIN {scores} scored USING (user_id, product_id)"""


_DECIDING_SCORES = sql.online_scores(sql.candidates("deciding"))
_TIMELY = f"""(
    SELECT DISTINCT user_id, product_id, score, ts FROM {sql.EVENTS}
    WHERE ts BETWEEN {sql.ARRIVAL_TS} - 86400 AND {sql.ARRIVAL_TS} + 300)"""


def filter_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating payloads that the log filter forwards from the raw log stream."""
    target = Warehouse.scratch(spark)
    source = InputWarehouse(spark, data_dir).log_stream()
    logs.start_log_filter(source, logs.forwarded_folder(target), target, DRAIN_TRIGGER)
    return target.read(logs.FORWARDED).selectExpr(
        "msg_no AS log_no", "msg_key", "message"
    )


FILTER_LOGS_SQL = f"""
SELECT msg_no AS log_no, 'logProcessor' AS msg_key, message FROM {sql.PAYLOADS} WHERE message <> ''
"""


def online_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the online job on the rating stream and return each user's recommendations."""
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    OnlineJob(inputs, target).start(inputs.message_stream(), DRAIN_TRIGGER)
    return online_entries(target)


ONLINE_RECOMMEND_SQL = f"WITH deciding AS {_latest_trigger_events(sql.EVENTS)} {_stored_entries(_DECIDING_SCORES)}"


def logs_to_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline on raw logs and return recommendations with their triggering line."""
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    live.start_live_path(inputs.log_stream(), inputs, target, DRAIN_TRIGGER)
    return online_entries(target, "msg_no").withColumnRenamed("msg_no", "log_no")


LOGS_TO_RECOMMENDATIONS_SQL = f"""
WITH deciding AS {_latest_trigger_events(sql.events(sql.PAYLOADS))}
{_stored_entries(_DECIDING_SCORES, ", msg_no AS log_no")}
"""


def continuous_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline with weekly retraining and return each user's recommendations.

    Each row includes the triggering log line and the similarity version used. Retrained versions
    also report the best hyperparameters and their holdout error. All of these are null for a list
    that was never updated.
    """
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    live.start_learning_loop(inputs.log_stream(), inputs, target, DRAIN_TRIGGER)
    entries = online_entries(target, "msg_no", "sim_version").withColumnRenamed(
        "msg_no", "log_no"
    )
    best_params = target.read(RETRAINING_LOG).where("is_best")
    return entries.join(best_params, "sim_version", "left").select(
        *entries.columns, "factor_rank", "reg_lambda", "rmse", "baseline_rmse"
    )


def run_live_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the shop from logs and return each user's rating count, recents and document."""
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    document_store = DocumentStore(new_scratch_folder(spark, "documents"))
    collections = {"Rating": inputs.ratings(), "StreamRecs": inputs.read(STORED_RECS)}
    export_collections(spark, collections, document_store)
    shop.start_live_shop(
        inputs.log_stream(), document_store, inputs, target, DRAIN_TRIGGER
    )
    return shop.read_shop_users(document_store, target)


RUN_LIVE_SHOP_SQL = f"""
WITH added AS (
    SELECT user_id, product_id, score, ts, min(msg_no) AS msg_no FROM {sql.events(sql.PAYLOADS)}
    ANTI JOIN ratings USING (user_id, product_id, score, ts) GROUP BY ALL),
deciding AS {_latest_trigger_events("added")},
known AS (SELECT e.* FROM added e JOIN deciding d USING (user_id) WHERE e.msg_no <= d.msg_no),
rated AS (SELECT user_id, product_id FROM ratings UNION SELECT user_id, product_id FROM known),
recents AS (
    SELECT * FROM (SELECT * FROM known UNION ALL BY NAME SELECT * FROM {sql.RECENTS})
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY msg_no DESC NULLS LAST, pos) <= 21),
scores AS {sql.online_scores(sql.candidates("deciding", rated="rated"), recents="recents")},
lists AS (
    SELECT user_id, msg_no AS log_no,
           coalesce(list(struct_pack(product_id, score) ORDER BY pos) FILTER (pos > 0), []) AS recs
    FROM ({_stored_entries("scores", ", msg_no")}) GROUP BY 1, 2
    UNION ALL
    SELECT user_id, NULL, recs FROM {sql.LATEST_DOCUMENTS} ANTI JOIN deciding USING (user_id)),
latest AS (
    SELECT user_id,
           list(struct_pack(product_id, score) ORDER BY msg_no DESC NULLS LAST, pos)[:21] AS entries
    FROM (SELECT * FROM added UNION ALL BY NAME SELECT * FROM {sql.RECENTS}) GROUP BY 1),
counts AS (
    SELECT user_id, count(*) AS rating_count
    FROM (SELECT user_id FROM ratings UNION ALL SELECT user_id FROM added)
    WHERE user_id IS NOT NULL GROUP BY 1)
SELECT user_id, coalesce(rating_count, 0) AS rating_count, coalesce(entries, []) AS recents, recs,
       log_no
FROM counts FULL JOIN latest USING (user_id) FULL JOIN lists USING (user_id)
"""


def stream_upsert_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming recommendations into the existing lists and return the online store."""
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    initial_lists = latest_documents(inputs.read(STORED_RECS))
    OnlineJob(inputs, target).start(
        inputs.message_stream(), DRAIN_TRIGGER, initial_lists
    )
    return online_lists(target).drop("sim_version")


STREAM_UPSERT_RECS_SQL = f"""
WITH deciding AS {_latest_trigger_events(sql.EVENTS)},
lists AS (
    SELECT user_id, msg_no,
           coalesce(list(struct_pack(product_id, score) ORDER BY pos) FILTER (pos > 0), []) AS recs
    FROM ({_stored_entries(_DECIDING_SCORES, ", msg_no")}) GROUP BY 1, 2
    UNION ALL
    SELECT user_id, NULL, recs FROM {sql.LATEST_DOCUMENTS} ANTI JOIN deciding USING (user_id)),
counts AS (
    SELECT user_id, count(recs) AS applied, count(*) - count(recs) AS skipped
    FROM {sql.EVENTS} LEFT JOIN similar_lists USING (product_id) GROUP BY user_id)
SELECT user_id, recs, msg_no, coalesce(applied, 0) AS applied, coalesce(skipped, 0) AS skipped
FROM lists LEFT JOIN counts USING (user_id)
"""


def stream_recommend_stateful(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's recommendations, updating recent and rated products from the stream."""
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    StatefulOnlineJob(inputs, target).start(inputs.message_stream(), DRAIN_TRIGGER)
    return online_entries(target, "msg_no")


STREAM_RECOMMEND_STATEFUL_SQL = f"""
WITH deciding AS {_latest_trigger_events(sql.EVENTS)},
known AS (
    SELECT e.* FROM {sql.EVENTS} e JOIN deciding d USING (user_id) WHERE e.msg_no <= d.msg_no),
rated AS (SELECT user_id, product_id FROM ratings UNION SELECT user_id, product_id FROM known),
recents AS (
    SELECT * FROM (SELECT * FROM known UNION ALL BY NAME SELECT * FROM {sql.RECENTS})
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY msg_no DESC NULLS LAST, pos) <= 21),
scores AS {sql.online_scores(sql.candidates("deciding", rated="rated"), recents="recents")}
{_stored_entries("scores", ", msg_no")}
"""


def stream_similarity_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recommendations, switching to the stored model's similarities at the start of 2025."""
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    similarity = PublishedSimilarity(target)
    similarity.publish(1, rank_lists(inputs.similar_lists()))
    similarity.publish(2, similar_lists_of(load_product_vectors(inputs)), SWAP_TIME)
    OnlineJob(inputs, target, similarity).start(inputs.message_stream(), DRAIN_TRIGGER)
    return online_entries(target, "sim_version")


STREAM_SIMILARITY_SWAP_SQL = f"""
WITH new_pairs AS (SELECT * FROM {sql.COSINE_SIMILARITIES} WHERE sim > 0.6),
new_order AS (SELECT product_id, other_id, round(sim, 9) AS sim FROM new_pairs),
deciding AS (
    SELECT *, IF({sql.ARRIVAL_TS} < {SWAP_TIME}, 1, 2) AS sim_version FROM {sql.EVENTS}
    WHERE IF(sim_version = 1, product_id IN (SELECT product_id FROM similar_lists),
             product_id IN (SELECT product_id FROM new_pairs))
    QUALIFY msg_no = max(msg_no) OVER (PARTITION BY user_id)),
early AS (SELECT * FROM deciding WHERE sim_version = 1),
late AS (SELECT * FROM deciding WHERE sim_version = 2),
scores AS (
    SELECT * FROM {sql.online_scores(sql.candidates("early"))}
    UNION ALL SELECT * FROM {sql.online_scores(sql.candidates("late", "new_order"), "new_pairs")})
{_stored_entries("scores", ", sim_version")}
"""


def stream_parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rating stream into the event table and return the events."""
    target = Warehouse.scratch(spark)
    ingest.start_event_log(
        InputWarehouse(spark, data_dir).message_stream(), target, DRAIN_TRIGGER
    )
    return target.read(ingest.RATING_EVENTS).select("msg_no", *RATING_COLUMNS)


STREAM_PARSE_MESSAGES_SQL = f"SELECT * EXCLUDE (received_at) FROM {sql.EVENTS}"


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating history with each streamed rating appended exactly once."""
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    ingest.start_ingest(inputs.message_stream(), inputs, target, DRAIN_TRIGGER)
    return target.read(ingest.LIVE_RATINGS).drop("received_at")


STREAM_INGEST_RATINGS_SQL = f"""
SELECT user_id, product_id, score, ts, min(msg_no) AS msg_no
FROM {sql.EVENTS} ANTI JOIN ratings USING (user_id, product_id, score, ts) GROUP BY ALL
UNION ALL SELECT user_id, product_id, score, ts, NULL FROM ratings
"""


def stream_recent_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's 21 latest ratings, updated from the rating stream."""
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    ingest.start_recent_lists(inputs.message_stream(), inputs, target, DRAIN_TRIGGER)
    return unnest_lists(target.read(ingest.LIVE_RECENTS), "entries")


STREAM_RECENT_RATINGS_SQL = f"""
SELECT user_id, {sql.row_position("user_id", "msg_no DESC NULLS LAST, place")},
       product_id, score, msg_no
FROM (SELECT * FROM {sql.EVENTS}
      UNION ALL BY NAME SELECT * RENAME (pos AS place) FROM {sql.RECENTS})
QUALIFY pos <= 21
"""


def stream_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and all-time counts and mean scores of historical and streamed ratings."""
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    popularity.start_running_totals(
        inputs.message_stream(), inputs, target, DRAIN_TRIGGER
    )
    return current_statistics(target)


STREAM_STATISTICS_SQL = sql.period_statistics(sql.EVENTS)


def stream_trending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most rated products per 24-hour window, sliding every six hours."""
    target = Warehouse.scratch(spark)
    source = InputWarehouse(spark, data_dir).message_stream()
    popularity.start_trending(source, target, DRAIN_TRIGGER)
    return unnest_lists(target.read(popularity.TRENDING), "products")


STREAM_TRENDING_WINDOWS_SQL = f"""
WITH timely AS {_TIMELY}
SELECT window_start, {sql.row_position("window_start", "count(*) DESC, product_id")}, product_id,
       count(*) AS rating_count, avg(score) AS avg_score
FROM (SELECT *, (ts // 21600 - unnest(range(4))) * 21600 AS window_start FROM timely)
GROUP BY window_start, product_id QUALIFY pos <= 20
"""


def stream_rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user sessions of 20 or more ratings with gaps of at most 30 seconds."""
    target = Warehouse.scratch(spark)
    bursts.start_burst_detection(
        InputWarehouse(spark, data_dir).message_stream(), target, DRAIN_TRIGGER
    )
    return bursts.read_bursts(target)


STREAM_RATING_BURSTS_SQL = f"""
WITH gaps AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS gap FROM {_TIMELY}),
runs AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY user_id ORDER BY ts) AS run FROM gaps)
SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rating_count,
       count(DISTINCT product_id) AS products, avg(score) AS avg_score
FROM runs GROUP BY user_id, run HAVING count(*) >= 20
"""


def stream_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter products (about 0.2% of the stream or more), tracked in fixed memory."""
    target = Warehouse.scratch(spark)
    popularity.start_heavy_hitters(
        InputWarehouse(spark, data_dir).message_stream(), target, DRAIN_TRIGGER
    )
    return get_frequent_products(target.read(popularity.HEAVY_HITTERS_SUMMARY))


def stream_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of log lines with missing, empty, malformed and valid ratings."""
    target = Warehouse.scratch(spark)
    logs.start_log_health(
        InputWarehouse(spark, data_dir).log_stream(), target, DRAIN_TRIGGER
    )
    return target.read(logs.LOG_HEALTH)


STREAM_LOG_HEALTH_SQL = f"""
SELECT {sql.ARRIVAL_TS} // 3600 * 3600 AS hour_start, count(*) AS log_lines,
       count(*) - count(message) AS no_marker, count(*) FILTER (message = '') AS empty_payload,
       count(*) FILTER (message <> '' AND NOT ({sql.WELL_FORMED})) AS malformed,
       count(*) FILTER ({sql.WELL_FORMED}) AS accepted
FROM {sql.parsed_ratings(sql.PAYLOADS, "message", "|")} GROUP BY 1
"""


def stream_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vectors for users with streamed ratings, refitted against stored product vectors."""
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    model_tracking.start_user_fold_in(
        inputs.message_stream(), inputs, target, DRAIN_TRIGGER
    )
    return target.read(model_tracking.LIVE_USER_FACTORS)


def stream_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's daily error and coverage on live ratings, to guide retraining."""
    inputs = InputWarehouse(spark, data_dir)
    target = Warehouse.scratch(spark)
    model_tracking.start_error_tracking(
        inputs.message_stream(), inputs, target, DRAIN_TRIGGER
    )
    return model_tracking.read_daily_errors(target)


STREAM_MODEL_ERROR_SQL = f"""
SELECT received_day, count(*) AS messages, count(miss) AS scored, sqrt(avg(miss * miss)) AS rmse,
       avg(abs(miss)) AS mae
FROM (SELECT {sql.ARRIVAL_DAY} AS received_day, score - list_dot_product(u.v, p.v) AS miss
      FROM {sql.EVENTS} LEFT JOIN {sql.USER_VECTORS} u USING (user_id)
      LEFT JOIN {sql.PRODUCT_VECTORS} p USING (product_id))
GROUP BY received_day
"""
