"""Update user factors and monitor model drift between training runs."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfrank.functions.times import utc_date
from shelfrank.operators import als
from shelfrank.operators.evaluation import error_totals, with_mean_errors
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.parsing import RATING_COLUMNS
from shelfrank.plans.models import (
    get_live_model_warehouse,
    load_model,
    load_product_vectors,
    load_model_rank,
)
from shelfrank.session import cached
from shelfrank.settings import AlsSettings
from shelfrank.sources.keys import KeySet
from shelfrank.sources.streams import Channel
from shelfrank.sources.table import Table, merge_by_latest, merge_by_sum
from shelfrank.sources.versions import BatchId
from shelfrank.sources.warehouse import Warehouse
from shelfrank.streaming.ingest import RATING_EVENTS
from shelfrank.streaming.runner import TriggerSettings, build_event_writer
from shelfrank.tables import RATINGS

FOLD_IN_EVENTS = replace(RATING_EVENTS, name="folded_events")
LIVE_USER_FACTORS = Table(
    "live_user_factors",
    "user_id bigint, rating_count bigint, features array<double>",
    "user_id",
    versioned=True,
    merge=merge_by_latest("user_id"),
)
DAILY_ERRORS = Table(
    "daily_errors",
    "received_day date, rating_count bigint, scored_rows bigint, squared_error double, "
    "absolute_error double",
    versioned=True,
    merge=merge_by_sum("received_day"),
)


def start_user_fold_in(
    source: Channel,
    offline_store: Warehouse,
    target: Warehouse,
    trigger: TriggerSettings = TriggerSettings(),
    regularisation: float = AlsSettings.regularisation,
) -> list[StreamingQuery]:
    """Refit a user's factor vector whenever they rate a product in the model.

    The fit uses the user's historical and streamed ratings. Storing raw ratings rather than sums
    over product vectors keeps the results correct if a new model is saved while the job runs.
    """

    def refit_user_factors(events_df: DataFrame, batch_id: BatchId) -> None:
        target.upsert(FOLD_IN_EVENTS, events_df, batch_id)
        model_warehouse = get_live_model_warehouse(offline_store)
        product_vectors_df = load_product_vectors(model_warehouse)
        product_ids_df = product_vectors_df.selectExpr("id AS product_id")
        user_keys = KeySet(
            lookup_join(events_df, product_ids_df, "product_id", "left_semi"), "user_id"
        )
        streamed_df = target.read(FOLD_IN_EVENTS, user_keys).select(*RATING_COLUMNS)
        settings = AlsSettings(
            rank=load_model_rank(model_warehouse), regularisation=regularisation
        )
        ratings_df = offline_store.read(RATINGS, user_keys).unionByName(streamed_df)
        user_vectors_df = als.fold_in(
            ratings_df, "user_id", product_vectors_df, settings
        )
        target.upsert(
            LIVE_USER_FACTORS,
            user_vectors_df.withColumnRenamed("id", "user_id"),
            batch_id,
        )

    target.create(LIVE_USER_FACTORS)
    return trigger.start(
        build_event_writer(source, target, "user_fold_in", refit_user_factors)
    )


def start_error_tracking(
    source: Channel,
    offline_store: Warehouse,
    target: Warehouse,
    trigger: TriggerSettings = TriggerSettings(),
) -> list[StreamingQuery]:
    """Aggregate the stored model's prediction errors on live ratings by UTC arrival date."""

    def update_daily_errors(events_df: DataFrame, batch_id: BatchId) -> None:
        received_day = utc_date(F.unix_seconds("received_at"))
        with cached(events_df.withColumn("received_day", received_day)) as dated_df:
            model = load_model(
                offline_store,
                KeySet(dated_df, "user_id"),
                KeySet(dated_df, "product_id"),
            )
            target.upsert(
                DAILY_ERRORS, error_totals(dated_df, model, "received_day"), batch_id
            )

    target.create(DAILY_ERRORS)
    return trigger.start(
        build_event_writer(source, target, "error_tracking", update_daily_errors)
    )


def read_daily_errors(warehouse: Warehouse) -> DataFrame:
    """Return daily ``messages`` and ``scored`` counts with the model's ``rmse`` and ``mae``."""
    return with_mean_errors(warehouse.read(DAILY_ERRORS)).withColumnsRenamed(
        {"rating_count": "messages", "scored_rows": "scored"}
    )
