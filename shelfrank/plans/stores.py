"""Populating, repairing and exporting the stores read by the online job and the shop."""

from pyspark.sql import DataFrame

from shelfrank.operators import prefill, recents, serving
from shelfrank.operators.catalog import get_latest_products
from shelfrank.operators.parsing import (
    filter_valid_rows,
    parse_recent_entries,
    filter_rejected_rows,
)
from shelfrank.operators.ranking import nest_lists
from shelfrank.plans.models import get_live_model_warehouse, load_model
from shelfrank.settings import RECENT_LENGTH, OnlineSettings
from shelfrank.sources.scratch import materialize
from shelfrank.sources.table import Table
from shelfrank.sources.warehouse import Warehouse
from shelfrank.tables import (
    RATINGS,
    RECENT_LISTS,
    RECS_DDL,
    SIMILAR_LISTS,
    STORED_RECS,
    USER_FACTORS,
)

RECENT_RATINGS = Table(
    "recent_ratings", "user_id bigint, pos int, product_id bigint, score double"
)
RECENT_QUARANTINE = Table(
    "recent_quarantine", "user_id bigint, pos int, raw string, reason string"
)
PREFILLED_RECS = Table("prefilled_recs", f"user_id bigint, {RECS_DDL}")
SERVED_LISTS = Table(
    "served_lists",
    "user_id bigint, source string, "
    "items array<struct<product_id: bigint, name: string, image_url: string>>",
    lookup_key="user_id",
)


def import_recent_lists(
    source: Warehouse, target: Warehouse, length: int = RECENT_LENGTH
) -> None:
    """Import the key-value dump as typed rows and quarantine its malformed entries."""
    entries = parse_recent_entries(source.read(RECENT_LISTS), length)
    target.write_all(
        {
            RECENT_RATINGS: filter_valid_rows(entries),
            RECENT_QUARANTINE: filter_rejected_rows(entries),
        }
    )


def restore_recent_lists(
    ratings: DataFrame, target: Warehouse, length: int = RECENT_LENGTH
) -> DataFrame:
    """Overwrite the recent lists with each user's latest ratings, and return those ratings."""
    latest = materialize(recents.from_history(ratings, length))
    target.write(RECENT_LISTS, recents.to_lists(latest))
    return latest


def compact_documents(source: Warehouse, target: Warehouse) -> DataFrame:
    """Keep only the latest document per user, and return those with their ``versions`` count.

    Source and target may be the same: the store is replaced only after the write completes.
    """
    latest = materialize(serving.latest_documents(source.read(STORED_RECS)))
    target.write(STORED_RECS, latest)
    return latest


def prefill_lists(
    source: Warehouse, target: Warehouse, settings: OnlineSettings = OnlineSettings()
) -> None:
    """Overwrite the lists used to bootstrap the online store before any message arrives."""
    recommendations = prefill.recommend_from_recent_ratings(
        recents.from_lists(source.read(RECENT_LISTS), settings.recents),
        source.read(SIMILAR_LISTS),
        source.read(RATINGS),
        settings,
    )
    target.write(PREFILLED_RECS, nest_lists(recommendations, "user_id"))


def export_served_lists(
    online_lists: DataFrame, products: DataFrame, source: Warehouse, target: Warehouse
) -> None:
    """Overwrite the serving table, given one online list per user and the loaded product rows."""
    model_warehouse = get_live_model_warehouse(source)
    lists = serving.served_lists(
        online_lists,
        load_model(model_warehouse),
        source.read(RATINGS),
        get_latest_products(products),
        other_users=model_warehouse.read(USER_FACTORS),
    )
    target.write(SERVED_LISTS, lists)
