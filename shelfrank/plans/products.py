"""Catalog-driven jobs: building product pages and removing products that are no longer listed."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import is_finite
from shelfrank.operators.catalog import get_latest_products
from shelfrank.operators.joins import lookup_join
from shelfrank.operators.ranking import collect_in_order, top_per_group
from shelfrank.operators.serving import latest_documents
from shelfrank.operators.similar_lists import flatten
from shelfrank.plans.models import get_live_model_warehouse, save_vectors
from shelfrank.session import run_concurrently
from shelfrank.settings import LIST_LENGTH, SIMILARITY_THRESHOLD
from shelfrank.sources.keys import KeySet
from shelfrank.sources.scratch import materialize
from shelfrank.sources.table import Table
from shelfrank.sources.warehouse import Warehouse
from shelfrank.tables import (
    PRODUCT_FACTORS,
    PRODUCT_RATINGS,
    PRODUCTS,
    RECS_DDL,
    SIMILAR_LISTS,
    STORED_RECS,
    USER_FACTORS,
)

# Audit table per store: the rows or list entries dropped by the last cleanup that removed any.
REMOVED_TABLES = {
    "similar": Table("removed_similar", f"owner_id bigint, outcome string, {RECS_DDL}"),
    "online": Table("removed_online", f"owner_id bigint, outcome string, {RECS_DDL}"),
    "factors": Table(
        "removed_factors", "owner_id bigint, outcome string, features array<float>"
    ),
}


def build_product_pages(
    products: DataFrame,
    warehouse: Warehouse,
    length: int = LIST_LENGTH,
    threshold: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return the catalog entry, rating summary and ``related`` products per distinct product.

    Reads only the buckets of the requested products, plus the catalog buckets of related products.
    """
    products = materialize(products.select("product_id").distinct())
    product_keys = KeySet(products, "product_id")
    catalog_entries = get_latest_products(warehouse.read(PRODUCTS, product_keys))
    rating_summaries = (
        warehouse.read(PRODUCT_RATINGS, product_keys)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("rating_count"),
            F.count_distinct("user_id").alias("raters"),
            F.avg(F.when(is_finite(F.col("score")), F.col("score"))).alias("avg_score"),
        )
    )
    pairs = materialize(
        flatten(warehouse.read(SIMILAR_LISTS, product_keys)).where(
            (F.col("sim") > threshold) & (F.col("other_id") != F.col("product_id"))
        )
    )
    names = get_latest_products(warehouse.read(PRODUCTS, KeySet(pairs, "other_id")))
    named_pairs = lookup_join(
        pairs, names.selectExpr("product_id AS other_id", "name"), "other_id"
    )
    related_agg = collect_in_order(F.col("other_id").alias("product_id"), "name", "sim")
    related = (
        top_per_group(named_pairs, ["product_id"], [F.desc("sim"), "other_id"], length)
        .groupBy("product_id")
        .agg(related_agg.alias("related"))
    )
    for df in (catalog_entries, rating_summaries, related):
        products = products.join(df, "product_id", "left")
    return products.select(
        "product_id",
        "name",
        "image_url",
        *(F.zeroifnull(name).alias(name) for name in ("rating_count", "raters")),
        "avg_score",
        F.coalesce("related", F.array()).alias("related"),
    )


def remove_unlisted_products(
    catalog: DataFrame, source: Warehouse, target: Warehouse
) -> DataFrame:
    """Remove products that are not in the catalog from both list stores and the model.

    Returns ``store, owner_id, outcome, removed, recs`` for every previously stored row. Source and
    target may be the same. Removals are recorded first and each store is then replaced atomically,
    so an interrupted run loses no data and a rerun completes the job.
    """
    listed = materialize(
        catalog.selectExpr("product_id", "true AS is_listed").distinct()
    )
    model_warehouse = get_live_model_warehouse(source)
    user_factors = model_warehouse.read(USER_FACTORS)

    def add_owner_status(df: DataFrame) -> DataFrame:
        return df.join(listed, "product_id", "left").withColumn(
            "owner_id", F.col("product_id")
        )

    documents = latest_documents(source.read(STORED_RECS)).selectExpr(
        "*", "user_id AS owner_id", "true AS is_listed"
    )
    split_tasks = [
        partial(
            _split_unlisted_entries,
            add_owner_status(source.read(SIMILAR_LISTS)),
            listed,
        ),
        partial(_split_unlisted_entries, documents, listed),
    ]
    similar, online = run_concurrently(target.spark, split_tasks)
    outcome = F.when(F.col("is_listed"), "kept").otherwise("deleted")
    factors = materialize(
        add_owner_status(model_warehouse.read(PRODUCT_FACTORS)).withColumn(
            "outcome", outcome
        )
    )
    stores = {"similar": similar, "online": online, "factors": factors}

    for name, df in stores.items():
        removed = df.where(F.col("outcome") != "kept").drop("recs")
        if not removed.isEmpty():
            target.write(
                REMOVED_TABLES[name], removed.withColumnRenamed("lost", "recs")
            )
    run_concurrently(
        target.spark,
        [
            partial(target.write, SIMILAR_LISTS, similar.where("is_listed")),
            partial(target.write, STORED_RECS, online),
            partial(
                save_vectors,
                user_factors,
                factors.where("is_listed"),
                model_warehouse,
                target,
            ),
        ],
    )
    similar, online, factors = (
        df.withColumn("store", F.lit(name)) for name, df in stores.items()
    )
    report = similar.unionByName(online, True).unionByName(factors, True)
    return report.select("store", "owner_id", "outcome", "removed", "recs")


def _split_unlisted_entries(lists: DataFrame, listed: DataFrame) -> DataFrame:
    """Split each list into retained (``recs``) and removed (``lost``) entries.

    Also adds the list's ``outcome`` and the number of entries ``removed``.
    """
    entries = lists.select(
        "owner_id", F.posexplode("recs.product_id").alias("place", "product_id")
    )
    unlisted = lookup_join(entries, listed, "product_id", "left_anti")
    unlisted_by_owner = unlisted.groupBy("owner_id").agg(
        F.sort_array(F.collect_list("place")).alias("gone")
    )
    recs = F.col("stored")
    removed_positions = F.coalesce("gone", F.array())
    is_listed = F.col("is_listed")
    retained_positions = F.array_except(
        F.transform(recs, lambda _, pos: pos), removed_positions
    )
    outcome = (
        F.when(is_listed.isNull(), "deleted")
        .when(F.size(removed_positions) > 0, "trimmed")
        .otherwise("kept")
    )
    joined = lists.withColumnRenamed("recs", "stored").join(
        unlisted_by_owner, "owner_id", "left"
    )
    return materialize(
        joined.withColumns(
            {
                "outcome": outcome,
                "removed": F.when(is_listed, F.size(removed_positions)).cast("bigint"),
                "lost": F.when(
                    is_listed, F.transform(removed_positions, lambda pos: recs[pos])
                ).otherwise(recs),
                "recs": F.when(
                    is_listed, F.transform(retained_positions, lambda pos: recs[pos])
                ),
            }
        )
    )
