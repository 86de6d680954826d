"""The similarity store: one row per product, with ``recs`` holding its similar products.

The flattened form has one ``product_id, other_id, sim`` row per ordered pair. Entries missing a
product id or a finite score are invalid and ignored. Duplicate products keep their last entry.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import is_finite, round_for_ordering
from shelfrank.operators.joins import lookup_join
from shelfrank.settings import SIMILARITY_THRESHOLD

_PAIR_KEY = ["product_id", "other_id"]


def flatten(lists: DataFrame) -> DataFrame:
    """Explode the store into valid, deduplicated pairs without a shuffle, keeping extra columns."""
    return _explode_pairs(lists, deduplicate_valid_entries(F.col("recs")))


def flatten_ranked(ranked_lists: DataFrame) -> DataFrame:
    """Flatten a store whose entries are already valid and deduplicated."""
    return _explode_pairs(ranked_lists, F.col("recs"))


def rank_lists(lists: DataFrame) -> DataFrame:
    """Keep valid, deduplicated entries and sort them by descending similarity, then product id."""
    sortable_entries = F.transform(
        deduplicate_valid_entries(F.col("recs")),
        lambda rec: _build_sortable_entry(rec.score, rec.product_id, rec.score),
    )
    return lists.withColumn("recs", F.sort_array(sortable_entries).getField("entry"))


def nest_pairs(pairs: DataFrame, owner: str = "product_id") -> DataFrame:
    """Group computed pairs into a ranked store. Lists are untruncated, bounded by catalog size."""
    sortable_entry = _build_sortable_entry(
        round_for_ordering("sim"), F.col("other_id"), F.col("sim")
    )
    recs = F.sort_array(F.collect_list(sortable_entry)).getField("entry")
    return pairs.groupBy(owner).agg(recs.alias("recs"))


def list_key(lists: DataFrame) -> list[str]:
    """Return the columns that identify a list: its owner id and any others, such as a version."""
    return [name for name in lists.columns if name != "recs"]


def filter_valid_entries(recs: Column) -> Column:
    return F.filter(
        recs, lambda entry: entry.product_id.isNotNull() & is_finite(entry.score)
    )


def diff_pairs(
    old_pairs: DataFrame, new_pairs: DataFrame, tolerance: float = 1e-4
) -> DataFrame:
    """Return the pairs that were 'added', 'removed', or 'changed' by more than the tolerance."""
    old_sim = F.col("old_sim")
    new_sim = F.col("new_sim")
    outcome = (
        F.when(old_sim.isNull(), "added")
        .when(new_sim.isNull(), "removed")
        .when(F.abs(new_sim - old_sim) > tolerance, "changed")
    )
    joined = old_pairs.withColumnRenamed("sim", "old_sim").join(
        new_pairs.withColumnRenamed("sim", "new_sim"), _PAIR_KEY, "full"
    )
    return joined.select(*_PAIR_KEY, outcome.alias("outcome"), old_sim, new_sim).dropna(
        subset="outcome"
    )


def audit_lists(
    lists: DataFrame, products: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Count each list's invalid entries, duplicate entries, and pairs that fail quality checks."""
    recs = F.col("recs")
    entry_counts = lists.select(
        "product_id",
        F.size(recs).cast("bigint").alias("entries"),
        (F.size(recs) - F.size(filter_valid_entries(recs)))
        .cast("bigint")
        .alias("broken"),
    )
    pairs = flatten(lists)
    reverse_pairs = pairs.selectExpr(
        "other_id AS product_id", "product_id AS other_id", "1 AS answered"
    )
    catalog_ids = products.selectExpr(
        "product_id AS other_id", "1 AS listed"
    ).distinct()
    joined = lookup_join(
        pairs.join(reverse_pairs, _PAIR_KEY, "left"), catalog_ids, "other_id", "left"
    )
    pair_counts = joined.groupBy("product_id").agg(
        F.count("*").alias("pairs"),
        F.count_if(F.col("other_id") == F.col("product_id")).alias("self_pairs"),
        F.count_if(F.col("sim") <= threshold).alias("weak"),
        F.count_if(F.col("answered").isNull()).alias("one_way"),
        F.count_if(F.col("listed").isNull()).alias("unlisted"),
    )
    counts = entry_counts.join(pair_counts, "product_id", "left").fillna(
        0, pair_counts.columns[1:]
    )
    duplicate_count = F.col("entries") - F.col("broken") - F.col("pairs")
    return counts.withColumn("pairs", duplicate_count).withColumnRenamed(
        "pairs", "repeated"
    )


def _explode_pairs(lists: DataFrame, entries: Column) -> DataFrame:
    return lists.select("*", F.inline(entries).alias("other_id", "sim")).drop("recs")


def deduplicate_valid_entries(recs: Column) -> Column:
    """Return the last valid entry for each product, in no particular order."""

    def keep_last_per_product(sorted_entries: Column) -> Column:
        last_entries = F.filter(
            sorted_entries,
            lambda entry, i: ~entry.id.eqNullSafe(F.get(sorted_entries, i + 1).id),
        )
        return last_entries.getField("entry")

    def deduplicate(entries: Column) -> Column:
        indexed = F.transform(
            entries,
            lambda entry, i: F.struct(
                entry.product_id.alias("id"), i, entry.alias("entry")
            ),
        )
        has_duplicates = F.size(F.array_distinct(entries.product_id)) < F.size(entries)
        return F.when(
            has_duplicates, _evaluate_once(F.sort_array(indexed), keep_last_per_product)
        ).otherwise(entries)

    return _evaluate_once(filter_valid_entries(recs), deduplicate)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _build_sortable_entry(
    sort_key: Column, product_id: Column, score: Column
) -> Column:
    entry = F.struct(product_id.alias("product_id"), score.alias("score"))
    return F.struct((-sort_key).alias("order"), entry.alias("entry"))
