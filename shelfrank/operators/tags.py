"""Find similar products by their catalog tags, using an exact set-similarity join.

Joining on single tags would pair up all products that share a frequent one. This uses extended
prefix filtering instead (Wang, Li and Feng, 2012). With each product's tags ordered rarest first,
two products that share ``t`` tags have the first ``w`` of those among the first ``size - t + w``
tags of each. Products are therefore joined on combinations of ``w`` tags from these prefixes, which
rarely contain frequent tags, and only the resulting candidate pairs are compared.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.text import parse_labels
from shelfrank.operators.joins import (
    lookup_join,
    salted_join,
    repartition_for_parallelism,
)
from shelfrank.operators.ranking import add_global_row_number
from shelfrank.operators.search import add_reverse_pairs
from shelfrank.settings import SIMILARITY_THRESHOLD
from shelfrank.sources.scratch import materialize

# Tags per signature, used when both products have at most _MAX_SHORT_SIZE tags. Longer sets
# would have too many combinations, so their pairs are joined on single tags of the prefix.
_SIGNATURE_WIDTH = 3
_MAX_SHORT_SIZE = 16


def similar_by_tags(
    catalog: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return ``product_id, other_id, shared_tags, sim`` for all ordered pairs above the threshold.

    ``sim`` is the cosine similarity of the two tag sets. The threshold is applied as an integer
    comparison, so a pair exactly at the threshold is always excluded.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"the threshold must lie between 0 and 1, not {threshold}")
    rational_threshold = Fraction(threshold).limit_denominator(10_000)
    tag_sets = _build_tag_sets(catalog)
    is_short = F.size("tags") <= _MAX_SHORT_SIZE
    candidates = _find_short_set_candidates(
        tag_sets.where(is_short), rational_threshold
    )
    if not tag_sets.where(~is_short).isEmpty():
        candidates = candidates.unionByName(
            _find_long_set_candidates(
                tag_sets.where(~is_short), tag_sets, rational_threshold
            )
        )

    size = F.size("tags")
    other_size = F.size("other_tags")
    is_larger = (size > other_size) | (
        (size == other_size) & (F.col("product_id") > F.col("other_id"))
    )
    # A pair can match on several signatures; deduplicate by keeping that of its rarest shared tags.
    shared_tags = F.array_intersect("tags", "other_tags")
    is_canonical_signature = F.slice(shared_tags, 1, F.size("signature")) == F.col(
        "signature"
    )
    is_similar = F.size(shared_tags) >= _min_required_overlap(
        size, other_size, rational_threshold
    )
    pairs = candidates.where(is_larger & is_similar & is_canonical_signature).select(
        "product_id",
        "other_id",
        F.size(shared_tags).alias("shared_tags"),
        (F.size(shared_tags) / F.sqrt(size.cast("bigint") * other_size)).alias("sim"),
    )
    return add_reverse_pairs(pairs, "product_id", "other_id")


def _build_tag_sets(catalog: DataFrame) -> DataFrame:
    """Return ``product_id, tags``, with tags encoded as frequency ranks and sorted rarest first."""
    tag = F.explode(parse_labels(F.col("tags"))).alias("tag")
    product_tags = materialize(catalog.select("product_id", tag))
    ranks = add_global_row_number(
        product_tags.groupBy("tag").count(), ["count", "tag"], "rarity"
    ).drop("count")
    by_product = repartition_for_parallelism(
        lookup_join(product_tags, ranks, "tag"), "product_id"
    ).groupBy("product_id")
    return materialize(
        by_product.agg(F.sort_array(F.collect_list("rarity")).alias("tags"))
    )


def _find_short_set_candidates(tag_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Match each set against sets up to its own size, using one prefix per candidate size."""
    size = F.size("tags")
    partner_size = F.col("partner_size")
    width = F.least(
        F.lit(_SIGNATURE_WIDTH),
        _min_required_overlap(partner_size, partner_size, threshold),
    )
    min_overlap = _min_required_overlap(size, partner_size, threshold)
    probe_sets = tag_sets.withColumn(
        "partner_size", F.explode(F.sequence(F.lit(1), size))
    )
    probe_sets = _with_signatures(
        probe_sets.where(min_overlap <= partner_size), min_overlap, width
    )
    index_sets = _with_signatures(
        tag_sets.withColumn("partner_size", size), min_overlap, width
    )
    return _join_on_signature(probe_sets, index_sets, "partner_size").drop(
        "partner_size"
    )


def _find_long_set_candidates(
    long_sets: DataFrame, tag_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Match each long set against sets up to its own size, using a single prefix for all sizes."""
    size = F.size("tags")
    min_probe_overlap = F.floor(size * float(threshold**2)).cast("int")
    min_probe_size = F.greatest(size, F.lit(_MAX_SHORT_SIZE + 1))
    min_index_overlap = _min_required_overlap(min_probe_size, size, threshold)
    probe_sets = _with_signatures(long_sets, min_probe_overlap, F.lit(1))
    return _join_on_signature(
        probe_sets, _with_signatures(tag_sets, min_index_overlap, F.lit(1))
    )


def _with_signatures(
    tag_sets: DataFrame, min_overlap: Column, width: Column
) -> DataFrame:
    """Emit one row per ``signature``, a combination of ``width`` tags from the set's prefix.

    Tags are selected one at a time, rarest first. ``slack`` is how many may still be skipped.
    """
    initial_state = {
        "width": width,
        "slack": F.size("tags") - min_overlap,
        "next_place": F.lit(1),
        "signature": F.array().cast("array<bigint>"),
    }
    signatures = tag_sets.withColumns(initial_state).where(F.col("slack") >= 0)
    for num_selected in range(_SIGNATURE_WIDTH):
        candidate_tags = F.when(
            F.col("width") > num_selected,
            F.slice("tags", "next_place", F.col("slack") + 1),
        )
        next_state = {
            "slack": F.col("slack") - F.col("passed"),
            "next_place": F.col("next_place") + F.col("passed") + 1,
            "signature": F.nvl2(
                "tag", F.array_append("signature", F.col("tag")), "signature"
            ),
        }
        signatures = (
            signatures.select(
                "*", F.posexplode_outer(candidate_tags).alias("passed", "tag")
            )
            .withColumns(next_state)
            .drop("passed", "tag")
        )
    return signatures.drop("width", "slack", "next_place")


def _join_on_signature(
    probe_sets: DataFrame, index_sets: DataFrame, *extra_join_keys: str
) -> DataFrame:
    index_sets = index_sets.withColumnsRenamed(
        {"product_id": "other_id", "tags": "other_tags"}
    )
    return salted_join(probe_sets, index_sets, ["signature", *extra_join_keys])


def _min_required_overlap(
    size: Column, other_size: Column, threshold: Fraction
) -> Column:
    """Return the minimum overlap for sets of these sizes to exceed the cosine threshold."""
    root = F.floor(F.sqrt(size.cast("bigint") * other_size * threshold.numerator**2))
    return (F.floor(root / threshold.denominator) + 1).cast("int")
