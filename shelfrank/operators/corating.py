"""Item-item similarity based on co-rating counts.

A self-join of the ratings would produce a row for every product pair in every user's basket.
Instead, products are hash-partitioned into blocks and each basket is sent once to every block that
contains one of its products. A task counts co-occurrences one product at a time and keeps only the
top neighbours. Baskets encode each product as a 4-byte code, which also identifies its rater count.
Blocks are processed in batches of a few task waves, so only that batch's baskets are on disk.

Three optimizations mitigate skew without changing the result:

- A popular product's raters are salted across several blocks, and Spark sums the partial counts.
- Large baskets are split into chunks, so they are never collected into a single row.
- Heavy users' baskets are not sent to the blocks. Each product has a bitmask of the heavy users who
  rated it, which gives their contribution to any pair. Pairs co-rated only by heavy users rank the
  same for all products with the same mask, so they are ranked once per mask.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import (
    group_indices_by_key,
    get_list_spans,
    flatten_list_values,
    find_runs,
    to_values,
)
from shelfrank.functions.numbers import hash_bucket, round_for_ordering
from shelfrank.operators.joins import (
    lookup_join,
    salted_join,
    repartition_for_parallelism,
)
from shelfrank.operators.ranking import add_global_row_number, top_per_group
from shelfrank.operators.ratings import get_rated_pairs, filter_trainable
from shelfrank.session import get_parallelism
from shelfrank.settings import LIST_LENGTH, ORDER_DECIMALS
from shelfrank.sources.scratch import materialize, materialize_and_free_shuffles

MIN_SHARED_USERS = 2

# Approximate number of basket entries scanned per block. A block receives no more entries than it
# scans, which limits its basket data to about 256 MB.
MAX_BLOCK_VISITS = 64_000_000
MIN_BLOCK_VISITS = 500_000

# Number of blocks per core whose baskets are shuffled in one batch.
MAX_CONCURRENT_WAVES = 3

# Target number of products per basket chunk.
PRODUCTS_PER_CHUNK = 5_000

_VISITS_PER_JOINED_ROW = 30
_COUNTS_DDL = (
    "product_id bigint, other_code int, shared bigint, bonus bigint, scale double"
)


def find_corating_neighbours(ratings: DataFrame, top_k: int = LIST_LENGTH) -> DataFrame:
    """Return each product's top neighbours by the cosine similarity of their rater sets.

    Output columns: ``product_id, pos, other_id, shared_users, sim``.
    """
    entries, products, num_blocks = build_basket_entries(
        materialize_and_free_shuffles(get_rated_pairs(filter_trainable(ratings)))
    )
    code_lookup = products.selectExpr("code AS other_code", "product_id AS other_id")
    counts = _count_pairs_by_block(entries, products, num_blocks, top_k)
    counts = lookup_join(counts, code_lookup, "other_code").drop("other_code")
    heavy_user_products = products.where(F.bit_count("by_busiest") >= MIN_SHARED_USERS)
    if not heavy_user_products.isEmpty():
        counts = counts.unionByName(
            _find_neighbours_by_mask(heavy_user_products, top_k)
        )
    counts = (
        counts.groupBy("product_id", "other_id", "scale")
        .agg((F.sum("shared") + F.max("bonus")).alias("shared_users"))
        .where(F.col("shared_users") >= MIN_SHARED_USERS)
        .withColumn("sim", F.col("shared_users") / F.col("scale"))
    )
    top_neighbours = top_per_group(
        counts, ["product_id"], [round_for_ordering("sim").desc(), "other_id"], top_k
    )
    return top_neighbours.select("product_id", "pos", "other_id", "shared_users", "sim")


def build_basket_entries(pairs: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Assign user-product pairs to blocks and return ``(entries, products, num_blocks)``.

    Each product has a rater count (``raters``), a heavy-user bitmask (``by_busiest``) and a
    ``code``, its row number when sorted by those two columns. Each entry has the product's code,
    its assigned ``block``, its ``chunk`` of the user's basket, and ``is_split``, which flags
    products salted across blocks.
    """
    basket_size = F.col("size")
    basket_sizes = materialize(
        pairs.groupBy("user_id").agg(F.count("*").cast("double").alias("size"))
    )
    heavy_user_ids = _select_heavy_users(basket_sizes)
    is_heavy_user = F.col("user_id").isin(heavy_user_ids)
    (total_visits,) = (
        basket_sizes.where(~is_heavy_user)
        .agg(F.zeroifnull(F.sum(basket_size * basket_size)))
        .first()
    )
    min_tasks = min(get_parallelism(pairs), int(total_visits / MIN_BLOCK_VISITS) + 1)
    num_blocks = max(math.ceil(total_visits / MAX_BLOCK_VISITS), min_tasks)
    visits_per_salt = max(MIN_BLOCK_VISITS, total_visits / num_blocks / 4)

    pairs_with_size = lookup_join(pairs, basket_sizes, "user_id")
    user_bits = [
        F.when(F.col("user_id") == user_id, 1 << bit)
        for bit, user_id in enumerate(heavy_user_ids)
    ]
    products = pairs_with_size.groupBy("product_id").agg(
        F.count("*").alias("raters"),
        F.bit_or(F.coalesce(*user_bits, F.lit(0).cast("bigint"))).alias("by_busiest"),
        F.ceil(F.sum(F.when(~is_heavy_user, basket_size)) / visits_per_salt).alias(
            "pieces"
        ),
    )
    products = materialize_and_free_shuffles(
        products.where(F.col("raters") >= MIN_SHARED_USERS)
    )
    products = add_global_row_number(
        products, ["raters", "by_busiest", "product_id"], "code"
    )
    products = products.withColumn("code", F.col("code").cast("int"))
    salt = hash_bucket(F.col("pieces"), "user_id")
    entries = lookup_join(
        pairs_with_size.where(~is_heavy_user & (basket_size > 1)),
        products,
        "product_id",
    ).select(
        *pairs.columns,
        "code",
        (F.col("pieces") > 1).alias("is_split"),
        ((hash_bucket(num_blocks, "product_id") + salt) % num_blocks).alias("block"),
        hash_bucket(F.ceil(basket_size / PRODUCTS_PER_CHUNK), "product_id").alias(
            "chunk"
        ),
    )
    return materialize_and_free_shuffles(entries), products, num_blocks


def _count_pairs_by_block(
    entries: DataFrame, products: DataFrame, num_blocks: int, top_k: int
) -> DataFrame:
    # Broadcast one row per distinct rater count and mask, rather than one per product.
    code_ranges = products.groupBy("raters", "by_busiest").agg(
        F.min("code").alias("first_code")
    )
    broadcast_ranges = entries.sparkSession.sparkContext.broadcast(
        code_ranges.toArrow().sort_by("first_code")
    )
    replicated_chunks = materialize_and_free_shuffles(_chunks(entries)).selectExpr(
        "user_id", "codes", "explode(readers) AS reader"
    )
    blocks_per_batch = min(num_blocks, MAX_CONCURRENT_WAVES * get_parallelism(entries))

    def count_block_pairs(block_entries: pa.Table, chunks: pa.Table) -> pa.Table:
        return _count_cooccurrences(
            block_entries, chunks, broadcast_ranges.value, top_k
        )

    def count_batch_pairs(first_block: int) -> DataFrame:
        grouped_entries, grouped_chunks = (
            df.where(
                F.col(block_col).between(
                    first_block, first_block + blocks_per_batch - 1
                )
            )
            .repartitionById(blocks_per_batch, block_col)
            .groupBy(block_col)
            for df, block_col in (
                (entries.drop("chunk"), "block"),
                (replicated_chunks, "reader"),
            )
        )
        return materialize_and_free_shuffles(
            grouped_entries.cogroup(grouped_chunks).applyInArrow(
                count_block_pairs, _COUNTS_DDL
            )
        )

    return reduce(
        DataFrame.union, map(count_batch_pairs, range(0, num_blocks, blocks_per_batch))
    )


def _select_heavy_users(basket_sizes: DataFrame) -> list[int]:
    """Return the ids of the most active users, choosing how many to minimize estimated cost.

    Treating ``n`` users as heavy replaces the product pairs in each of their baskets with mask
    pairs, with at most ``2 ** (n - 1)`` masks per basket. The cost outweighs the savings well
    before the 62-bit limit.
    """
    top_users = basket_sizes.orderBy(F.desc("size"), "user_id").head(62)
    sizes = np.array([user["size"] for user in top_users])

    def estimate_cost(num_heavy_users: int) -> float:
        mask_counts = np.minimum(
            sizes[:num_heavy_users], 2.0 ** (num_heavy_users - 1) - 1
        )
        return (
            _VISITS_PER_JOINED_ROW * (mask_counts**2).sum()
            + (sizes[num_heavy_users:] ** 2).sum()
        )

    return [
        user.user_id
        for user in top_users[: min(range(len(sizes) + 1), key=estimate_cost)]
    ]


def _find_neighbours_by_mask(products: DataFrame, top_k: int) -> DataFrame:
    """Return each product's top neighbours, counting only co-ratings by heavy users.

    Co-ratings by other users can only increase a similarity, so a neighbour without any can reach
    the final list only if it is selected here. Within a mask, products with fewer raters rank first.
    """
    masks = products.select("by_busiest").distinct()
    set_bits = materialize(
        masks.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(62)))).where(
            F.bit_get("by_busiest", "bit") == 1
        )
    )
    overlaps = (
        salted_join(
            set_bits, set_bits.withColumnRenamed("by_busiest", "other_mask"), ["bit"]
        )
        .groupBy("by_busiest", "other_mask")
        .agg(F.count("*").alias("bonus"))
        .where(F.col("bonus") >= MIN_SHARED_USERS)
    )
    top_per_mask = top_per_group(
        products, ["by_busiest"], ["raters", "product_id"], top_k + 1
    )
    top_per_mask = top_per_mask.selectExpr(
        "by_busiest AS other_mask", "product_id AS other_id", "raters AS n"
    )
    order_by = [F.expr("bonus * bonus / n").desc(), "other_id"]
    candidates = lookup_join(overlaps, top_per_mask, "other_mask")
    top_candidates = top_per_group(candidates, ["by_busiest"], order_by, top_k + 1)
    scale = F.sqrt(F.col("raters").cast("double") * F.col("n")).alias("scale")
    return (
        lookup_join(products, top_candidates, "by_busiest")
        .where(F.col("product_id") != F.col("other_id"))
        .select("product_id", "other_id", F.lit(0).alias("shared"), "bonus", scale)
    )


def _chunks(entries: DataFrame) -> DataFrame:
    """Return each basket chunk's serialized ``codes`` and the basket's destination blocks."""

    def serialize_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            code_arrays = np.split(
                flatten_list_values(batch["codes"]),
                get_list_spans(batch["codes"])[0][1:],
            )
            yield batch.set_column(
                1, "codes", pa.array(map(bytes, code_arrays), pa.binary())
            )

    by_chunk = repartition_for_parallelism(entries, "user_id", "chunk").groupBy(
        "user_id", "chunk"
    )
    destination_blocks = entries.groupBy("user_id").agg(
        F.collect_set("block").alias("readers")
    )
    chunks = lookup_join(
        by_chunk.agg(F.collect_list("code").alias("codes")),
        destination_blocks,
        "user_id",
    )
    chunks = repartition_for_parallelism(chunks, "user_id", "chunk").select(
        "user_id", "codes", "readers"
    )
    return chunks.mapInArrow(
        serialize_codes, "user_id bigint, codes binary, readers array<int>"
    )


def _count_cooccurrences(
    block_entries: pa.Table, chunks: pa.Table, code_ranges: pa.Table, top_k: int
) -> pa.Table:
    """Count shared users per product pair for the products assigned to one block.

    Neighbours are pruned to the top candidates unless the product is split across blocks.
    ``bonus`` is the number of shared heavy users, and ``scale`` is the cosine denominator.
    """
    rater_counts, heavy_user_masks, first_codes = map(to_values, code_ranges.columns)
    rater_counts = rater_counts.astype(np.float64)
    sort_indices = np.argsort(to_values(chunks["user_id"]))
    user_ids = to_values(chunks["user_id"])[sort_indices]
    packed_codes = to_values(chunks["codes"])[sort_indices].tolist()
    starts, lengths = find_runs(user_ids)
    baskets = [
        b"".join(packed_codes[start:end])
        for start, end in zip(starts, starts + lengths, strict=True)
    ]
    basket_indices = np.searchsorted(
        user_ids[starts], to_values(block_entries["user_id"])
    )
    product_ids, codes, is_split = (
        to_values(block_entries[name]) for name in ("product_id", "code", "is_split")
    )

    results = []
    for row_indices in group_indices_by_key(codes):
        product_code = codes[row_indices[0]]
        basket_codes = np.frombuffer(
            b"".join([baskets[i] for i in basket_indices[row_indices]]), np.int32
        )
        other_codes, shared_counts = np.unique(
            basket_codes[basket_codes != product_code], return_counts=True
        )
        range_index, other_range_indices = (
            np.searchsorted(first_codes, code, "right") - 1
            for code in (product_code, other_codes)
        )
        shared_heavy_counts = np.bitwise_count(
            heavy_user_masks[other_range_indices] & heavy_user_masks[range_index]
        ).astype(np.int64)
        scale = np.sqrt(rater_counts[other_range_indices] * rater_counts[range_index])
        selection = (
            slice(None)
            if is_split[row_indices[0]]
            else _select_top_candidates(
                shared_counts + shared_heavy_counts, scale, top_k
            )
        )
        columns = (
            np.full(len(other_codes), product_ids[row_indices[0]]),
            other_codes,
            shared_counts,
            shared_heavy_counts,
            scale,
        )
        results.append([column[selection] for column in columns])
    column_names = ["product_id", "other_code", "shared", "bonus", "scale"]
    return pa.table(
        [*map(np.concatenate, zip(*results, strict=True))], names=column_names
    )


def _select_top_candidates(
    shared_counts: np.ndarray, scale: np.ndarray, top_k: int
) -> np.ndarray:
    """Return the indices of the ``top_k`` most similar eligible neighbours, including ties."""
    eligible_indices = np.flatnonzero(shared_counts >= MIN_SHARED_USERS)
    if len(eligible_indices) <= top_k:
        return eligible_indices
    similarities = shared_counts[eligible_indices] / scale[eligible_indices]
    return eligible_indices[
        similarities
        >= np.partition(similarities, -top_k)[-top_k] - 10.0**-ORDER_DECIMALS
    ]
