"""Exact vector search.

In fifty dimensions no exact index can prune many pairs, so pairs are scored in bulk and only the
selected ones are emitted as rows. Vectors are hashed into blocks, and each pair of blocks forms a
tile: a vector is shuffled once per block of the other side, tiles are evenly sized regardless of
the data, and no task holds more than two blocks. If the catalog is too large for this, ``cells``
trades a few percent of recall for far less work.

All inputs have the columns ``id`` and ``features``.
"""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import group_indices_by_key, find_runs, to_matrix
from shelfrank.functions.numbers import hash_bucket
from shelfrank.functions.parcels import unpack_record_blocks, per_group
from shelfrank.functions.reach import ANGLES, Axis
from shelfrank.operators import tiles
from shelfrank.operators.ranking import top_per_group
from shelfrank.operators.tiles import Tiling
from shelfrank.session import run_concurrently, get_parallelism
from shelfrank.settings import ORDER_DECIMALS
from shelfrank.sources.scratch import (
    IterationScope,
    materialize,
    materialize_and_free_shuffles,
)
from shelfrank.tables import RECS_DDL

# Each band of a dot product search grows the cumulative number of items searched by this factor.
BAND_GROWTH = 4

# Fill factor for a band's blocks. Leaves headroom, since overflowing by one item adds a block.
_BAND_FILL = 0.95
# Tolerance on score bounds, relative to the largest item norm; well above their rounding error.
_REACH_SLACK = 1e-9
_QUANTILE_ERROR = 1e-4


def find_top_dot_products(
    queries: DataFrame,
    items: DataFrame,
    length: int,
    barred: DataFrame | None = None,
    positive_only: bool = True,
) -> DataFrame:
    """Return the same rows as ``best`` on a ``full_tiling``, pruning work that cannot affect them.

    Items are searched in bands of descending ``promise`` (see ``reach``); the first band fills one
    block. A query stops early once its list is full and no remaining item can match its lowest
    score. Until then that score is passed along as a cutoff, so a band only returns improvements.
    """
    spark = queries.sparkSession
    counts = run_concurrently(spark, [queries.count, items.count])

    def search_band(
        active_queries: DataFrame, band: DataFrame, sizes: tuple[int, int] | None = None
    ) -> DataFrame:
        return full_tiling(active_queries, band, barred, sizes).best(
            length, positive_only=positive_only
        )

    if _blocks(counts[1]) == 1 or not counts[0]:
        return search_band(queries, items, counts)

    axis = Axis.fit(*map(_sample_vectors, (queries, items)))
    items = materialize(
        items.select("id", "features", _apply_per_vector(axis.promise).alias("promise"))
    )
    priority = F.col("promise")
    edges = _compute_band_edges(items, counts[1])

    def filter_pending_queries(
        active_queries: DataFrame, results: DataFrame, edge: float
    ) -> DataFrame:
        angle_bounds = _compute_score_upper_bounds(items.where(priority < edge), axis)
        bound = _apply_per_vector(
            lambda vectors: axis.blends(vectors) @ angle_bounds
        ).alias("bound")
        with_bounds = active_queries.select("id", "features", bound).join(
            _get_score_cutoffs(results, length), "id", "left"
        )
        return materialize_and_free_shuffles(
            with_bounds.where("bar IS NULL OR bound >= bar")
        )

    initial_top_k = materialize_and_free_shuffles(
        search_band(queries, items.where(priority >= edges[0]))
    )
    pending = filter_pending_queries(queries, initial_top_k, edges[0])
    pending_join_args = pending.selectExpr("id AS pending_id"), F.expr(
        "id <=> pending_id"
    )
    loop = IterationScope(spark)
    top_k = initial_top_k.join(*pending_join_args, "left_semi")
    for upper_edge, lower_edge in pairwise(edges):
        with loop.step():
            if upper_edge < edges[0]:
                pending = filter_pending_queries(pending, top_k, upper_edge)
            band = items.where((priority >= lower_edge) & (priority < upper_edge))
            candidates = top_k.union(search_band(pending, band))
            top_k = materialize_and_free_shuffles(
                top_per_group(candidates, ["id"], [F.desc("score"), "other_id"], length)
            )
    return initial_top_k.join(*pending_join_args, "left_anti").union(top_k)


def full_tiling(
    queries: DataFrame,
    items: DataFrame,
    barred: DataFrame | None = None,
    counts: tuple[int, int] | None = None,
) -> Tiling:
    """Build tiles that cover each query-item pair once, excluding the distinct ``barred`` pairs.

    An excluded pair (``id, other_id``) is routed only to its own tile, which avoids skew from a
    user who has rated everything or a product that everyone has rated. Both inputs are counted
    unless approximate ``counts`` are given.
    """
    spark = queries.sparkSession
    query_count, item_count = counts or run_concurrently(
        spark, [queries.count, items.count]
    )
    num_item_blocks = _blocks(item_count)
    num_tasks = _choose_task_count(queries, query_count * item_count)
    num_waves = math.ceil(_blocks(query_count) * num_item_blocks / num_tasks)
    num_query_blocks = max(
        _blocks(query_count), num_waves * num_tasks // num_item_blocks
    )

    def get_tile_id(query_block: Column, item_block: Column) -> Column:
        return (query_block * num_item_blocks + item_block).alias("tile")

    query_block = hash_bucket(num_query_blocks, "id")
    if barred is not None:
        exclusion_tile_id = get_tile_id(
            query_block, hash_bucket(num_item_blocks, "other_id")
        )
        barred = barred.select(exclusion_tile_id, "id", "other_id")
    return Tiling(
        queries=_copies(
            queries, num_item_blocks, get_tile_id(query_block, F.col("partner"))
        ),
        items=_copies(
            items,
            num_query_blocks,
            get_tile_id(F.col("partner"), hash_bucket(num_item_blocks, "id")),
        ),
        count=num_query_blocks * num_item_blocks,
        single_pass=num_item_blocks == 1,
        barred=barred,
    )


def build_triangular_tiling(vectors: DataFrame) -> Tiling:
    """Build the self-join tiles on and above the diagonal, which suffice for a symmetric score."""
    return _tile_upper_triangle(
        vectors, _choose_triangular_block_count(vectors, vectors.count())
    )


def find_pairs_above_threshold(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return ``id, other_id, score`` for all ordered pairs with cosine similarity > ``threshold``.

    Cosine similarity is symmetric, so only the tiles on and above the diagonal are computed.
    """
    num_blocks = _choose_triangular_block_count(vectors, vectors.count())
    # Diagonal tiles emit each pair in both directions, so keep only one of them.
    is_off_diagonal = hash_bucket(num_blocks, "id") != hash_bucket(
        num_blocks, "other_id"
    )
    is_canonical = is_off_diagonal | (F.col("id") < F.col("other_id"))
    return add_reverse_pairs(
        _tile_upper_triangle(vectors, num_blocks).above(threshold).where(is_canonical)
    )


def build_lists_above_threshold(vectors: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs of ``find_pairs_above_threshold`` as complete ``product_id, recs`` lists.

    Lists are sorted by descending similarity. When most vectors are similar, one row per pair would
    take many times the space of the lists. Pairs are therefore shuffled in packed record blocks, to
    groups with few enough ids that a task can hold their lists even at maximum length.
    """
    count = vectors.count()
    tiling = _tile_upper_triangle(
        vectors, _choose_triangular_block_count(vectors, count)
    )
    num_groups = max(
        tiling.count, min(count, math.ceil(count * count / tiles.PANEL_SCORES))
    )
    packed_pairs = tiling.parcels_above(threshold, num_groups)
    return per_group(
        packed_pairs,
        tiling.count,
        _build_ranked_lists,
        f"product_id bigint, {RECS_DDL}",
    )


def add_reverse_pairs(
    pairs: DataFrame, left: str = "id", right: str = "other_id"
) -> DataFrame:
    """Emit each pair followed by its reverse."""
    directions = F.array(
        F.struct(left, right),
        F.struct(F.col(right).alias(left), F.col(left).alias(right)),
    )
    return pairs.select(F.inline(directions), *pairs.drop(left, right).columns)


def _get_score_cutoffs(results: DataFrame, length: int) -> DataFrame:
    """Return ``id, bar``: the lowest score of a full list, or null if the id has unmerged lists."""
    pos = F.col("pos")
    cutoff = F.when(
        F.count_if(pos == 1) == 1, F.min(F.when(pos == length, F.col("score")))
    )
    return results.where(pos.isin(1, length)).groupBy("id").agg(cutoff.alias("bar"))


def _sample_vectors(vectors: DataFrame) -> np.ndarray:
    return np.array(
        [row.features for row in vectors.select("features").take(tiles.AXIS_VECTORS)]
    )


def _apply_per_vector(metric_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    @F.arrow_udf("double")
    def compute_metric(features: pa.Array) -> pa.Array:
        return pa.array(metric_fn(to_matrix(features)))

    return compute_metric("features")


def _compute_score_upper_bounds(items: DataFrame, axis: Axis) -> np.ndarray:
    """Compute an upper bound on a unit query's score over all items, per angle to the axis."""

    def compute_batch_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_bounds = axis.reach(to_matrix(batch["features"])).max(axis=0)
            yield pa.record_batch(
                {"angle": np.arange(len(batch_bounds)), "reach": batch_bounds}
            )

    partial_bounds = items.select("features").mapInArrow(
        compute_batch_bounds, "angle bigint, reach double"
    )
    bounds = np.zeros(len(ANGLES))
    for angle, bound in partial_bounds.groupBy("angle").max("reach").collect():
        bounds[angle] = bound
    return bounds + _REACH_SLACK * bounds.max()


def _compute_band_edges(items: DataFrame, count: int) -> list[float]:
    """Return each band's lowest ``promise``. Edges only divide the work and need not be exact."""
    num_bands = math.ceil(math.log(_blocks(count), BAND_GROWTH))
    first_band_fraction = _BAND_FILL * tiles.TILE_SIDE / count
    probabilities = [
        max(0.0, 1 - first_band_fraction * BAND_GROWTH**band)
        for band in range(num_bands)
    ]
    edges = items.approxQuantile("promise", probabilities, _QUANTILE_ERROR)
    return sorted({*edges, -math.inf}, reverse=True)


def _build_ranked_lists(_: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
    ids, other_ids, score_bits = unpack_record_blocks(rows, 3)
    scores = score_bits.view(np.float64)
    sort_keys = -scores.round(ORDER_DECIMALS)
    sorted_groups = [
        idx[np.lexsort((other_ids[idx], sort_keys[idx]))]
        for idx in group_indices_by_key(ids)
    ]
    order = np.concatenate(sorted_groups)
    starts, _ = find_runs(ids[order])
    entries = pa.StructArray.from_arrays(
        [other_ids[order], scores[order]], ["product_id", "score"]
    )
    recs = pa.ListArray.from_arrays(np.append(starts, len(order)), entries)
    yield pa.record_batch({"product_id": ids[order[starts]], "recs": recs})


def _choose_triangular_block_count(vectors: DataFrame, count: int) -> int:
    return max(
        _blocks(count),
        math.isqrt(4 * _choose_task_count(vectors, count * count // 2) - 1),
    )


def _tile_upper_triangle(vectors: DataFrame, num_blocks: int) -> Tiling:
    block = hash_bucket(num_blocks, "id")
    other_block = F.col("partner")

    def get_tile_id(low: Column, high: Column) -> Column:
        return F.when(low <= high, F.shiftright(high * (high + 1), 1) + low).alias(
            "tile"
        )

    return Tiling(
        queries=_copies(vectors, num_blocks, get_tile_id(block, other_block)).dropna(
            subset="tile"
        ),
        items=_copies(vectors, num_blocks, get_tile_id(other_block, block)).dropna(
            subset="tile"
        ),
        count=num_blocks * (num_blocks + 1) // 2,
    )


def _copies(vectors: DataFrame, num_other_blocks: int, tile_id: Column) -> DataFrame:
    other_block = F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1)))
    payload_columns = [
        name for name in ("id", "features", "bar") if name in vectors.columns
    ]
    return vectors.withColumn("partner", other_block).select(tile_id, *payload_columns)


def _blocks(vectors: int) -> int:
    return max(1, math.ceil(vectors / tiles.TILE_SIDE))


def _choose_task_count(df: DataFrame, num_scores: int) -> int:
    return min(get_parallelism(df), num_scores // tiles.MIN_TILE_SCORES + 1)
