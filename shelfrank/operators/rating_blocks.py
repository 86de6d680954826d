"""Per-user and per-product ridge regression, the ALS step used for training and fold-in.

With the vectors ``x`` of the other side fixed, an id with ``n`` ratings gets the vector ``v`` that
minimises ``sum((score - v.x)^2) + regularisation * n * |v|^2``.

Users and products are each hash-partitioned into blocks of bounded size, and the ratings are
grouped once per side. Every id also lists its ``readers``, the blocks of the other side that need
its vector. A step therefore takes one shuffle, which sends a vector once per block and no ratings.

A skewed id is salted across several blocks. Each split yields partial normal equations, which
Spark sums before they are solved.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.arrays import (
    VectorFormat,
    group_indices_by_key,
    get_list_spans,
    flatten_list_values,
    to_list_array,
    to_matrix,
    to_values,
)
from shelfrank.functions.numbers import hash_bucket
from shelfrank.functions.ridge import RidgeSolver
from shelfrank.operators.joins import find_skewed_keys, with_salt_counts
from shelfrank.operators.ratings import OTHER_KEY, PAIR_KEY
from shelfrank.sources.scratch import materialize_and_free_shuffles

# Approximate per-task limits on rated pairs and on received vector elements.
MAX_BLOCK_PAIRS = 1_000_000
MAX_BLOCK_VALUES = 50_000_000

# Minimum number of rated pairs that justifies a separate block or split.
MIN_BLOCK_PAIRS = 8_000

# Vector elements per numpy batch; small enough to fit in the CPU cache.
_STACK_VALUES = 100_000


class RatingBlocks:
    """The output of ``aggregate_pair_totals``, partitioned for solving vectors up to size ``rank``.

    There are at least ``tasks`` blocks if there are enough pairs to fill them. Use as a context
    manager to cache the blocks across repeated solves.
    """

    def __init__(self, pairs: DataFrame, rank: int, tasks: int) -> None:
        pairs = materialize_and_free_shuffles(pairs)
        pair_count, id_count, max_pairs_per_id = _sizes(pairs)
        self.is_empty = pair_count == 0
        self._blocks = _choose_block_count(pair_count, id_count, rank, tasks)
        pairs_per_block = min(pair_count // self._blocks, MAX_BLOCK_VALUES // rank)
        pairs_per_split = max(MIN_BLOCK_PAIRS, pairs_per_block // 4)
        self._split_keys = {
            key
            for key, max_pairs in max_pairs_per_id.items()
            if max_pairs > pairs_per_split
        }
        assigned_pairs = self._dealt(pairs, pairs_per_split)
        self._sides = {key: self._grouped(assigned_pairs, key) for key in PAIR_KEY}

    def __enter__(self) -> "RatingBlocks":
        for side in self._sides.values():
            side.persist()
        return self

    def __exit__(self, *_: object) -> None:
        for side in self._sides.values():
            side.unpersist()

    @property
    def count(self) -> int:
        """The number of blocks per side, which is also the number of tasks per step."""
        return self._blocks

    def ids(self, key: str) -> DataFrame:
        """Return ``id, readers`` for one side. Add ``features`` to pass the result to ``solve``."""
        return self._sides[key].select("id", "readers")

    def solve(
        self,
        key: str,
        fixed_factors: DataFrame,
        ridge: RidgeSolver,
        form: VectorFormat,
        stored: bool = False,
    ) -> DataFrame:
        """Return ``id, rating_count, readers, features, squared_error`` per id in column ``key``.

        ``fixed_factors`` holds ``id, readers, features`` for the entire other side. With ``stored``,
        the result is materialized once, which truncates its lineage and frees its shuffle files.
        """
        ddl = (
            "id bigint, rating_count bigint, readers array<int>, "
            f"features {form.ddl}, squared_error double"
        )
        replicated = fixed_factors.selectExpr(
            "explode(readers) AS reader", "id AS other_id", "features"
        )
        solved = (
            self._sides[key]
            .groupBy("block")
            .cogroup(
                replicated.repartitionById(self._blocks, "reader").groupBy("reader")
            )
            .applyInArrow(
                lambda ids, vectors: _solve_block(ridge, form, ids, vectors),
                f"{ddl}, equations array<double>",
            )
        )
        if key not in self._split_keys:
            unsplit = solved.drop("equations")
            return materialize_and_free_shuffles(unsplit) if stored else unsplit

        solved = materialize_and_free_shuffles(solved)
        unsplit = solved.where(F.col("equations").isNull()).drop("equations")
        summed_equations = (
            solved.dropna(subset="equations")
            .groupBy("id")
            .agg(
                F.sum("rating_count").alias("rating_count"),
                F.sum("squared_error").alias("square_sum"),
                vector_to_array(Summarizer.sum(array_to_vector("equations"))).alias(
                    "equations"
                ),
            )
            .withColumn("readers", F.sequence(F.lit(0), F.lit(self._blocks - 1)))
        )
        return unsplit.unionByName(
            summed_equations.mapInArrow(partial(_solve_equations, ridge, form), ddl)
        )

    def _dealt(self, pairs: DataFrame, pairs_per_split: int) -> DataFrame:
        """Assign each pair to a block on each side, and flag the ids that are split by salting."""
        assigned = pairs
        for key in PAIR_KEY:
            if key in self._split_keys:
                assigned = with_salt_counts(
                    assigned, find_skewed_keys(pairs, [key], pairs_per_split), [key]
                )
            else:
                assigned = assigned.withColumn("pieces", F.lit(1))
            salt = hash_bucket(F.col("pieces"), OTHER_KEY[key])
            block_columns = {
                f"{key}_block": (hash_bucket(self._blocks, key) + salt) % self._blocks,
                f"{key}_is_split": F.col("pieces") > 1,
            }
            assigned = assigned.withColumns(block_columns).drop("pieces")
        return assigned

    def _grouped(self, assigned_pairs: DataFrame, key: str) -> DataFrame:
        """Aggregate to one row per id or split of an id, with its pairs in parallel arrays."""
        other_key = OTHER_KEY[key]
        pairs = assigned_pairs.withColumnsRenamed(
            {key: "id", f"{key}_block": "block", f"{key}_is_split": "is_split"}
        )
        rated_pairs = F.collect_list(F.struct(other_key, "rating_count", "score_sum"))
        return (
            pairs.repartitionById(self._blocks, "block")
            .groupBy("block", "id", "is_split")
            .agg(
                F.sum("rating_count").alias("rating_count"),
                F.sum("square_sum").alias("square_sum"),
                F.collect_set(f"{other_key}_block").alias("readers"),
                rated_pairs.getField(other_key).alias("others"),
                rated_pairs.getField("rating_count").alias("counts"),
                rated_pairs.getField("score_sum").alias("sums"),
            )
        )


def _sizes(pairs: DataFrame) -> tuple[int, int, dict[str, int]]:
    """Return the pair count, the larger side's id count, and each side's maximum pairs per id."""
    side_stats = (
        pairs.unpivot([], list(PAIR_KEY), "key", "id")
        .groupBy("key", "id")
        .agg(F.count("*").alias("size"))
        .groupBy("key")
        .agg(
            F.sum("size").alias("pairs"),
            F.count("*").alias("ids"),
            F.max("size").alias("most"),
        )
        .collect()
    )
    if not side_stats:
        return 0, 0, {}
    return (
        side_stats[0].pairs,
        max(row.ids for row in side_stats),
        {row.key: row.most for row in side_stats},
    )


def _choose_block_count(pair_count: int, id_count: int, rank: int, tasks: int) -> int:
    """Choose the fewest blocks that keep tasks busy and within size limits, to reduce shuffling."""
    pairs_per_block = MAX_BLOCK_PAIRS
    if id_count * rank > MAX_BLOCK_VALUES:
        # A block cannot hold all of a side's vectors, and each pair may need a different one.
        pairs_per_block = min(pairs_per_block, MAX_BLOCK_VALUES // rank)
    if pair_count <= tasks * pairs_per_block:
        return min(tasks, pair_count // MIN_BLOCK_PAIRS + 1)
    return tasks * math.ceil(pair_count / pairs_per_block / tasks)


def _solve_block(
    ridge: RidgeSolver, form: VectorFormat, ids: pa.Table, vectors: pa.Table
) -> pa.Table:
    """Solve a block's unsplit ids. Split ids get a zero vector and their partial ``equations``."""
    fixed_factors = form.decode(vectors["features"])
    rank = fixed_factors.shape[1]
    factor_indices = to_values(
        pc.index_in(pc.list_flatten(ids["others"]), vectors["other_id"])
    )
    # A pair rated n times has the same weight as n rows with its mean score.
    weights = np.sqrt(flatten_list_values(ids["counts"]))
    targets = flatten_list_values(ids["sums"]) / weights
    starts, lengths = get_list_spans(ids["others"])
    counts = to_values(ids["rating_count"])
    is_split = to_values(ids["is_split"])

    def build_regression_inputs(batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        idx = starts[batch, None] + np.arange(lengths[batch[0]])
        return (
            fixed_factors.take(factor_indices[idx], axis=0) * weights[idx, None],
            targets[idx, None],
        )

    features = np.zeros((len(ids), rank))
    explained = np.zeros(len(ids))
    for batch in _batch_by_pair_count(np.flatnonzero(~is_split), lengths, rank):
        features[batch], explained[batch] = ridge.fit(
            *build_regression_inputs(batch), counts[batch]
        )

    equations = np.empty((is_split.sum(), rank * (rank + 1)))
    for i, split_index in enumerate(np.argwhere(is_split)):
        design, split_targets = build_regression_inputs(split_index)
        equations[i] = np.dstack(
            [design.mT @ design, design.mT @ split_targets]
        ).ravel()
    equation_indices = pa.array(np.cumsum(is_split) - 1, mask=~is_split)
    solution_columns = _build_solution_columns(ids, form.encode(features), explained)
    return pa.table(
        {
            **solution_columns,
            "equations": to_list_array(equations).take(equation_indices),
        }
    )


def _solve_equations(
    ridge: RidgeSolver, form: VectorFormat, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        equations = to_matrix(batch["equations"])
        rank = math.isqrt(equations.shape[1])
        gram, moments = np.dsplit(equations.reshape(-1, rank, rank + 1), [rank])
        features, explained = ridge.solve(
            gram, moments, to_values(batch["rating_count"])
        )
        yield pa.record_batch(
            _build_solution_columns(batch, form.encode(features), explained)
        )


def _build_solution_columns(
    ids: pa.Table | pa.RecordBatch, features: pa.Array, explained: np.ndarray
) -> dict:
    return {
        "id": ids["id"],
        "rating_count": ids["rating_count"],
        "readers": ids["readers"].cast(pa.list_(pa.int32())),
        "features": features,
        "squared_error": to_values(ids["square_sum"]) - explained,
    }


def _batch_by_pair_count(
    row_indices: np.ndarray, pair_counts: np.ndarray, rank: int
) -> Iterator[np.ndarray]:
    """Yield batches of ``row_indices`` with equal pair counts, each solvable in one numpy call."""
    for positions in group_indices_by_key(pair_counts[row_indices]):
        group = row_indices[positions]
        batch_size = max(
            1, _STACK_VALUES // (max(pair_counts[group[0]], rank // 4) * rank)
        )
        yield from np.split(group, range(batch_size, len(group), batch_size))
