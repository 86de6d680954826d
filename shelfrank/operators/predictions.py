"""Score user-product pairs in bulk without shuffling a vector for every pair.

Users and products are hash-partitioned into blocks of bounded size, and each combination of a user
block and a product block is a tile. Each pair is assigned to one tile, and each vector is
replicated to all tiles of its block. This spreads the pairs of a skewed key, such as a popular
product or a shared account, across a whole row of tiles.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfrank.functions.arrays import to_matrix, to_values
from shelfrank.functions.numbers import hash_bucket
from shelfrank.operators.ratings import PAIR_KEY

# Approximate per-task limits on vector elements (for each side) and on pairs.
MAX_BLOCK_VALUES = 15_000_000
MAX_TILE_PAIRS = 2_000_000

_SCORING_BATCH_SIZE = 2_048


class PairTiles(NamedTuple):
    """A tile grid, defined by the number of user blocks and product blocks."""

    user_blocks: int
    product_blocks: int

    @classmethod
    def sized(
        cls,
        num_user_values: int,
        num_product_values: int,
        num_pairs: int,
        parallelism: int,
    ) -> "PairTiles":
        """Choose the fewest tiles that meet the target parallelism and the per-task limits."""
        value_counts = np.array([num_user_values, num_product_values])
        block_counts = np.maximum(1, -(-value_counts // MAX_BLOCK_VALUES))
        while block_counts.prod() < max(
            parallelism, math.ceil(num_pairs / MAX_TILE_PAIRS)
        ):
            block_counts[np.argmax(value_counts / block_counts)] += 1
        return cls(*block_counts.tolist())

    def copies(self, num_users: int, num_products: int) -> int:
        """Return the number of vectors shuffled after replication."""
        return num_users * self.product_blocks + num_products * self.user_blocks

    def predict(
        self, pairs: DataFrame, users: DataFrame, products: DataFrame, how: str
    ) -> DataFrame:
        """Add ``prediction, has_user`` to ``pairs``.

        Equivalent to joining with the ``id, features`` rows of ``users`` and ``products``.
        """

        def get_tile_id(user_block: Column, product_block: Column) -> Column:
            return (user_block * self.product_blocks + product_block).alias("pair_tile")

        def replicate_vectors(
            vectors: DataFrame, key: str, num_replicas: int, tile_id: Column
        ) -> DataFrame:
            other_block = F.explode(
                F.sequence(F.lit(0), F.lit(num_replicas - 1))
            ).alias("partner")
            side = F.lit(PAIR_KEY.index(key)).alias("side")
            return vectors.select("id", "features", other_block).select(
                tile_id, side, "id", "features"
            )

        user_tile_id = get_tile_id(
            hash_bucket(self.user_blocks, _id("id")), F.col("partner")
        )
        product_tile_id = get_tile_id(
            F.col("partner"), hash_bucket(self.product_blocks, _id("id"))
        )
        vectors = replicate_vectors(
            users, "user_id", self.product_blocks, user_tile_id
        ).union(
            replicate_vectors(products, "product_id", self.user_blocks, product_tile_id)
        )
        tiled_pairs = pairs.select(
            "*", get_tile_id(*map(hash_bucket, self, map(_id, PAIR_KEY)))
        )
        grouped_pairs, grouped_vectors = (
            df.repartitionById(math.prod(self), "pair_tile").groupBy("pair_tile")
            for df in (tiled_pairs, vectors)
        )
        prediction_fields = StructType.fromDDL("prediction double, has_user boolean")
        schema = StructType([*pairs.schema, *prediction_fields]).toNullable()
        return grouped_pairs.cogroup(grouped_vectors).applyInArrow(
            lambda left, right: _predict_tile(left, right, how), schema
        )


def _id(column: str) -> Column:
    """Cast an id to bigint, since equal ids need the same type to hash to the same value."""
    return F.col(column).cast("bigint")


def _predict_tile(pairs: pa.Table, vectors: pa.Table, how: str) -> pa.Table:
    ids = {key: pairs[key].cast(pa.int64()) for key in PAIR_KEY}
    indexed_pairs, features = pa.table({**ids, "row": np.arange(len(pairs))}), []
    for side, key in enumerate(PAIR_KEY):
        side_vectors = vectors.filter(pc.equal(vectors["side"], side))
        index_lookup = pa.table(
            {
                key: side_vectors["id"].cast(pa.int64()),
                f"{key}_at": np.arange(len(side_vectors)),
            }
        )
        join_type = "left outer" if how == "left" else "inner"
        indexed_pairs = indexed_pairs.join(
            index_lookup, key, join_type=join_type, use_threads=False
        )
        features.append(side_vectors["features"])
    vector_indices = [
        to_values(indexed_pairs[f"{key}_at"].fill_null(-1)) for key in PAIR_KEY
    ]
    has_vectors = np.minimum(*vector_indices) >= 0
    predictions = np.zeros(len(indexed_pairs))
    if has_vectors.any():
        predictions[has_vectors] = np.concatenate(
            [
                *_compute_dot_products(
                    *features,
                    vector_indices[0][has_vectors],
                    vector_indices[1][has_vectors],
                )
            ]
        )
    return (
        pairs.drop_columns("pair_tile")
        .take(indexed_pairs["row"])
        .append_column("prediction", pa.array(predictions, mask=~has_vectors))
        .append_column("has_user", pa.array(vector_indices[0] >= 0))
    )


def _compute_dot_products(
    user_vectors: pa.ChunkedArray,
    product_vectors: pa.ChunkedArray,
    user_indices: np.ndarray,
    product_indices: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield batches of dot products, summing terms in order to match ``vectors.dot`` exactly."""
    user_matrix = to_matrix(user_vectors)
    product_matrix = to_matrix(product_vectors)
    for start in range(0, len(user_indices), _SCORING_BATCH_SIZE):
        batch = slice(start, start + _SCORING_BATCH_SIZE)
        terms = np.multiply(
            user_matrix[user_indices[batch]],
            product_matrix[product_indices[batch]],
            dtype=np.float64,
        )
        yield sum(terms.T, np.zeros(len(terms)))
