"""Column expressions for factor vectors stored as arrays. Arithmetic uses double precision."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfrank.functions.arrays import VectorFormat
from shelfrank.functions.numbers import is_finite


def is_valid_vector(vector: Column, rank: int) -> Column:
    """Check whether the vector has exactly ``rank`` elements, all finite."""
    return (F.size(vector) == rank) & F.forall(vector, is_finite)


def is_nonzero_vector(vector: Column) -> Column:
    return F.exists(vector, lambda x: x != 0)


def dot(left: Column, right: Column) -> Column:
    return _array_sum(F.zip_with(left, right, lambda a, b: a.cast("double") * b))


def norm(vector: Column) -> Column:
    return F.sqrt(dot(vector, vector))


def packed_dot(left: Column, right: Column) -> Column:
    """Compute the dot product of binary-packed float32 vectors. Inputs must not be null."""
    decode = VectorFormat("float", packed=True).decode

    @F.arrow_udf("double")
    def row_dots(lhs: pa.Array, rhs: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum("ij,ij->i", decode(lhs), decode(rhs), dtype=np.float64)
        )

    return row_dots(left, right)


def euclidean_distance(left: Column, right: Column) -> Column:
    return F.sqrt(
        _array_sum(F.transform(difference(left, right), lambda diff: diff * diff))
    )


def difference(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: a.cast("double") - b)


def l2_normalize(vector: Column) -> Column:
    """Scale the vector to unit length. The vector must be nonzero."""
    return F.aggregate(
        vector,
        F.lit(0.0),
        lambda acc, x: acc + x.cast("double") * x,
        lambda sum_squares: F.transform(vector, lambda x: x / F.sqrt(sum_squares)),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
