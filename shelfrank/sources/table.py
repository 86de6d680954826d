"""Table definitions, schema validation and upsert merge strategies."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MergeStrategy = Callable[[DataFrame], DataFrame]

# Rows of a versioned table carry the number of the commit that wrote them.
COMMIT_COLUMN = "commit_no"

_VECTOR_TYPES = {"array<float>", "array<double>"}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


@dataclass(frozen=True)
class Table:
    """A table definition, independent of its storage location.

    Attributes:
        lookup_key: the id column used to bucket and sort rows, so that lookups skip most files.
        versioned: whether writes are atomic and the table supports upserts.
        merge: the strategy for combining an upserted row with the existing row for the same key.
            Must be associative. If unset, upserts only append.
    """

    name: str
    ddl: str
    lookup_key: str | None = None
    versioned: bool = False
    merge: MergeStrategy | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate column names and types, and select the table's columns.

        32-bit numeric types are widened, and vectors are cast to the table's precision.
        """
        dtypes = dict(df.dtypes)
        columns = []
        for field in self.schema:
            actual = dtypes.get(field.name, "missing")
            expected = field.dataType.simpleString()
            if actual == expected:
                columns.append(field.name)
            elif _widen_type(actual) == expected or {actual, expected} == _VECTOR_TYPES:
                columns.append(F.col(field.name).cast(expected))
            else:
                raise SchemaError(
                    f"{self.name}.{field.name} should be {expected} but is {actual}"
                )
        return df.select(*columns)


def merge_by_latest(*keys: str) -> MergeStrategy:
    """Return a merge strategy that keeps the most recently committed row for each key."""

    def merge(df: DataFrame) -> DataFrame:
        values = F.struct(*_value_columns(df, keys))
        latest_df = df.groupBy(*keys).agg(F.max_by(values, COMMIT_COLUMN).alias("row"))
        return latest_df.select(*keys, "row.*")

    return merge


def merge_by_sum(*keys: str) -> MergeStrategy:
    """Return a merge strategy that sums each value column by key."""

    def merge(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in _value_columns(df, keys)]
        return df.groupBy(*keys).agg(*sums)

    return merge


def _value_columns(df: DataFrame, keys: tuple[str, ...]) -> list[str]:
    return [name for name in df.columns if name not in (*keys, COMMIT_COLUMN)]


def _widen_type(type_name: str) -> str:
    return re.sub(r"\bfloat\b", "double", re.sub(r"\bint\b", "bigint", type_name))
