"""Shared helpers for document operators: join keys and materialization of intermediate tables.

A document table has ``doc_id`` and ``text``. Results are joined back to it on ``key``, a composite
of the id and a hash of the text. Null ids therefore need no special handling, duplicate rows get
the same results, and different texts with the same id get separate ones. Operators select the
columns they need before adding any, so extra input columns cannot cause name collisions.
"""

import pickle
from functools import partial

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.sources.scratch import materialize

KEY_DDL = "key struct<doc_id: bigint, text_hash: bigint>"

# Applied while materializing: clean up shuffle files on completion and keep Arrow batches small.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8000000",
}


def null_to_empty(column: str) -> Column:
    """Cast a column to string and replace nulls with empty strings, keeping its name."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias(column)


def document_id() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    return F.struct(
        document_id(), F.xxhash64(null_to_empty("text")).alias("text_hash")
    ).alias("key")


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``key``, a non-null ``text`` and ``extra_columns``."""
    return docs.select(document_key(), null_to_empty("text"), *extra_columns)


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join the documents against ``excluded`` on ``key``, keeping all their columns."""
    return (
        select_keyed_rows(docs)
        .join(store(excluded.select("key")), "key", "left_anti")
        .select("row.*")
    )


def join_findings(
    texts: DataFrame, results: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Join one result row per text, using a shuffle hash join to avoid sorting the texts.

    Results are never broadcast: they grow with the corpus, and their arrays are many times larger
    in memory than their file sizes suggest.
    """
    return texts.join(store(results).hint("shuffle_hash"), on, how)


def store(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` in the shared directory and let Spark clean up its shuffle files.

    The shuffle files are not needed once the table is written, and would otherwise fill the
    executors' disks until the next garbage collection. A join between materialized tables also
    gets its own shuffles, so adaptive query execution can split skewed partitions.
    """
    conf = frame.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _MATERIALIZE_CONF}
    try:
        for name, value in _MATERIALIZE_CONF.items():
            conf.set(name, value)
        return materialize(frame)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size with its code, so executors need no copy of the package."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object) -> None:
        self._model = model

    def __reduce__(self) -> tuple:
        # Serialize arrays out-of-band to avoid an extra copy on the driver and the executors.
        buffers = []
        pickled = cloudpickle.dumps(self._model, buffer_callback=buffers.append)
        return partial(pickle.loads, buffers=buffers), (pickled,)
