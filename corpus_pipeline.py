"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Its result is
written as Parquet to the shared checkpoint directory and read back, so losing an executor
recomputes at most one stage. All stages but the last preserve the document schema, including extra
columns. See each stage's operator for how it handles nulls, empty texts, duplicate rows and empty
tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.corpus import store
from shelfrank.llm.decontamination import drop_contaminated
from shelfrank.llm.packing import pack_documents
from shelfrank.llm.pii import mask_personal_data
from shelfrank.llm.quality import drop_low_quality
from shelfrank.llm.queries import (
    PACKED_END_ID,
    read_table,
    resolve_vocabulary_file,
    with_checksums,
)
from shelfrank.llm.simhash import drop_near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those outside their language's perplexity band."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents sharing an n-gram with the benchmark table. Those with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. All rows are kept, and null texts remain null."""
    return mask_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return their segments with IDs and positions.

    A null text produces only the end token.
    """
    return with_checksums(
        pack_documents(docs, resolve_vocabulary_file(), PACKED_END_ID)
    )


STAGES = [
    ("quality_rules", keep_good),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
