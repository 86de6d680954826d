"""Streaming sources and sinks backed by a folder or a Kafka topic."""

from dataclasses import dataclass, replace
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.sources import files
from shelfrank.sources.table import Table

# A record's sequence number encodes its timestamp in milliseconds since 2020, its partition, and
# the low bits of its offset. Topics with more partitions than this are rejected.
MAX_TOPIC_PARTITIONS = 1_024
_OFFSETS_PER_MILLISECOND = 8_192
_FIRST_MILLISECOND = 1_577_836_800_000


@dataclass(frozen=True)
class FolderChannel:
    """A file source or sink backed by an append-only folder. Reads also accept a single file."""

    path: str
    format: str = "parquet"
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        reader = spark.readStream.format(self.format).schema(table.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if files.is_file(spark, self.path):
            # The file source accepts a folder or a glob pattern, but not a plain file path.
            parent, separator, filename = self.path.rpartition("/")
            return reader.load(f"{parent}{separator}{{{filename}}}")
        return reader.load(self.path)

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an exactly-once append writer. Readers follow the file sink's commit log."""
        return messages.writeStream.format(self.format).option("path", self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic of UTF-8 text. Requires the ``spark-sql-kafka`` package on the classpath.

    Forwarded messages carry their sequence number and arrival time in two headers, and are
    deduplicated within ``resend_seconds``. Other records are ordered by record timestamp, including
    across partitions. Even a single partition is read by as many tasks as there are cores.
    """

    servers: str
    name: str
    starting_offsets: str = "latest"
    records_per_batch: int | None = None
    resend_seconds: int = 3_600

    def read(self, spark: SparkSession, table: Table) -> DataFrame:
        records = (
            spark.readStream.format("kafka").options(**self.read_options(spark)).load()
        )
        df = from_kafka_records(records, table)
        return (
            deduplicate_messages(df, self.resend_seconds)
            if "msg_no" in df.columns
            else df
        )

    def read_options(self, spark: SparkSession) -> dict:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": self.starting_offsets,
            "includeHeaders": "true",
            "minPartitions": spark.sparkContext.defaultParallelism,
        }
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = self.records_per_batch
        return options

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return an at-least-once Kafka writer. Duplicates carry the same ``msg_no`` header."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.name}
        return to_kafka_records(messages).writeStream.format("kafka").options(**options)


Channel = FolderChannel | KafkaTopic


def parse_channel(address: str) -> Channel:
    """Parse ``kafka://host:port/topic`` or a folder path. Query parameters set the other fields."""
    url = urlsplit(address)
    fields = {
        name: int(value) if value.isdigit() else value
        for name, value in parse_qsl(url.query)
    }
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.lstrip("/"), **fields)
    return FolderChannel(address.partition("?")[0], **fields)


def with_earliest_offsets(channel: Channel) -> Channel:
    """Return the channel set to the earliest offsets, so new consumers read existing records."""
    return (
        replace(channel, starting_offsets="earliest")
        if isinstance(channel, KafkaTopic)
        else channel
    )


def from_kafka_records(records: DataFrame, table: Table) -> DataFrame:
    """Convert Kafka records to a stream table's sequence number, arrival time and text columns."""

    def get_header(name: str) -> Column:
        first_match = F.get(F.filter("headers", lambda header: header.key == name), 0)
        return first_match.value.cast("string").try_cast("bigint")

    partition = F.when(
        F.col("partition") < MAX_TOPIC_PARTITIONS, F.col("partition")
    ).otherwise(
        F.raise_error(f"a topic may have {MAX_TOPIC_PARTITIONS} partitions at most")
    )
    high_bits = (
        F.unix_millis("timestamp") - _FIRST_MILLISECOND
    ) * MAX_TOPIC_PARTITIONS + partition
    sequence_no = (
        high_bits * _OFFSETS_PER_MILLISECOND
        + F.col("offset") % _OFFSETS_PER_MILLISECOND
    )
    return records.select(
        F.coalesce(get_header("msg_no"), sequence_no),
        F.coalesce(F.timestamp_micros(get_header("received_at")), "timestamp"),
        F.col("value").cast("string"),
    ).toDF(*table.schema.names)


def deduplicate_messages(messages: DataFrame, watermark_seconds: int) -> DataFrame:
    """Deduplicate by ``msg_no``. State expires by processing time, so no row is dropped as late."""
    timestamped_df = messages.withColumn("read_at", F.current_timestamp())
    watermarked_df = timestamped_df.withWatermark(
        "read_at", f"{watermark_seconds} seconds"
    )
    return watermarked_df.dropDuplicatesWithinWatermark(["msg_no"]).drop("read_at")


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with ``msg_no`` and ``received_at`` in headers."""

    def build_header(name: str, column: Column) -> Column:
        value = column.cast("string").cast("binary")
        return F.struct(F.lit(name).alias("key"), value.alias("value"))

    headers = build_header("msg_no", F.col("msg_no")), build_header(
        "received_at", F.unix_micros("received_at")
    )
    return messages.select(
        F.col("msg_key").cast("binary").alias("key"),
        F.col("message").cast("binary").alias("value"),
        F.array(*headers).alias("headers"),
    )
