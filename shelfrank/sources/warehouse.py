"""Table storage under a root path. All jobs read and write through a warehouse."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.session import run_concurrently
from shelfrank.sources import files, layout
from shelfrank.sources.keys import KeySet
from shelfrank.sources.scratch import new_scratch_folder
from shelfrank.sources.table import Table
from shelfrank.sources.versions import RETENTION_SECONDS, BatchId, VersionedFolder

FORMATS = ("parquet", "orc", "json")

_SELF_DESCRIBING_FORMATS = ("parquet", "orc")


@dataclass(frozen=True)
class Warehouse:
    """Stores each table as a file or directory at ``<root>/<name>.<format>``.

    Versioned tables are written to ``<root>/<name>.versions``. Until the first commit, reads fall
    back to an unversioned table of the same name, such as an imported one.

    Attributes:
        format: file format of unversioned tables.
        bucket_bytes: target bucket size for tables with a lookup key.
        locations: path overrides for unversioned tables, by table name.
        retention_seconds: how long a superseded version remains readable.
    """

    spark: SparkSession
    root: str
    format: str = "parquet"
    bucket_bytes: int = layout.BUCKET_BYTES
    locations: Mapping[str, str] = field(default_factory=dict)
    retention_seconds: float = RETENTION_SECONDS

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared checkpoint directory."""
        return cls(spark, new_scratch_folder(spark, "warehouse"))

    def location(self, table: Table) -> str:
        return self.locations.get(table.name, f"{self.root}/{table.name}.{self.format}")

    def progress_folder(self, job_name: str) -> str:
        """Return the checkpoint directory for a job that writes to this warehouse."""
        return f"{self.root}/_progress/{job_name}"

    def exists(self, table: Table) -> bool:
        return self.is_committed(table) or files.exists(
            self.spark, self.location(table)
        )

    def is_committed(self, table: Table) -> bool:
        """Return whether the table is versioned and has at least one commit."""
        return table.versioned and self._versions(table).exists()

    def read(self, table: Table, keys: KeySet | None = None) -> DataFrame:
        """Read the table and validate its schema, optionally filtering by lookup ``keys``."""
        return self.snapshot(table)(keys)

    def snapshot(self, table: Table) -> Callable[[KeySet | None], DataFrame]:
        """Return a reader for multiple lookups that must see the same table version."""
        if self.is_committed(table):
            return self._versions(table).snapshot()
        return partial(self._read_plain, table)

    def write(
        self, table: Table, df: DataFrame, batch_id: BatchId | None = None
    ) -> None:
        """Overwrite the table. Versioned writes are atomic and skip replayed batches."""
        if table.versioned:
            self._versions(table).replace(df, batch_id)
        else:
            self._write_plain(table, table.conform(df))

    def write_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite multiple tables concurrently."""
        run_concurrently(
            self.spark, [partial(self.write, *item) for item in dfs_by_table.items()]
        )

    def create(self, table: Table, df: DataFrame | None = None) -> None:
        """Create a versioned table if it does not exist, either empty or from ``df``."""
        if self.exists(table):
            return
        if df is None:
            self._versions(table).start_empty()
        else:
            self.write(table, df)

    def upsert(self, table: Table, updates_df: DataFrame, batch_id: BatchId) -> None:
        """Merge at most one row per key into a versioned table, atomically and exactly once."""
        if files.exists(self.spark, self.location(table)) and not self.is_committed(
            table
        ):
            self.write(table, self.read(table))
        self._versions(table).upsert(updates_df, batch_id)

    def _read_plain(self, table: Table, keys: KeySet | None) -> DataFrame:
        df = table.conform(self._scan_plain(table, keys))
        return df if keys is None else keys.restrict(df, table.lookup_key)

    def _scan_plain(self, table: Table, keys: KeySet | None) -> DataFrame:
        reader = self.spark.read.format(self.format)
        num_buckets = self._stored_buckets(table)
        if num_buckets:
            return layout.load(
                reader.schema(table.ddl), {self.location(table): num_buckets}, keys
            )
        if self.format not in _SELF_DESCRIBING_FORMATS:
            reader = reader.schema(table.ddl).option("mode", "FAILFAST")
        return reader.load(self.location(table))

    def _write_plain(self, table: Table, df: DataFrame) -> None:
        size_bytes = layout.estimate_size_in_bytes(df) if table.lookup_key else 0
        num_buckets = layout.bucket_count(size_bytes, self.bucket_bytes)
        layout.writer(df, table.lookup_key, num_buckets).save(
            self.location(table), self.format
        )
        if table.lookup_key:
            files.create_json(
                self.spark, self._layout_file(table), {"buckets": num_buckets}
            )

    def _stored_buckets(self, table: Table) -> int | None:
        if table.lookup_key and files.exists(self.spark, self._layout_file(table)):
            return files.read_json(self.spark, self._layout_file(table))["buckets"]
        return None

    def _layout_file(self, table: Table) -> str:
        return f"{self.location(table)}/_hash_buckets_of_{table.lookup_key}.json"

    def _versions(self, table: Table) -> VersionedFolder:
        if not table.versioned:
            raise ValueError(f"{table.name} is not a versioned table")
        root = f"{self.root}/{table.name}.versions"
        return VersionedFolder(
            self.spark, root, table, self.bucket_bytes, self.retention_seconds
        )
