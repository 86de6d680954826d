"""Atomic, versioned releases of related tables, such as a model's user and product factors."""

import time
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame

from shelfrank.sources import files
from shelfrank.sources.table import Table
from shelfrank.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Release:
    """A single version's immutable tables and writer-supplied metadata."""

    tables: Warehouse
    notes: dict
    is_live: bool


@dataclass(frozen=True)
class ReleaseStore:
    """Numbered versions under ``<root>/<name>.releases``, one of which is live.

    Each version is written to its own folder and then committed with a small manifest file, so its
    tables become visible atomically. Adding a version expires those that have been inactive for the
    warehouse's retention period, and later versions reuse their folders. ``keep_all`` disables
    expiry. Concurrent writers are not supported.
    """

    warehouse: Warehouse
    name: str
    keep_all: bool = False

    def current(self) -> dict[int, Release]:
        """Return the unexpired versions in ascending order."""
        return {
            entry["version"]: Release(
                self._tables(entry["slot"]), entry["notes"], not entry["idle_since"]
            )
            for entry in self._latest()[1]
        }

    def first_version(self) -> int:
        """Return the first version added, even if it has expired."""
        return files.read_json(self.warehouse.spark, self._path(1))["versions"][0][
            "version"
        ]

    def add(
        self,
        table_data: Mapping[Table, DataFrame],
        metadata: dict | None = None,
        version: int | None = None,
        activate: bool = True,
    ) -> int:
        """Write a release and return its version, which defaults to the next in sequence."""
        manifest_no, entries = self._latest()
        version = version or max((entry["version"] for entry in entries), default=0) + 1
        slot = next(
            index
            for index in count()
            if all(entry["slot"] != index for entry in entries)
        )
        self._tables(slot).write_all(table_data)
        now = time.time()
        cutoff = 0 if self.keep_all else now - self.warehouse.retention_seconds
        retained = [
            entry
            for entry in entries
            if not entry["idle_since"] or entry["idle_since"] > cutoff
        ]
        retained.append(
            {
                "version": version,
                "slot": slot,
                "notes": metadata or {},
                "idle_since": now,
            }
        )
        self._announce(
            manifest_no + 1,
            _mark_live_version(retained, version) if activate else retained,
        )
        return version

    def activate(self, version: int) -> None:
        """Set an unexpired version as the live version."""
        manifest_no, entries = self._latest()
        if all(entry["version"] != version for entry in entries):
            raise LookupError(f"{self._root} has no version {version}")
        self._announce(manifest_no + 1, _mark_live_version(entries, version))

    @property
    def _root(self) -> str:
        return f"{self.warehouse.root}/{self.name}.releases"

    def _tables(self, slot: int) -> Warehouse:
        return replace(self.warehouse, root=f"{self._root}/slot-{slot}", locations={})

    def _latest(self) -> tuple[int, list[dict]]:
        spark = self.warehouse.spark
        paths = files.glob_paths(spark, f"{self._root}/_announcement-*.json")
        manifest = (
            files.read_json(spark, max(paths))
            if paths
            else {"number": 0, "versions": []}
        )
        return manifest["number"], manifest["versions"]

    def _path(self, manifest_no: int) -> str:
        return f"{self._root}/_announcement-{manifest_no:010}.json"

    def _announce(self, manifest_no: int, entries: list[dict]) -> None:
        manifest = {"number": manifest_no, "versions": entries}
        files.create_json(self.warehouse.spark, self._path(manifest_no), manifest)


def _mark_live_version(entries: list[dict], live_version: int) -> list[dict]:
    now = time.time()
    return [
        entry
        | {
            "idle_since": (
                None if entry["version"] == live_version else entry["idle_since"] or now
            )
        }
        for entry in entries
    ]
