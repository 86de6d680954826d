"""Intermediate tables in the cluster's shared checkpoint folder.

They survive executor loss, truncate the lineage of iterative jobs, and give the optimizer accurate
size statistics.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources import files

_scope_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)
_step_folders: ContextVar[list[str] | None] = ContextVar("step_folders", default=None)

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of config values to restore, one per in-flight write, oldest first.
_saved_settings: dict[SparkSession, list[str]] = {}
_settings_lock = threading.Lock()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """A fresh location under ``spark.checkpoint.dir`` that nothing else uses."""
    folder = f"{_get_checkpoint_root(spark)}/shelfrank-{label}-{uuid.uuid4().hex}"
    for tracked_folders in (_scope_folders.get(), _step_folders.get()):
        if tracked_folders is not None:
            tracked_folders.append(folder)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to shared storage and read it back, so that it is computed only once.

    The folder is deleted when the enclosing ``scratch_scope`` exits, or on application exit if
    there is no scope.
    """
    spark = frame.sparkSession
    folder = new_scratch_folder(spark, "step")
    frame.write.parquet(folder)
    if _scope_folders.get() is None:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(frame.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the folders allocated by ``new_scratch_folder`` within the block.

    Results needed afterwards must be saved elsewhere before the block exits.
    """
    tracked_folders: list[str] = []
    token = _scope_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        _remove_folders(spark, tracked_folders)


def materialize_and_free_shuffles(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` with shuffle file cleanup enabled.

    Shuffle files would otherwise fill the executors' disks until the next garbage collection.
    """
    spark = frame.sparkSession
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(frame)
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_settings[spark].pop())
            if not _saved_settings[spark]:
                del _saved_settings[spark]


def materialize_with_cleanup(
    spark: SparkSession,
    build_fn: Callable[[], DataFrame],
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Run ``build_fn``, store its result with ``materialize_fn``, and delete its intermediates."""
    tracked_folders: list[str] = []
    token = _scope_folders.set(tracked_folders)
    try:
        try:
            result = build_fn()
        finally:
            _scope_folders.reset(token)
        return materialize_fn(result)
    finally:
        _remove_folders(spark, tracked_folders)


class IterationScope:
    """Scratch scope for a loop in which each step reads only the previous step's output.

    When a step completes, the previous step's folders are deleted. At most two steps are stored
    at a time, regardless of the number of iterations.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._latest: list[str] = []

    @contextmanager
    def step(self) -> Iterator[None]:
        tracked_folders: list[str] = []
        token = _step_folders.set(tracked_folders)
        try:
            yield
        finally:
            _step_folders.reset(token)
        _remove_folders(self._spark, self._latest)
        self._latest = tracked_folders


def _remove_folders(spark: SparkSession, folders: list[str]) -> None:
    for folder in folders:
        file_system, hadoop_path = files.resolve_hadoop_path(spark, folder)
        file_system.delete(hadoop_path, True)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfrank-"))
    return sc.getCheckpointDir()
