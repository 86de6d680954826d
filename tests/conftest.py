import os
import time
from collections.abc import Callable, Iterator
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfrank.queries.inputs import InputWarehouse
from shelfrank.session import build_session
from shelfrank.sources.warehouse import Warehouse
from tests.shop import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    options = {
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.local.dir": str(tmp_path_factory.mktemp("local")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        # Fail on implicit cross joins caused by a missing join condition.
        "spark.sql.crossJoin.enabled": "false",
        # Use an unusual time zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        # The tests run many tiny jobs, so tune for startup latency over throughput.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("tests", "local[4]", **options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_shop(spark: SparkSession, sample_root: Path) -> InputWarehouse:
    return InputWarehouse(spark, str(sample_root / "sf0.001"))


@pytest.fixture(scope="session")
def sample_shop(spark: SparkSession, sample_root: Path) -> InputWarehouse:
    return InputWarehouse(spark, str(sample_root / "sf0.01"))


@pytest.fixture(scope="session")
def odd_shop(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> InputWarehouse:
    return InputWarehouse(
        spark, write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty_shop(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> InputWarehouse:
    return InputWarehouse(spark, write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture
def target(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "target"))


@pytest.fixture
def scratch_bytes(spark: SparkSession) -> Callable[[], int]:
    """Return a function that measures the bytes the test has added to the checkpoint directory."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    initial_dirs = set(checkpoint_dir.iterdir())

    def get_added_bytes() -> int:
        new_paths = (
            path
            for directory in set(checkpoint_dir.iterdir()) - initial_dirs
            for path in directory.rglob("*")
        )
        return sum(path.stat().st_size for path in new_paths)

    return get_added_bytes


@pytest.fixture
def shuffle_bytes(spark: SparkSession) -> Callable[[], int]:
    """Return a function that measures the size of the shuffle files the test has left on disk."""

    def get_shuffle_file_sizes() -> dict[str, int]:
        file_sizes = {}
        for directory, _, filenames in os.walk(spark.conf.get("spark.local.dir")):
            for name in filenames:
                with suppress(FileNotFoundError):
                    file_sizes[name] = Path(directory, name).stat().st_size
        return {
            name: size
            for name, size in file_sizes.items()
            if name.startswith("shuffle_")
        }

    initial_sizes = get_shuffle_file_sizes()

    def get_added_bytes() -> int:
        # Spark cleans up shuffle files asynchronously.
        time.sleep(2)
        return sum(
            size
            for name, size in get_shuffle_file_sizes().items()
            if name not in initial_sizes
        )

    return get_added_bytes


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
