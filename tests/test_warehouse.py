"""Tests for warehouse schemas, key lookups, atomic and idempotent writes, and scratch storage."""

from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfrank.functions.numbers import hash_bucket
from shelfrank.session import create_local_df
from shelfrank.sources import files, keys, layout, versions
from shelfrank.sources.keys import KeySet
from shelfrank.sources.releases import ReleaseStore
from shelfrank.sources.scratch import (
    IterationScope,
    materialize,
    new_scratch_folder,
    scratch_scope,
)
from shelfrank.sources.table import SchemaError, Table, merge_by_latest, merge_by_sum
from shelfrank.sources.versions import BatchId
from shelfrank.sources.warehouse import FORMATS
from shelfrank.tables import RATINGS
from tests.compare import assert_same_rows, executed_plan

TOTALS_TABLE = Table(
    "totals",
    "key bigint, value bigint",
    "key",
    versioned=True,
    merge=merge_by_sum("key"),
)
LATEST_TABLE = replace(TOTALS_TABLE, name="latest", merge=merge_by_latest("key"))


def create_key_value_df(spark, *rows):
    return create_local_df(spark, rows, TOTALS_TABLE.ddl).coalesce(1)


def test_conform_widens_numeric_types_and_reports_invalid_columns(spark):
    int_df = create_local_df(spark, [("x", 2, 1)], "note string, value int, key int")
    assert (
        TOTALS_TABLE.conform(int_df).schema.simpleString()
        == TOTALS_TABLE.schema.simpleString()
    )
    with pytest.raises(
        SchemaError, match="totals.value should be bigint but is missing"
    ):
        TOTALS_TABLE.conform(int_df.drop("value"))
    with pytest.raises(SchemaError, match="totals.key should be bigint but is string"):
        TOTALS_TABLE.conform(int_df.withColumn("key", F.col("note")))


@pytest.mark.parametrize("file_format", FORMATS)
def test_unversioned_table_round_trips_and_overwrites_all_buckets(
    odd_shop, target, file_format
):
    warehouse = replace(target, format=file_format, bucket_bytes=2_000)
    warehouse.write(RATINGS, odd_shop.ratings())
    assert_same_rows(warehouse.read(RATINGS), odd_shop.ratings())
    single_user_df = odd_shop.ratings().where("user_id = -5")
    warehouse.write(RATINGS, single_user_df)
    assert_same_rows(warehouse.read(RATINGS), single_user_df)


@pytest.mark.parametrize(
    ("listed", "broadcast", "strategy"),
    [
        (10, 10, "PushedFilters: [In(user_id"),
        (0, 10, "BroadcastHashJoin"),
        (0, 0, "SortMerge"),
    ],
)
def test_lookup_strategy_depends_on_key_count(
    spark, odd_shop, target, monkeypatch, configure, listed, broadcast, strategy
):
    monkeypatch.setattr(keys, "MAX_LISTED_KEYS", listed)
    monkeypatch.setattr(keys, "MAX_BROADCAST_KEYS", broadcast)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    replace(target, bucket_bytes=2_000).write(RATINGS, odd_shop.ratings())
    user_ids = [1, 1, -5, -(2**63), 2**63 - 1, 999, None]
    user_keys = KeySet(
        create_local_df(spark, zip(user_ids, strict=True), "id bigint"), "id"
    )
    result_df = target.read(RATINGS, user_keys)
    assert strategy in executed_plan(result_df)
    assert_same_rows(
        result_df, odd_shop.ratings().where(F.col("user_id").isin(user_ids))
    )


@pytest.mark.parametrize(
    "table", [LATEST_TABLE, replace(LATEST_TABLE, versioned=False)]
)
def test_lookup_prunes_buckets_when_keys_exceed_in_list_limit(spark, target, table):
    source_df = materialize(spark.range(20_000).selectExpr("id AS key", "id AS value"))
    warehouse = replace(
        target, bucket_bytes=layout.estimate_size_in_bytes(source_df) // 40 + 1
    )
    warehouse.write(table, source_df)
    lookup_df = source_df.where(hash_bucket(40, "key") < 4)
    result_df = warehouse.read(table, KeySet(lookup_df, "key"))
    assert lookup_df.count() > keys.MAX_LISTED_KEYS
    table_files = set(warehouse.read(table).inputFiles())
    assert (
        len(table_files.intersection(result_df.inputFiles())),
        len(table_files),
    ) == (4, 40)
    assert_same_rows(result_df, lookup_df)
    assert warehouse.read(table, KeySet(lookup_df.limit(0), "key")).isEmpty()


def test_snapshot_remains_readable_after_100_commits(spark, target):
    target.write(LATEST_TABLE, create_key_value_df(spark, (1, 10)))
    snapshot_df = target.read(LATEST_TABLE)
    updated_df = create_key_value_df(spark, (1, 11))
    for _ in range(100):
        target.write(LATEST_TABLE, updated_df)
    assert_same_rows(snapshot_df, [(1, 10)])


def test_old_releases_expire_and_their_directories_are_reused(spark, target):
    releases = ReleaseStore(replace(target, retention_seconds=0), "totals")
    for value in range(1, 7):
        releases.add({TOTALS_TABLE: create_key_value_df(spark, (1, value))})
    assert {
        version: release.is_live for version, release in releases.current().items()
    } == {5: False, 6: True}
    assert_same_rows(releases.current()[5].tables.read(TOTALS_TABLE), [(1, 5)])
    assert len(list(Path(target.root).glob("totals.releases/slot-*"))) == 3
    with pytest.raises(LookupError, match="no version 4"):
        releases.activate(4)


def test_upsert_is_idempotent_per_writer_and_batch(spark, target):
    for batch_id in (
        BatchId("a", 0),
        BatchId("a", 1),
        BatchId("b", 0),
        BatchId("a", 1),
        BatchId("a", 0),
    ):
        target.upsert(TOTALS_TABLE, create_key_value_df(spark, (1, 10)), batch_id)
    assert_same_rows(target.read(TOTALS_TABLE), [(1, 30)])


def test_failed_upsert_leaves_table_unchanged_and_can_be_retried(spark, target):
    target.write(TOTALS_TABLE, create_key_value_df(spark, (1, 10)))
    failing_df = spark.range(4).selectExpr(
        "id AS key", "IF(id < 3, 1L, raise_error('lost')) AS value"
    )
    with pytest.raises(PySparkException, match="lost"):
        target.upsert(TOTALS_TABLE, failing_df, BatchId("job", 0))
    assert_same_rows(target.read(TOTALS_TABLE), [(1, 10)])
    target.upsert(TOTALS_TABLE, create_key_value_df(spark, (1, 5)), BatchId("job", 0))
    assert_same_rows(target.read(TOTALS_TABLE), [(1, 15)])


def test_uncommitted_rows_are_not_visible(spark, target, monkeypatch):
    def fail_commit(*_):
        raise OSError("stopped")

    target.write(LATEST_TABLE, create_key_value_df(spark, (1, 10)))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "create_json", fail_commit)
        target.write(LATEST_TABLE, create_key_value_df(spark, (2, 20)))
    assert_same_rows(target.read(LATEST_TABLE), [(1, 10)])
    target.upsert(LATEST_TABLE, create_key_value_df(spark, (3, 30)), BatchId("job", 0))
    assert_same_rows(target.read(LATEST_TABLE), [(1, 10), (3, 30)])


def test_snapshot_is_isolated_from_table_overwrite(spark, target):
    target.write(LATEST_TABLE, create_key_value_df(spark, (1, 10)))
    snapshot_df = target.read(LATEST_TABLE)
    target.write(LATEST_TABLE, snapshot_df.withColumn("value", F.col("value") + 1))
    assert_same_rows(snapshot_df, [(1, 10)])
    assert_same_rows(target.read(LATEST_TABLE), [(1, 11)])


def test_upserts_are_compacted_into_bounded_number_of_directories(
    spark, target, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_LIVE_SLOTS", 3)
    target = replace(target, retention_seconds=0)
    for batch_no in range(14):
        for table in (TOTALS_TABLE, LATEST_TABLE):
            target.upsert(
                table,
                create_key_value_df(spark, (batch_no % 5, batch_no)),
                BatchId("job", batch_no),
            )
    assert_same_rows(
        target.read(TOTALS_TABLE), [(key, sum(range(key, 14, 5))) for key in range(5)]
    )
    assert_same_rows(
        target.read(LATEST_TABLE), [(key, max(range(key, 14, 5))) for key in range(5)]
    )
    assert len(list(Path(target.root, "latest.versions").iterdir())) <= 6


def test_first_upsert_merges_into_imported_unversioned_table(spark, target):
    create_key_value_df(spark, (1, 10), (2, 20)).write.parquet(
        target.location(LATEST_TABLE)
    )
    target.upsert(LATEST_TABLE, create_key_value_df(spark, (2, 21)), BatchId("job", 0))
    assert_same_rows(target.read(LATEST_TABLE), [(1, 10), (2, 21)])


def test_scratch_scope_deletes_only_its_own_files_from_checkpoint_dir(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = materialize(spark.range(3)).inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in scoped_path
    assert not files.exists(spark, scoped_path)
    assert unscoped_df.count() == 3


def test_iteration_scope_retains_latest_completed_step(spark):
    initial_df = materialize(spark.range(1))
    scope = IterationScope(spark)
    step_dfs = [initial_df]
    for _ in range(3):
        with scope.step():
            step_dfs.append(materialize(step_dfs[-1].selectExpr("id + 1 AS id")))
    with pytest.raises(ZeroDivisionError), scope.step():
        raise ZeroDivisionError
    assert [files.exists(spark, df.inputFiles()[0]) for df in step_dfs] == [
        True,
        False,
        False,
        True,
    ]
    assert_same_rows(step_dfs[-1], [(3,)])


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(mock_spark, "step")
