from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from counterfoil.operators.core.versions import combine
from counterfoil.sources.inbox import Inbox
from counterfoil.sources.layout import BY_YEAR, Table
from counterfoil.sources.scratch import (
    materialize,
    scratch_scope,
    get_shared_folder,
    successive_steps,
)
from counterfoil.sources.warehouse import ConflictError, Warehouse
from tests.building import frame, utc_datetime
from tests.comparing import assert_same_rows, get_partition_filters

COLUMNS = {"id": "string", "created_at": "timestamp", "count": "bigint"}
PLAIN_TABLE = Table("plain", COLUMNS)
AGGREGATED_TABLE = Table(
    "summed", COLUMNS, BY_YEAR, merge=partial(combine, count="sum")
)

OLD = ("old", utc_datetime(2024, 12, 31, 23))
NEW = ("new", utc_datetime(2025, 1, 1))


@pytest.fixture
def warehouse(spark, work_dir):
    return Warehouse(spark, work_dir)


@pytest.fixture
def rows(spark):
    return frame(spark, COLUMNS, [(*OLD, 1), (*NEW, 1), (*NEW, 2)])


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert dict(warehouse.read(AGGREGATED_TABLE).dtypes) == COLUMNS
    assert warehouse.read(AGGREGATED_TABLE).isEmpty() and not warehouse.has(
        AGGREGATED_TABLE
    )


def test_failed_write_aborts_entire_transaction(warehouse, rows):
    with pytest.raises(PySparkException), warehouse.transaction({"stream": "0"}) as txn:
        txn.append(PLAIN_TABLE, rows)
        txn.append(
            AGGREGATED_TABLE,
            rows.repartition(1).withColumn("count", raise_error("broken")),
        )
    assert not warehouse.has(PLAIN_TABLE) and warehouse.last_batch("stream") is None
    assert len(warehouse.unreferenced_folders(PLAIN_TABLE)) == 1


def test_upserts_merge_on_read_and_compaction_preserves_rows(
    spark, warehouse, work_dir, rows
):
    for batch_df in (rows, rows.where("id = 'new'")):
        with warehouse.transaction() as txn:
            txn.upsert(AGGREGATED_TABLE, batch_df)
    expected = [(*OLD, 1), (*NEW, 6)]
    snapshot_df = Warehouse(spark, work_dir).read(AGGREGATED_TABLE)
    assert warehouse.compact(AGGREGATED_TABLE) == ["2025"]
    assert warehouse.compact(AGGREGATED_TABLE) == []
    assert_same_rows(snapshot_df, expected)
    assert_same_rows(warehouse.read(AGGREGATED_TABLE), expected)


def test_lookup_merges_matching_rows_and_uses_spark_partition_pruning(warehouse, rows):
    with warehouse.transaction() as txn:
        txn.append(AGGREGATED_TABLE, rows)
    matched_df = warehouse.lookup(
        AGGREGATED_TABLE, rows, ["id", "created_at"], "created_year = 2025"
    )
    assert_same_rows(matched_df, [(*NEW, 3)])
    assert all("= 2025" in predicate for predicate in get_partition_filters(matched_df))
    assert warehouse.lookup(
        AGGREGATED_TABLE, rows.limit(0), ["id", "created_at"]
    ).isEmpty()


def test_concurrent_writers_conflict_only_on_same_table(
    spark, warehouse, work_dir, rows
):
    concurrent_writer = Warehouse(spark, work_dir)
    with warehouse.transaction() as txn:
        txn.append(AGGREGATED_TABLE, rows)
        concurrent_writer.overwrite(PLAIN_TABLE, rows)
    with pytest.raises(ConflictError), warehouse.transaction() as txn:
        txn.append(PLAIN_TABLE, rows)
        concurrent_writer.overwrite(PLAIN_TABLE, rows.where("id = 'old'"))
    assert warehouse.has(AGGREGATED_TABLE)
    assert_same_rows(warehouse.read(PLAIN_TABLE), [(*OLD, 1)])


def test_commit_retries_with_next_version_after_collision(
    spark, warehouse, work_dir, rows, monkeypatch
):
    def create_text_after_concurrent_commit(name, text):
        monkeypatch.undo()
        Warehouse(spark, work_dir).create((AGGREGATED_TABLE, rows.limit(1)))
        warehouse.folder.create_text(name, text)

    monkeypatch.setattr(
        warehouse.folder, "create_text", create_text_after_concurrent_commit
    )
    warehouse.overwrite(PLAIN_TABLE, rows)
    assert (
        warehouse.version == 2
        and warehouse.has(PLAIN_TABLE)
        and warehouse.has(AGGREGATED_TABLE)
    )


def test_inbox_ignores_duplicate_deliveries(spark, work_dir, rows):
    inbox = Inbox(spark, work_dir, COLUMNS)
    inbox.deliver("first", rows)
    inbox.deliver("first", rows)
    assert inbox.read().count() == 3 and inbox.deliveries() == ["first"]


def test_scratch_scope_deletes_only_its_own_files(spark, rows):
    unscoped_df = materialize(rows)
    with scratch_scope(spark):
        scoped_files = [
            Path(urlparse(uri).path) for uri in materialize(rows).inputFiles()
        ]
        assert all(
            file.is_relative_to(urlparse(get_shared_folder(spark)).path)
            for file in scoped_files
        )
    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_shared_folder(mock_spark) == "hdfs:///shared/counterfoil"


def test_new_reader_loads_latest_version(spark, warehouse, work_dir):
    for batch_id in range(13):
        with warehouse.transaction({"stream": str(batch_id)}):
            assert Warehouse(spark, work_dir).version == batch_id
    assert warehouse.last_batch("stream") == "12"


def test_incremental_compaction_rewrites_each_row_only_once(warehouse, rows):
    for batch_number in range(1, 5):
        with warehouse.transaction() as txn:
            txn.upsert(AGGREGATED_TABLE, rows)
        assert warehouse.compact(AGGREGATED_TABLE, at_folders=2) == (
            [] if batch_number % 2 else ["2024", "2025"]
        )
    assert len(warehouse.state(AGGREGATED_TABLE).folders["2025"]) == 2
    assert_same_rows(warehouse.read(AGGREGATED_TABLE), [(*OLD, 4), (*NEW, 12)])


def test_successive_steps_retains_only_latest_checkpoint(spark, rows):
    with successive_steps(spark) as checkpoint:
        first_df = checkpoint(rows)
        second_df = checkpoint(first_df.where("id = 'new'"))
        files = [
            Path(urlparse(df.inputFiles()[0]).path) for df in (first_df, second_df)
        ]
        assert [file.exists() for file in files] == [
            False,
            True,
        ] and second_df.count() == 2
    assert not files[1].exists()
