import pytest
from pyspark.errors import PySparkException

from counterfoil.model import ORIGINAL_TRANSACTION, TRANSACTION
from counterfoil.operators.migration import ColumnMigration
from counterfoil.plans.migration.jobs import (
    LIVE_TRANSACTIONS,
    NEW_COLUMN,
    PLACEHOLDER_BATCH_ID,
    TRANSACTIONS,
    validate_required_column,
)
from counterfoil.sources.warehouse import Warehouse
from tests.building import frame, transaction, utc_datetime
from tests.comparing import assert_matches_sql, collect_rows


@pytest.fixture
def migration(spark, work_dir):
    """Return a migration for a table with the original schema and two yearly partitions."""
    warehouse = Warehouse(spark, work_dir)
    rows = [
        transaction(str(year), "SETTLED", utc_datetime(year, 1, 1))
        for year in (2024, 2025)
    ]
    warehouse.create((TRANSACTIONS, frame(spark, ORIGINAL_TRANSACTION, rows)))
    return ColumnMigration(
        warehouse, TRANSACTIONS, NEW_COLUMN, "string", PLACEHOLDER_BATCH_ID
    )


def write(migration, schema, *rows):
    with migration.warehouse.transaction() as txn:
        txn.append(TRANSACTIONS, frame(migration.warehouse.spark, schema, rows))


def read_batch_ids(migration):
    return dict(
        collect_rows(migration.warehouse.read(TRANSACTIONS).select("id", NEW_COLUMN))
    )


def folders(migration):
    return migration.warehouse.state(TRANSACTIONS).folders


def test_backfill_resumes_without_rewriting_completed_partitions(migration):
    original_folders = folders(migration)
    migration.add()
    assert folders(migration) == original_folders
    assert migration.warehouse.read(TRANSACTIONS).columns == list(TRANSACTION)
    write(
        migration, TRANSACTION, transaction("2026", "SETTLED", settlement_batch_id="")
    )

    snapshot_df = migration.warehouse.read(TRANSACTIONS)
    assert migration.backfill(max_partitions=1) == {2024: 1}
    intermediate_folders = folders(migration)
    assert migration.backfill() == {2025: 1}
    assert [
        year
        for year in intermediate_folders
        if folders(migration)[year] != intermediate_folders[year]
    ] == ["2025"]
    assert read_batch_ids(migration) == {
        "2024": PLACEHOLDER_BATCH_ID,
        "2025": PLACEHOLDER_BATCH_ID,
        "2026": "",
    }
    assert snapshot_df.where(f"{NEW_COLUMN} IS NULL").count() == 2


def test_nulls_are_rejected_only_while_column_is_required(migration):
    migration.add()
    assert not migration.try_require()
    write(migration, ORIGINAL_TRANSACTION, transaction("old writer", "PENDING"))

    migration.migrate()
    version = migration.warehouse.version
    migration.migrate()
    with pytest.raises(PySparkException, match="is required"):
        write(migration, TRANSACTION, transaction("refused", "PENDING"))
    assert migration.warehouse.version == version

    write(
        migration,
        TRANSACTION,
        transaction("real", "PENDING", settlement_batch_id="batch"),
    )
    migration.undo_backfill()
    write(migration, TRANSACTION, transaction("admitted", "PENDING"))
    assert read_batch_ids(migration) == dict.fromkeys(
        ["2024", "2025", "old writer", "admitted"]
    ) | {"real": "batch"}


@pytest.mark.parametrize("steps", [[], ["add"], ["add", "backfill", "require"]])
def test_rollback_from_any_step_restores_original_schema_and_is_idempotent(
    migration, steps
):
    for step in steps:
        getattr(migration, step)()
    migration.roll_back()
    version = migration.warehouse.version
    migration.roll_back()
    assert migration.warehouse.version == version
    assert migration.warehouse.read(TRANSACTIONS).columns == list(ORIGINAL_TRANSACTION)
    migration.add()
    assert read_batch_ids(migration) == {"2024": None, "2025": None}


def test_column_without_nulls_is_marked_required(spark, extract, work_dir):
    data_dir = extract(
        ledger_transactions=[transaction("t", "SETTLED", settlement_batch_id="")] * 2
    )
    assert assert_matches_sql(spark, validate_required_column, data_dir, work_dir) == [
        (2026, 1, 0, True, True)
    ]
    assert Warehouse(spark, work_dir).state(TRANSACTIONS).required == [NEW_COLUMN]


def test_backfill_counts_only_latest_version_per_key(spark, work_dir):
    warehouse = Warehouse(spark, work_dir)
    for posting_no, batch_id in enumerate([None, "filled"]):
        rows = [
            transaction(
                str(year), "SETTLED", utc_datetime(year, 1, 1), posting_no=posting_no
            )
            for year in range(2024, 2027)
        ]
        rows[0][NEW_COLUMN] = batch_id
        with warehouse.transaction() as txn:
            txn.upsert(LIVE_TRANSACTIONS, frame(spark, LIVE_TRANSACTIONS.columns, rows))
    migration = ColumnMigration(
        warehouse, LIVE_TRANSACTIONS, NEW_COLUMN, "string", PLACEHOLDER_BATCH_ID
    )
    assert migration.backfill(max_partitions=1) == {2025: 1}
    assert migration.backfill() == {2026: 1}
