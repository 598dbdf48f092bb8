"""Jobs that introduce the column `settlement_batch_id` on transactions, or take it back."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from counterfoil import model
from counterfoil.functions.codes import map_codes
from counterfoil.operators.changes import inspection
from counterfoil.operators.migration import ColumnMigration, compute_daily_coverage
from counterfoil.operators.posting.journal import POSTED_TRANSACTIONS, Journal
from counterfoil.sources.extract import read_ledger, read_table
from counterfoil.sources.layout import BY_YEAR, Table
from counterfoil.sources.scratch import materialize, scratch_scope
from counterfoil.sources.warehouse import Warehouse
from counterfoil.streaming.commands import split_backlog

NEW_COLUMN = "settlement_batch_id"
# The all-zero UUID marks transactions that predate settlement batches.
PLACEHOLDER_BATCH_ID = "00000000-0000-0000-0000-000000000000"
FIRST_BATCH_ID = "ba7c0000-0000-4000-8000-000000000001"
DUAL_WRITE_START = datetime(2026, 11, 1, 12, tzinfo=UTC)

TRANSACTIONS = Table("migrated_transactions", model.ORIGINAL_TRANSACTION, BY_YEAR)
LIVE_TRANSACTIONS = replace(
    POSTED_TRANSACTIONS,
    name="live_transactions",
    partitioning=BY_YEAR,
    key=model.ROW_KEY,
)
TRANSACTION_RECORDS = Table(
    "transaction_records",
    {
        "partition_no": "int",
        "log_offset": "bigint",
        "id": "string",
        "status": "string",
        "has_column": "boolean",
    },
)


def migrate_settlement_batch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Add the column, backfill it year by year, validate it and make it required."""
    migration = _prepare_migration(spark, data_dir, work_dir)
    migration.migrate()
    return migration.warehouse.read(TRANSACTIONS)


def migrate_while_posting(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    dual_write_start: datetime = DUAL_WRITE_START,
    settlement_batch_id: str = FIRST_BATCH_ID,
) -> DataFrame:
    """Make the column required while commands are still being posted to the same table, and return that table.

    Dual writes begin with the first command, by `seq`, timestamped at or after `dual_write_start`. Commands that
    already have an outcome are skipped and completed steps are no-ops, so the job is safe to restart.
    """
    warehouse = Warehouse(spark, work_dir)
    ledger = read_ledger(spark, data_dir)
    null_columns = {
        name: lit(None)
        for name in LIVE_TRANSACTIONS.columns
        if name not in model.TRANSACTION
    }
    warehouse.create(
        (LIVE_TRANSACTIONS, ledger.transactions.distinct().withColumns(null_columns))
    )
    ledger = ledger._replace(transactions=ledger.transactions.limit(0))
    migration = ColumnMigration(
        warehouse, LIVE_TRANSACTIONS, NEW_COLUMN, "string", PLACEHOLDER_BATCH_ID
    )

    def post_batches(batches: list[DataFrame], journal: Journal) -> None:
        for batch in batches:
            with warehouse.transaction() as txn:
                journal.apply(batch, txn)

    commands = read_table(spark, data_dir, "payment_commands")
    (cutover_seq,) = (
        commands.where(col("ts") >= dual_write_start).agg(F.min("seq")).first()
    )
    is_dual_write = lit(False) if cutover_seq is None else col("seq") >= cutover_seq
    dual_write_batches = list(split_backlog(commands.where(is_dual_write), 2).values())
    with scratch_scope(spark):
        legacy_writer = Journal(
            ledger, warehouse, transactions=LIVE_TRANSACTIONS
        ).for_backlog(commands)
        dual_writer = replace(legacy_writer, settlement_batch_id=settlement_batch_id)
        post_batches([commands.where(~is_dual_write)], legacy_writer)
        migration.backfill(max_partitions=1)
        post_batches(dual_write_batches[:-1], dual_writer)
        migration.migrate()
        post_batches(dual_write_batches[-1:], dual_writer)
    return warehouse.read(LIVE_TRANSACTIONS).select(
        *model.ROW_KEY, "status", NEW_COLUMN
    )


def dual_write_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily share of transactions whose writers filled the new column, to see when to require it."""
    return compute_daily_coverage(
        read_table(spark, data_dir, "ledger_transactions"),
        NEW_COLUMN,
        PLACEHOLDER_BATCH_ID,
    )


def resume_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Simulate a restart: backfill one yearly partition, finish in a second run, and report counts per year."""
    initial_migration = _prepare_migration(spark, data_dir, work_dir)
    first_run = initial_migration.backfill(max_partitions=1)
    resumed_migration = _prepare_migration(
        spark, data_dir, initial_migration.warehouse.folder.root
    )
    second_run = resumed_migration.backfill()
    run_by_year = dict.fromkeys(first_run, 1) | dict.fromkeys(second_run, 2)
    return resumed_migration.census().select(
        "created_year",
        "row_count",
        coalesce(map_codes("created_year", first_run | second_run), lit(0))
        .cast("bigint")
        .alias("filled"),
        expr("placeholder_rows AS zero_rows"),
        map_codes("created_year", run_by_year).cast("int").alias("run_no"),
    )


def validate_required_column(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Make the column required if it has no nulls, and report null counts per year in either case."""
    migration = _prepare_migration(spark, data_dir, work_dir)
    promoted = migration.try_require()
    yearly_counts = migration.census().drop("placeholder_rows")
    return yearly_counts.withColumns(
        {"year_valid": expr("null_rows = 0"), "promoted": lit(promoted)}
    )


def undo_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Make the column nullable again and reset placeholder batch ids to null."""
    migration = _prepare_migration(spark, data_dir, work_dir)
    migration.undo_backfill()
    return migration.warehouse.read(TRANSACTIONS)


def rollback_settlement_batch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Roll back the migration from any step, restoring the table's original schema."""
    migration = _prepare_migration(spark, data_dir, work_dir)
    migration.roll_back()
    return migration.warehouse.read(TRANSACTIONS)


def read_mixed_versions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write records with and without the new column to one table, and read both schema versions together."""
    warehouse = Warehouse(spark, work_dir)
    with warehouse.transaction() as txn:
        records = materialize(
            inspection.check_transaction_column_presence(
                read_table(spark, data_dir, "change_records"), NEW_COLUMN
            )
        )
        txn.alter(TRANSACTION_RECORDS, columns=TRANSACTION_RECORDS.columns)
        txn.replace(TRANSACTION_RECORDS, records.where("NOT has_column"))
        txn.alter(
            TRANSACTION_RECORDS,
            columns=TRANSACTION_RECORDS.columns | {NEW_COLUMN: "string"},
        )
        txn.append(TRANSACTION_RECORDS, records.where("has_column"))
    return warehouse.read(TRANSACTION_RECORDS)


def change_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by comparing the fields on the CDC topics with those that consumers expect."""
    return inspection.detect_schema_drift(read_table(spark, data_dir, "change_records"))


def _prepare_migration(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> ColumnMigration:
    """Build the migration for the stored table, initializing the table from the extract on first use."""
    warehouse = Warehouse(spark, work_dir)
    if not warehouse.has(TRANSACTIONS):
        with warehouse.transaction() as txn:
            txn.alter(TRANSACTIONS, columns=model.TRANSACTION)
            txn.append(
                TRANSACTIONS,
                read_table(spark, data_dir, "ledger_transactions").distinct(),
            )
    return ColumnMigration(
        warehouse, TRANSACTIONS, NEW_COLUMN, "string", PLACEHOLDER_BATCH_ID
    )
