"""Jobs that monitor pending holds and settlement latency."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from counterfoil.operators import settlement
from counterfoil.operators.ledger import deduplicate_rows
from counterfoil.plans import EXTRACTED_AT
from counterfoil.sources.extract import read_table, read_tables, stream_table
from counterfoil.sources.warehouse import Warehouse
from counterfoil.streaming.monitors import PENDING_GAUGE, pending_gauge_job
from counterfoil.streaming.runner import run

HISTORY_START = datetime(2024, 1, 1, tzinfo=UTC)

_ACCOUNTING_TABLES = ("accounts", "ledger_transactions", "ledger_lines")


def stuck_pending_gauge(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """How many transactions have been pending for over 15 minutes, and whether that calls for a warning."""
    pending = read_table(spark, data_dir, "ledger_transactions").where(
        "status = 'PENDING'"
    )
    return settlement.pending_gauge(deduplicate_rows(pending), as_of).select(
        "stuck_count", "warning"
    )


def stream_stuck_pending(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Update the stuck-pending gauge from the change stream and return its latest value."""
    warehouse = Warehouse(spark, work_dir)
    run(
        pending_gauge_job(
            stream_table(spark, data_dir, "change_records"),
            warehouse,
            clock=lambda: as_of,
        )
    )
    return (
        warehouse.read(PENDING_GAUGE)
        .orderBy(desc("reading_no"))
        .limit(1)
        .drop("reading_no", "measured_at")
    )


def stuck_pending_history(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HISTORY_START,
    end: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Compute the hourly history of the stuck-pending gauge to show when the warning would have fired."""
    return settlement.count_stuck_per_hour(
        *read_tables(spark, data_dir, "ledger_transactions", "ledger_lines"), start, end
    )


def pending_hold_aging(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """The money frozen in each suspense account, by how long its transactions have been pending."""
    return settlement.compute_hold_aging(
        *read_tables(spark, data_dir, *_ACCOUNTING_TABLES), as_of
    )


def settlement_lag_slo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly share of payments settled within the SLO: one second (internal) or five minutes (external)."""
    return settlement.compute_settlement_slo(
        settlement.compute_settlement_lags(
            *read_tables(spark, data_dir, *_ACCOUNTING_TABLES)
        )
    )
