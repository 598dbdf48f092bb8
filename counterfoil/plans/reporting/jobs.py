"""Jobs that report on settled payments, from the stored ledger or from its CDC topics."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from counterfoil.functions.times import MILLISECOND, truncate, year_bounds
from counterfoil.model import ORIGINAL_TRANSACTION
from counterfoil.operators import reporting
from counterfoil.operators.changes.loading import load_topics
from counterfoil.operators.changes.replica import (
    first_arrivals,
    to_reporting_lines,
    settled_versions,
)
from counterfoil.sources.extract import read_table, read_tables, stream_table
from counterfoil.sources.warehouse import Warehouse
from counterfoil.streaming.runner import run
from counterfoil.streaming.totals import SETTLED_TOTALS, settled_totals_job

HALF_YEAR_START = datetime(2025, 10, 1, tzinfo=UTC)
HALF_YEAR_END = datetime(2026, 4, 1, tzinfo=UTC)

_PAYMENT_TABLES = ("ledger_lines", "ledger_transactions")


def settled_transactions_in_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = HALF_YEAR_START,
    end: datetime = HALF_YEAR_END,
) -> DataFrame:
    """The settled transactions created in a half-open range of time."""
    transactions = read_table(
        spark, data_dir, "ledger_transactions", start, end
    ).select(*ORIGINAL_TRANSACTION)
    return reporting.filter_transactions_in_range(
        transactions, "SETTLED", start, end
    ).distinct()


def settled_lines_view(
    spark: SparkSession,
    data_dir: str,
    view: str = reporting.SETTLED_VIEW,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Register a temporary view of the ledger lines that belong to settled transactions.

    The view truncates timestamps to milliseconds, which prevents predicate pushdown on them. Pass `start`
    and `end` to limit the scan to lines in `[start, end)`.
    """
    lines = read_table(spark, data_dir, "ledger_lines", start, end)
    settled = reporting.get_distinct_settled_lines(
        lines, read_table(spark, data_dir, "ledger_transactions")
    )
    settled = reporting.to_reporting_view(
        settled.withColumn("created_at", truncate("created_at", MILLISECOND))
    )
    settled.createOrReplaceTempView(view)
    return settled


def settled_report(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Net settled amount per account and currency for the transactions created in one year."""
    transactions = read_table(
        spark, data_dir, "ledger_transactions", *year_bounds(year)
    )
    return reporting.settled_report(
        read_table(spark, data_dir, "ledger_lines"), transactions, *year_bounds(year)
    )


def settled_volume_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily settled payouts and fee income without double-counting held payments."""
    return reporting.compute_daily_volume(
        *read_tables(spark, data_dir, "accounts", "ledger_transactions", "ledger_lines")
    )


def payment_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive payer-to-payee amounts from the double-entry lines."""
    return reporting.payment_flows(*read_tables(spark, data_dir, *_PAYMENT_TABLES))


def settled_report_from_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, year: int = 2026
) -> DataFrame:
    """Build the settled report for `year` directly from raw change records, quarantining invalid ones."""
    loaded = load_topics(
        read_table(spark, data_dir, "change_records"), Warehouse(spark, work_dir)
    )
    settled = reporting.filter_transactions_in_range(
        settled_versions(loaded.transactions), "SETTLED", *year_bounds(year)
    )
    return reporting.compute_net_by_account(
        reporting.filter_settled(
            first_arrivals(to_reporting_lines(loaded.lines)), settled
        )
    )


def stream_settled_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly settled totals from both topics, regardless of how long a hold takes to settle."""
    warehouse = Warehouse(spark, work_dir)
    run(settled_totals_job(stream_table(spark, data_dir, "change_records"), warehouse))
    return warehouse.read(SETTLED_TOTALS)
