"""Jobs that check the ledger for integrity violations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from counterfoil.operators import audits, balances
from counterfoil.plans import EXTRACTED_AT
from counterfoil.sources.extract import (
    read_ledger,
    read_table,
    read_tables,
    stream_table,
)
from counterfoil.sources.warehouse import Warehouse
from counterfoil.streaming.runner import run
from counterfoil.streaming.totals import get_open_zero_sum_alerts, zero_sum_job

_ACCOUNTING_TABLES = ("accounts", "ledger_transactions", "ledger_lines")


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the four ledger tables."""
    return audits.primary_key_violations(
        read_table(spark, data_dir, "accounts"), read_ledger(spark, data_dir)
    )


def column_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows with malformed ids, overlong text, or types and statuses that reports would skip."""
    return audits.column_rule_violations(
        read_table(spark, data_dir, "accounts"), read_ledger(spark, data_dir)
    )


def relationship_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broken links between keys, transactions, lines and accounts."""
    return audits.relationship_violations(
        read_table(spark, data_dir, "accounts"), read_ledger(spark, data_dir)
    )


def unbalanced_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that do not sum to zero or that post to only one account."""
    return audits.unbalanced_transactions(read_table(spark, data_dir, "ledger_lines"))


def key_status_audit(
    spark: SparkSession, data_dir: str, as_of: datetime = EXTRACTED_AT
) -> DataFrame:
    """Find idempotency keys whose transaction is missing or has a mismatched status."""
    return audits.key_status_audit(
        *read_tables(spark, data_dir, "idempotency_keys", "ledger_transactions"), as_of
    )


def first_overdrafts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each account's balance first went negative, excluding the gateway account."""
    return balances.first_overdrafts(read_table(spark, data_dir, "ledger_lines"))


def suspense_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile suspense balances against pending holds; any difference is critical."""
    return audits.suspense_reconciliation(
        *read_tables(spark, data_dir, *_ACCOUNTING_TABLES)
    )


def suspense_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transactions whose money in suspense disagrees with their status."""
    return audits.suspense_breaks(*read_tables(spark, data_dir, *_ACCOUNTING_TABLES))


def stream_zero_sum_watch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """The transactions whose replicated lines, after all that have arrived, do not sum to zero."""
    warehouse = Warehouse(spark, work_dir)
    run(zero_sum_job(stream_table(spark, data_dir, "change_records"), warehouse))
    return get_open_zero_sum_alerts(warehouse)
