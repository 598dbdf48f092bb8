"""Common ledger queries shared across operators.

An extract may contain duplicate rows, and a transaction id may appear with several timestamps. Rows with
the same id and timestamp are duplicates; a transaction's current status comes from its latest row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by

from counterfoil.joins import (
    optimizer_barrier,
    with_membership_flag,
    lookup,
    broadcast_prefilter,
)
from counterfoil.model import ROW_KEY


def deduplicate_rows(table: DataFrame, *columns: str) -> DataFrame:
    """Lines or transactions without their copies, cut down to the key and the named columns."""
    return table.select(*ROW_KEY, *columns).distinct()


def get_latest_statuses(transactions: DataFrame) -> DataFrame:
    """Return the timestamp (`opened_at`) and `status` of the latest row for each `transaction_id`."""
    return _aggregate_latest(
        transactions, max_by("status", "created_at").alias("status")
    )


def flag_latest_status(transactions: DataFrame, status: str) -> DataFrame:
    """Return each `transaction_id` with `opened_at` and a `matches` flag, true if its latest status is `status`.

    Cheaper than `get_latest_statuses`: a boolean allows hash aggregation, while a string needs sort aggregation.
    """
    return _aggregate_latest(
        transactions, max_by(col("status") == status, "created_at").alias("matches")
    )


def filter_by_latest_status(transactions: DataFrame, status: str) -> DataFrame:
    """Return the `transaction_id` and `opened_at` of each transaction whose latest row has the given status."""
    return flag_latest_status(transactions, status).where("matches").drop("matches")


def get_pending_with_lines(
    transactions: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """The transactions that are pending now, and those of the lines that belong to them, with `opened_at`.

    In a sound ledger few rows say PENDING, and then neither table is shuffled.
    """
    keyed_transactions = transactions.withColumn("transaction_id", col("id"))
    pending_prefilter = broadcast_prefilter(
        keyed_transactions.where("status = 'PENDING'").select("transaction_id")
    )
    pending = optimizer_barrier(
        filter_by_latest_status(
            keyed_transactions.transform(pending_prefilter), "PENDING"
        )
    )
    return pending, lookup(
        lines.transform(pending_prefilter), pending, "transaction_id"
    )


def get_settled_ids(transactions: DataFrame) -> DataFrame:
    """Return the `transaction_id` of every SETTLED row."""
    return transactions.where("status = 'SETTLED'").selectExpr("id AS transaction_id")


def flag_account_type(
    lines: DataFrame, accounts: DataFrame, account_type: str, flag_column: str
) -> DataFrame:
    """Add a boolean column marking lines on accounts of the given type. Unknown accounts never match."""
    account_ids = accounts.where(col("type") == account_type).selectExpr(
        "id AS account_id"
    )
    return with_membership_flag(lines, account_ids, flag_column)


def flag_suspense(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add an `on_suspense` column marking lines on suspense accounts."""
    return flag_account_type(lines, accounts, "SUSPENSE", "on_suspense")


def _aggregate_latest(transactions: DataFrame, agg_expr: Column) -> DataFrame:
    by_id = transactions.groupBy(expr("id AS transaction_id"))
    return by_id.agg(expr("max(created_at) AS opened_at"), agg_expr)
