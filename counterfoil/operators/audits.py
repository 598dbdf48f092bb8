"""Ledger integrity checks. Each returns the violating rows, so a valid ledger yields none."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from counterfoil.functions.codes import map_codes
from counterfoil.functions.money import total
from counterfoil.joins import optimizer_barrier, lookup
from counterfoil.model import IDEMPOTENCY_STATUS_BY_TRANSACTION_STATUS, Ledger
from counterfoil.operators.ledger import (
    deduplicate_rows,
    flag_suspense,
    get_latest_statuses,
    get_pending_with_lines,
)
from counterfoil.operators.posting.requests import get_first_transaction_per_key
from counterfoil.operators.rules import (
    STORED_TABLE_RULES,
    build_violation_conditions,
    format_violation_reasons,
)

_ROW_ID_COLUMNS = ("table_name", "key_text", "key_time")


def primary_key_violations(accounts: DataFrame, ledger: Ledger) -> DataFrame:
    """Return the duplicate primary keys in each of the four tables."""
    keys = _union_all(
        df.select(*_ROW_ID_COLUMNS)
        for df in _with_row_identifiers(accounts, ledger).values()
    )
    return (
        keys.groupBy(*_ROW_ID_COLUMNS)
        .agg(expr("count(*) AS copies"))
        .where("copies > 1")
    )


def column_rule_violations(accounts: DataFrame, ledger: Ledger) -> DataFrame:
    """Return rows with a malformed id, overlong text, or an unknown type or status, listing all `reasons`."""
    validated = _union_all(
        df.select(
            *_ROW_ID_COLUMNS,
            format_violation_reasons(
                build_violation_conditions(STORED_TABLE_RULES[table])
            ).alias("reasons"),
        )
        for table, df in _with_row_identifiers(accounts, ledger).items()
    )
    return validated.where("reasons != ''").distinct()


def relationship_violations(accounts: DataFrame, ledger: Ledger) -> DataFrame:
    """Ids that lead nowhere, transactions without lines, and keys used by several transactions."""
    lines = optimizer_barrier(
        deduplicate_rows(ledger.lines, "transaction_id", "account_id")
    )
    transactions = optimizer_barrier(
        deduplicate_rows(ledger.transactions, "idempotency_key")
    )

    def count_rows_by(df: DataFrame, column: str) -> DataFrame:
        return df.groupBy(col(column).alias("subject")).agg(
            expr("count(*) AS row_count")
        )

    def label_violation(violation: str, counts: DataFrame) -> DataFrame:
        return counts.select(lit(violation).alias("violation"), "subject", "row_count")

    unmatched = (
        count_rows_by(lines, "transaction_id")
        .join(
            count_rows_by(transactions, "id").toDF("subject", "stored"),
            "subject",
            "full",
        )
        .where("row_count IS NULL OR stored IS NULL")
        .selectExpr(
            "if(stored IS NULL, 'LINE_WITHOUT_TRANSACTION', 'TRANSACTION_WITHOUT_LINES') AS violation",
            "subject",
            "coalesce(row_count, stored) AS row_count",
        )
    )
    unknown_accounts = count_rows_by(lines, "account_id").join(
        accounts.selectExpr("id AS subject"), "subject", "anti"
    )
    with_key = transactions.where("idempotency_key IS NOT NULL")
    with_unknown_key = with_key.join(
        ledger.keys.select("key_value"), expr("idempotency_key = key_value"), "anti"
    )
    without_valid_key = with_unknown_key.union(
        transactions.where("idempotency_key IS NULL")
    )
    return _union_all(
        [
            unmatched,
            label_violation("LINE_WITHOUT_ACCOUNT", unknown_accounts),
            label_violation(
                "TRANSACTION_WITHOUT_KEY", count_rows_by(without_valid_key, "id")
            ),
            label_violation(
                "KEY_WITH_SEVERAL_TRANSACTIONS",
                count_rows_by(with_key, "idempotency_key").where("row_count > 1"),
            ),
        ]
    )


def unbalanced_transactions(lines: DataFrame) -> DataFrame:
    """Return transactions that do not sum to zero in a currency, or that involve only one account.

    Only a nonzero sum is `blocking`, because self-transfers are allowed.
    """
    return (
        deduplicate_rows(lines, "transaction_id", "currency", "account_id", "amount")
        .groupBy("transaction_id", "currency")
        .agg(
            total().alias("net_amount"),
            expr("count(*) AS line_count"),
            expr("count(DISTINCT account_id) AS account_count"),
        )
        .where("net_amount != 0 OR account_count < 2")
        .selectExpr(
            "*",
            "if(net_amount != 0, 'NOT_ZERO', 'ONE_ACCOUNT') AS reason",
            "net_amount != 0 AS blocking",
        )
    )


def key_status_audit(
    keys: DataFrame, transactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return idempotency keys with no transaction or a mismatched status, which would give retries a wrong response."""
    return (
        keys.join(get_first_transaction_per_key(transactions), "key_value", "left")
        .where(
            ~map_codes(
                "transaction_status", IDEMPOTENCY_STATUS_BY_TRANSACTION_STATUS
            ).eqNullSafe(col("status"))
        )
        .select(
            "key_value",
            expr(
                "if(transaction_id IS NULL, 'NO_TRANSACTION', 'STATUS_MISMATCH') AS problem"
            ),
            expr("status AS key_status"),
            "transaction_id",
            "transaction_status",
            (col("expires_at") <= as_of).alias("expired"),
        )
    )


def suspense_reconciliation(
    accounts: DataFrame, transactions: DataFrame, lines: DataFrame
) -> DataFrame:
    """For each currency of the ledger, the money in suspense against what pending transactions have paid in."""
    return (
        _get_suspense_entries(accounts, transactions, lines)
        .unionByName(lines.select("currency"), allowMissingColumns=True)
        .groupBy("currency")
        .agg(
            total("in_suspense").alias("suspense_balance"),
            total("expected").alias("pending_total"),
        )
        .selectExpr(
            "*",
            "suspense_balance - pending_total AS difference",
            "difference != 0 AS critical",
        )
    )


def suspense_breaks(
    accounts: DataFrame, transactions: DataFrame, lines: DataFrame
) -> DataFrame:
    """The transactions that make up the differences of `suspense_reconciliation`."""
    return (
        _get_suspense_entries(accounts, transactions, lines)
        .groupBy("transaction_id", "currency")
        .agg(
            total("in_suspense").alias("in_suspense"),
            total("expected").alias("expected"),
        )
        .withColumn("difference", expr("in_suspense - expected"))
        .where("difference != 0")
        .transform(lookup, get_latest_statuses(transactions), "transaction_id", "left")
        .select(
            "transaction_id",
            "currency",
            "status",
            "in_suspense",
            "expected",
            "difference",
        )
    )


def _get_suspense_entries(
    accounts: DataFrame, transactions: DataFrame, lines: DataFrame
) -> DataFrame:
    """Lines that put money `in_suspense`, and debits of pending transactions by which it is `expected` there."""
    flagged = flag_suspense(lines, accounts)
    _, pending_debits = get_pending_with_lines(
        transactions, flagged.where("amount < 0 AND NOT on_suspense")
    )
    entries = flagged.where("on_suspense").unionByName(pending_debits.drop("opened_at"))
    return deduplicate_rows(
        entries, "transaction_id", "currency", "amount", "on_suspense"
    ).selectExpr(
        "transaction_id",
        "currency",
        "if(on_suspense, amount, 0) AS in_suspense",
        "if(on_suspense, 0, -amount) AS expected",
    )


def _with_row_identifiers(accounts: DataFrame, ledger: Ledger) -> dict[str, DataFrame]:
    """Return the four tables by name, adding each row's table name and primary key as `_ROW_ID_COLUMNS`."""
    tables = [
        ("accounts", accounts, "id", "NULL"),
        ("idempotency_keys", ledger.keys, "key_value", "NULL"),
        ("ledger_transactions", ledger.transactions, "id", "created_at"),
        ("ledger_lines", ledger.lines, "id", "created_at"),
    ]
    return {
        name: df.selectExpr(
            "*",
            f"'{name}' AS table_name",
            f"{key_expr} AS key_text",
            f"timestamp({time_expr}) AS key_time",
        )
        for name, df, key_expr, time_expr in tables
    }


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
