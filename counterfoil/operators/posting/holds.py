"""Reconstruct and resolve stored holds. Transactions store no amount or account, so both are derived from their lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from counterfoil.operators.core.versions import keep_first
from counterfoil.operators.ledger import deduplicate_rows, get_pending_with_lines
from counterfoil.operators.posting.entries import (
    IS_CLOSING,
    IS_WELL_FORMED,
    commands_to_entries,
    fill_from_hold,
)

# A hold can be released unambiguously only if it has exactly one credit line and one debit line.
IS_INTACT = "credit_lines = 1 AND debit_lines = 1"


def movements(lines: DataFrame) -> DataFrame:
    """Return each `transaction_id`'s line counts and a `hold` struct built from its first debit and credit lines."""
    first_line_template = "min(if(amount {} 0, struct(created_at, id, account_id, amount, currency), NULL))"
    return (
        deduplicate_rows(lines, "transaction_id", "account_id", "amount", "currency")
        .groupBy("transaction_id")
        .agg(
            expr("count(*) AS line_count"),
            expr("count_if(amount < 0) AS debit_lines"),
            expr("count_if(amount > 0) AS credit_lines"),
            expr(f"{first_line_template.format('<')} AS debit"),
            expr(f"{first_line_template.format('>')} AS credit"),
        )
        .selectExpr(
            "* EXCEPT (debit, credit)",
            "struct(debit.account_id AS debit_id, credit.account_id AS credit_id, "
            "credit.amount, credit.currency) AS hold",
        )
    )


def hold_legs(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each pending transaction's source, suspense account and amount, with nulls where a line is missing."""
    pending, pending_lines = get_pending_with_lines(transactions, lines)
    return pending.join(movements(pending_lines), "transaction_id", "left").selectExpr(
        "transaction_id",
        "hold.debit_id AS source_id",
        "hold.credit_id AS suspense_id",
        "hold.amount",
        "hold.currency",
        "coalesce(line_count, 0) AS line_count",
    )


def get_first_resolutions(commands: DataFrame) -> DataFrame:
    """Return the first well-formed settle or fail command for each transaction, as an entry."""
    return keep_first(
        commands_to_entries(commands.where(f"{IS_CLOSING} AND {IS_WELL_FORMED}")),
        ["tx_id"],
        ["seq"],
    )


def build_closing_entries(
    resolutions: DataFrame, transactions: DataFrame, tx_movements: DataFrame
) -> DataFrame:
    """Fill in hold details for the `get_first_resolutions` entries whose transaction is pending with intact `movements`.

    Each returned entry also includes its transaction's `stored_row`.
    """
    pending = transactions.where("status = 'PENDING'").join(
        tx_movements.where(IS_INTACT), "transaction_id"
    )
    return fill_from_hold(
        resolutions.join(
            pending.selectExpr("transaction_id AS tx_id", "hold", "stored_row"), "tx_id"
        )
    )
