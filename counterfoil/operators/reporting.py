"""Reports on settled payments."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from counterfoil.functions.money import total
from counterfoil.functions.times import utc_date, utc_month, in_time_range
from counterfoil.joins import optimizer_barrier, lookup, semi_join
from counterfoil.operators.ledger import (
    deduplicate_rows,
    flag_account_type,
    flag_suspense,
    get_settled_ids,
)

SETTLED_VIEW = "v_reporting_settled"


def filter_transactions_in_range(
    transactions: DataFrame, status: str, start: datetime, end: datetime
) -> DataFrame:
    """Return the transactions with the given status created from `start` (inclusive) to `end` (exclusive)."""
    return transactions.where(
        (col("status") == status) & in_time_range("created_at", start, end)
    )


def filter_settled(df: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return the rows whose `transaction_id` is settled. An id that is settled twice does not duplicate rows."""
    return semi_join(df, get_settled_ids(transactions))


def get_distinct_settled_lines(lines: DataFrame, transactions: DataFrame) -> DataFrame:
    """Apply `filter_settled` and deduplicate, for extracts that may contain duplicate lines."""
    return deduplicate_rows(
        filter_settled(lines, transactions),
        "transaction_id",
        "account_id",
        "amount",
        "currency",
    )


def to_reporting_view(settled_lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Project settled lines to the reporting schema. A settled hold's suspense account lines are retained."""
    columns = (
        "transaction_id",
        "account_id",
        "amount",
        "currency",
        "created_at AS ledger_created_at",
    )
    return settled_lines.selectExpr(*columns, "'SETTLED' AS status", *extra_columns)


def compute_net_by_account(lines: DataFrame) -> DataFrame:
    """Compute the `net_amount` and `line_count` per account and currency."""
    return lines.groupBy("account_id", "currency").agg(
        total().alias("net_amount"), expr("count(*) AS line_count")
    )


def settled_report(
    lines: DataFrame, transactions: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Net amounts of the settled transactions created in a range, whenever their lines were posted."""
    settled_lines = filter_settled(
        lines, filter_transactions_in_range(transactions, "SETTLED", start, end)
    )
    return compute_net_by_account(
        deduplicate_rows(settled_lines, "account_id", "currency", "amount")
    )


def compute_monthly_totals(view: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Aggregate the reporting view into line count, net amount and credit amount per month and currency."""
    return view.groupBy(
        *extra_group_columns,
        utc_month("ledger_created_at").alias("created_month"),
        "currency",
    ).agg(
        expr("count(*) AS line_count"),
        total().alias("net_amount"),
        total(where="amount > 0").alias("credit_amount"),
    )


def compute_year_end_balances(
    opening_balances: DataFrame, lines: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Roll each `opening` balance forward to `closing` using a year's deduplicated lines, split into settled and other."""
    settled_ids = (
        get_settled_ids(transactions).distinct().withColumn("settled", lit(True))
    )
    net_movements = (
        lookup(lines, settled_ids, "transaction_id", "left")
        .groupBy("account_id", "currency")
        .agg(
            total(where="settled").alias("settled_net"),
            total(where="settled IS NULL").alias("other_net"),
            expr("count(*) AS line_count"),
        )
    )
    joined = opening_balances.join(net_movements, ["account_id", "currency"], "full")
    amount_columns = ("opening", "settled_net", "other_net")
    return joined.withColumns(
        {name: expr(f"coalesce({name}, 0)") for name in (*amount_columns, "line_count")}
    ).selectExpr(
        "account_id",
        "currency",
        *amount_columns,
        "opening + settled_net + other_net AS closing",
        "line_count",
    )


def compute_daily_volume(
    accounts: DataFrame, transactions: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute settled payouts and fee income per day and currency.

    A hold is credited twice, to suspense and then to its payee. Only the second credit is counted.
    """
    credits = flag_suspense(lines.where("amount > 0"), accounts).where(
        "NOT on_suspense"
    )
    return (
        flag_account_type(
            get_distinct_settled_lines(credits, transactions),
            accounts,
            "SYSTEM_FEES",
            "is_fee",
        )
        .groupBy(utc_date("created_at").alias("posted_on"), "currency")
        .agg(
            expr("count(DISTINCT if(is_fee, NULL, transaction_id)) AS payments"),
            total(where="NOT is_fee").alias("volume"),
            total(where="is_fee").alias("fee_income"),
        )
    )


def payment_flows(lines: DataFrame, transactions: DataFrame) -> DataFrame:
    """Who paid whom, over all settled transactions in which exactly one account lost money.

    Each account's lines are netted first, so money that only passes through suspense drops out.
    """
    payment_keys = ["transaction_id", "currency"]
    net_amounts = optimizer_barrier(
        deduplicate_rows(lines, *payment_keys, "account_id", "amount")
        .groupBy(*payment_keys, "account_id")
        .agg(total().alias("net"), expr("max(created_at) AS paid_at"))
    )
    payers = (
        net_amounts.where("net < 0")
        .groupBy(*payment_keys)
        .agg(expr("min(account_id) AS payer_id"), expr("count(*) AS payers"))
        .where("payers = 1")
    )
    return (
        lookup(
            net_amounts.where("net > 0"),
            filter_settled(payers.drop("payers"), transactions),
            payment_keys,
        )
        .groupBy("payer_id", expr("account_id AS payee_id"), "currency")
        .agg(
            expr("count(*) AS payments"),
            expr("sum(net) AS amount"),
            expr("max(paid_at) AS last_paid_at"),
        )
    )
