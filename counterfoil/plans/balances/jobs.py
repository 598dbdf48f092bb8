"""Jobs that aggregate ledger lines by account."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from counterfoil.functions.times import MICROSECOND
from counterfoil.model import TOTAL_TYPE
from counterfoil.operators import activity, balances
from counterfoil.plans import EXTRACTED_AT
from counterfoil.sources.extract import read_table, read_tables, stream_table
from counterfoil.sources.layout import Table
from counterfoil.sources.warehouse import Warehouse
from counterfoil.streaming.runner import run
from counterfoil.streaming.totals import BALANCES, balances_job

YEAR_START = datetime(2026, 1, 1, tzinfo=UTC)

CLOSING_BALANCES = Table(
    "closing_balances",
    {
        "account_id": "string",
        "currency": "string",
        "posted_on": "date",
        "net_change": TOTAL_TYPE,
        "closing": TOTAL_TYPE,
        "next_posted_on": "date",
    },
)


def account_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every account's balance per currency, whatever its transactions' statuses."""
    return balances.account_balances(
        *read_tables(spark, data_dir, "accounts", "ledger_lines")
    )


def balances_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_START
) -> DataFrame:
    """Compute point-in-time balances, including lines posted exactly at `as_of`."""
    return balances.balances(
        read_table(spark, data_dir, "ledger_lines", end=as_of + MICROSECOND)
    )


def balances_at_card_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the user's wallet balance as of each card usage event."""
    card_events = balances.get_card_usage_events(
        *read_tables(spark, data_dir, "user_links", "app_users", "accounts")
    )
    event_balances = balances.get_balances_as_of(
        read_table(spark, data_dir, "ledger_lines"), card_events
    )
    return event_balances.selectExpr(
        "user_id", "created_at AS ts", "account_id", "currency", "balance"
    )


def running_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger line with the account's running balance after that line."""
    return balances.running_balances(
        read_table(spark, data_dir, "ledger_lines")
    ).withColumnRenamed("id", "line_id")


def daily_closing_balances(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store end-of-day balances so historical balances can be looked up without re-aggregating the ledger."""
    closing_balances = balances.daily_closing_balances(
        read_table(spark, data_dir, "ledger_lines")
    )
    return Warehouse(spark, work_dir).overwrite(CLOSING_BALANCES, closing_balances)


def monthly_account_statements(
    spark: SparkSession, data_dir: str, until: datetime = EXTRACTED_AT
) -> DataFrame:
    """Compute the opening balance, inflows, outflows and closing balance per account and month."""
    return balances.build_monthly_statements(
        read_table(spark, data_dir, "ledger_lines"), until
    )


def trial_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum debits and credits by account type, with a total per currency that should net to zero."""
    return balances.trial_balance(
        *read_tables(spark, data_dir, "accounts", "ledger_lines")
    )


def stream_account_balances(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the balances table from the stream of ledger lines."""
    warehouse = Warehouse(spark, work_dir)
    run(balances_job(stream_table(spark, data_dir, "ledger_lines"), warehouse))
    return warehouse.read(BALANCES)


def active_accounts_approx(
    spark: SparkSession, data_dir: str, trailing_days: int = 30
) -> DataFrame:
    """Estimate distinct active accounts per day and over a trailing window of `trailing_days`."""
    return activity.estimate_active_accounts(
        read_table(spark, data_dir, "ledger_lines"), trailing_days
    )


def hot_accounts_approx(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find accounts with a large share of all postings, which are prone to row lock contention."""
    return activity.find_hot_accounts(
        read_table(spark, data_dir, "ledger_lines"), share
    )
