"""Balances and statements. Balances are never stored; they are computed by summing lines per currency."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, col, expr, lead, lit

from counterfoil.functions.money import total
from counterfoil.functions.times import month_start, utc_date
from counterfoil.joins import broadcast_prefilter
from counterfoil.model import GATEWAY_ACCOUNT, TOTAL_TYPE
from counterfoil.operators.core.slices import Slices, add_as_of_sums
from counterfoil.operators.core.versions import combine
from counterfoil.operators.ledger import deduplicate_rows
from counterfoil.sources.scratch import materialize

BALANCE_KEY = ("account_id", "currency")


def balances(lines: DataFrame) -> DataFrame:
    """Return the `balance`, `line_count` and `last_line_at` for each account and currency that has lines."""
    return sum_distinct_lines(_deduplicate_postings(lines))


def sum_distinct_lines(distinct_lines: DataFrame) -> DataFrame:
    """Compute `balances` from lines that are already deduplicated."""
    return distinct_lines.groupBy(*BALANCE_KEY).agg(
        total().alias("balance"),
        expr("count(*) AS line_count"),
        expr("max(created_at) AS last_line_at"),
    )


def account_balances(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Return balances for known accounts. Each account gets a row in its own currency even if it has no lines."""
    posted_balances = balances(lines).drop("last_line_at")
    zero_balances = accounts.selectExpr(
        "id AS account_id", "currency", "0 AS balance", "0 AS line_count"
    )
    return (
        combine(
            posted_balances.unionByName(zero_balances), balance="sum", line_count="sum"
        )
        .join(
            accounts.selectExpr("id AS account_id", "type AS account_type"),
            "account_id",
        )
        .select(*BALANCE_KEY, "account_type", "balance", "line_count")
    )


def get_balances_as_of(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Add to each event the `balance` for its `account_id` and `currency` as of its `created_at` (inclusive)."""
    events = materialize(events)
    as_of_columns = [*BALANCE_KEY, "created_at"]
    slices = Slices.plan(
        lines.select(as_of_columns).union(events.select(as_of_columns)),
        BALANCE_KEY,
        "created_at",
    )
    postings = _deduplicate_postings(
        lines.transform(broadcast_prefilter(events.select(*BALANCE_KEY)))
    ).select(*as_of_columns, "amount")
    return add_as_of_sums(
        events, postings, slices, balance=f"cast(amount AS {TOTAL_TYPE})"
    )


def get_card_usage_events(
    links: DataFrame, users: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the distinct card usage times of each user with a known wallet, as input for `get_balances_as_of`."""
    card_events = links.where("rel = 'USED_CARD' AND ts IS NOT NULL").selectExpr(
        "user_id", "ts AS created_at"
    )
    wallets = users.select("user_id", "account_id").join(
        accounts.selectExpr("id AS account_id", "currency"), "account_id"
    )
    return card_events.distinct().join(wallets, "user_id")


def running_balances(lines: DataFrame) -> DataFrame:
    """Add the account's running balance to each line as `balance_after`. Lines with equal timestamps share a balance."""
    slices = Slices.plan(lines, BALANCE_KEY, "created_at")
    return slices.running_sums(
        _deduplicate_postings(lines), balance_after=f"cast(amount AS {TOTAL_TYPE})"
    )


def first_overdrafts(
    lines: DataFrame, exempt_accounts: tuple[str, ...] = (GATEWAY_ACCOUNT,)
) -> DataFrame:
    """Return when each balance first went negative, its value at that time, and its all-time minimum."""
    return (
        running_balances(lines.where(~col("account_id").isin(*exempt_accounts)))
        .where("balance_after < 0")
        .groupBy(*BALANCE_KEY)
        .agg(
            expr("min(created_at) AS overdrawn_at"),
            expr("min_by(balance_after, created_at) AS balance"),
            expr("min(balance_after) AS lowest_balance"),
        )
    )


def daily_closing_balances(lines: DataFrame) -> DataFrame:
    """Return the `closing` balance for each day with lines, valid until `next_posted_on`.

    Lines are pre-aggregated, so the window processes one row per day regardless of the account's volume.
    """
    by_day = _deduplicate_postings(lines).groupBy(
        *BALANCE_KEY, utc_date("created_at").alias("posted_on")
    )
    window = Window.partitionBy(*BALANCE_KEY).orderBy("posted_on")
    return by_day.agg(total().alias("net_change")).withColumns(
        {
            "closing": F.sum("net_change").over(window),
            "next_posted_on": lead("posted_on").over(window),
        }
    )


def build_monthly_statements(lines: DataFrame, until: datetime) -> DataFrame:
    """Build monthly statements from each account's first line to `until` (exclusive), including inactive months."""
    last_month = (
        (until.astimezone(UTC) - timedelta(microseconds=1)).date().replace(day=1)
    )
    window = Window.partitionBy(*BALANCE_KEY).orderBy("active_month")
    fill_until = coalesce(
        add_months(lead("active_month").over(window), -1), lit(last_month)
    )
    active_months = (
        _deduplicate_postings(lines.where(col("created_at") < until))
        .groupBy(*BALANCE_KEY, month_start("created_at").alias("active_month"))
        .agg(*_turnover_aggregates())
        .withColumns(
            {
                "closing": expr("sum(credits - debits)").over(window),
                "quiet_until": fill_until,
            }
        )
    )
    # Forward-fill each active month's closing balance into the inactive months that follow it.
    gap_months_expr = "12 * (year(quiet_until) - year(active_month)) + month(quiet_until) - month(active_month)"
    return active_months.selectExpr(
        "*", f"explode(sequence(0, {gap_months_expr})) AS later"
    ).selectExpr(
        *BALANCE_KEY,
        "add_months(active_month, later) AS month_start",
        "if(later = 0, closing - credits + debits, closing) AS opening",
        "if(later = 0, credits, 0) AS credits",
        "if(later = 0, debits, 0) AS debits",
        "closing",
        "if(later = 0, line_count, 0) AS line_count",
    )


def trial_balance(accounts: DataFrame, lines: DataFrame) -> DataFrame:
    """Sum debits and credits per currency and account type, with a total per currency that should net to zero."""
    account_types = accounts.selectExpr("id AS account_id", "type AS account_type")
    per_account = (
        _deduplicate_postings(lines).groupBy(*BALANCE_KEY).agg(*_turnover_aggregates())
    )
    return (
        per_account.join(account_types, "account_id", "left")
        .fillna("UNKNOWN", ["account_type"])
        .groupingSets(
            [["currency", "account_type"], ["currency"]], "currency", "account_type"
        )
        .agg(
            expr("grouping(account_type) = 1 AS is_total"),
            *[
                expr(f"sum({name}) AS {name}")
                for name in ("debits", "credits", "line_count")
            ],
            expr("count(*) AS account_count"),
        )
        .selectExpr(
            "currency",
            "is_total",
            "if(is_total, 'ALL', account_type) AS account_type",
            "debits",
            "credits",
            "credits - debits AS net",
            "line_count",
            "account_count",
        )
    )


def _deduplicate_postings(lines: DataFrame) -> DataFrame:
    return deduplicate_rows(lines, *BALANCE_KEY, "amount")


def _turnover_aggregates() -> list[Column]:
    return [
        total(where="amount > 0").alias("credits"),
        total("-amount", where="amount < 0").alias("debits"),
        expr("count(*) AS line_count"),
    ]
