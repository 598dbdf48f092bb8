"""Settlement latency metrics and aging of funds held in suspense."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, least, lit, when

from counterfoil.functions.money import total
from counterfoil.functions.times import (
    HOUR,
    to_micros,
    period_number,
    period_start,
    utc_month,
)
from counterfoil.operators.core.percentiles import (
    OCCURRENCES_COLUMN,
    count_values,
    compute_percentiles,
)
from counterfoil.operators.core.slices import Slices
from counterfoil.operators.core.versions import combine
from counterfoil.operators.ledger import (
    deduplicate_rows,
    flag_suspense,
    flag_latest_status,
    get_pending_with_lines,
    filter_by_latest_status,
)
from counterfoil.sources.scratch import materialize

# SLO: 99% of internal payments settle within a second, and 99% of external payments within five minutes.
INTERNAL_TARGET = timedelta(seconds=1)
EXTERNAL_TARGET = timedelta(minutes=5)
ON_TIME_PERCENT = 99

# A transaction is stuck after more than 15 minutes pending; more than 50 stuck transactions trigger a warning.
STUCK_THRESHOLD = timedelta(minutes=15)
STUCK_WARNING_EXPR = "stuck_count > 50 AS warning"

_HOURS_PER_BLOCK = 8192


def pending_gauge(pending: DataFrame, as_of: datetime) -> DataFrame:
    """One row on distinct pending transactions: how many there are, how many are stuck, and the oldest."""
    return pending.agg(
        expr("count(*) AS pending_count"),
        count_if(col("created_at") < as_of - STUCK_THRESHOLD).alias("stuck_count"),
        expr("min(created_at) AS oldest_at"),
    ).selectExpr("*", STUCK_WARNING_EXPR)


def count_stuck_per_hour(
    transactions: DataFrame, lines: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """The number of stuck transactions at each full hour from `start` through `end`.

    A transaction adds one at the first hour it is stuck and takes it back at the first hour it is
    resolved, so the gauge is a running sum and no transaction is paired with the hours it spans.
    """
    first_hour = -(-to_micros(start) // to_micros(HOUR))
    last_hour = to_micros(end) // to_micros(HOUR)
    last_lines = lines.groupBy("transaction_id").agg(
        expr("max(created_at) AS last_line_at")
    )
    stuck_from = _first_hour_after(
        f"opened_at + INTERVAL {to_micros(STUCK_THRESHOLD)} MICROSECONDS"
    )
    resolved_by = _first_hour_after(
        "coalesce(last_line_at, opened_at) - INTERVAL 1 MICROSECOND"
    )
    deltas = (
        flag_latest_status(transactions, "PENDING")
        .join(last_lines, "transaction_id", "left")
        .select(
            greatest(stuck_from, lit(first_hour)).alias("rise"),
            least(when(~col("matches"), resolved_by), lit(last_hour + 1)).alias("fall"),
        )
        .where("rise < fall")
        .selectExpr("stack(2, rise, 1L, fall, -1L) AS (hour, step)")
        .where(f"hour <= {last_hour}")
    )
    return (
        _compute_running_total(combine(deltas, step="sum"), first_hour, last_hour)
        .select(
            period_start("hour", HOUR).alias("as_of"), expr("running AS stuck_count")
        )
        .selectExpr("*", STUCK_WARNING_EXPR)
    )


def compute_hold_aging(
    accounts: DataFrame, transactions: DataFrame, lines: DataFrame, as_of: datetime
) -> DataFrame:
    """The money that pending transactions have in each suspense account, by how long they have waited."""
    _, suspense_lines = get_pending_with_lines(
        transactions, flag_suspense(lines, accounts).where("on_suspense")
    )
    opened_at = col("opened_at")
    age_band = (
        when(opened_at > as_of - EXTERNAL_TARGET, "on_target")
        .when(opened_at >= as_of - STUCK_THRESHOLD, "late")
        .otherwise("stuck")
    )
    return (
        deduplicate_rows(
            suspense_lines,
            "transaction_id",
            "opened_at",
            "account_id",
            "currency",
            "amount",
        )
        .groupBy(
            expr("account_id AS suspense_id"), "currency", age_band.alias("age_band")
        )
        .agg(
            expr("count(DISTINCT transaction_id) AS holds"),
            total().alias("held_amount"),
            expr("min(opened_at) AS oldest_at"),
        )
    )


def compute_settlement_lags(
    accounts: DataFrame, transactions: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each settled transaction's `route` and the lag in seconds from its creation to its last line."""
    lines_by_transaction = flag_suspense(lines, accounts).groupBy("transaction_id")
    return (
        lines_by_transaction.agg(
            expr("max(created_at) AS settled_at"),
            expr("bool_or(on_suspense) AS was_held"),
        )
        .join(filter_by_latest_status(transactions, "SETTLED"), "transaction_id")
        .selectExpr(
            "transaction_id",
            "opened_at",
            "if(was_held, 'external', 'internal') AS route",
            "(unix_micros(settled_at) - unix_micros(opened_at)) / 1e6 AS lag_seconds",
        )
    )


def compute_settlement_slo(lags: DataFrame) -> DataFrame:
    """Compute the on-time rate and p99 lag per month and route from the output of `compute_settlement_lags`."""
    group_cols = ["created_month", "route"]
    counts = materialize(
        count_values(
            lags.withColumn(group_cols[0], utc_month("opened_at")),
            group_cols,
            "lag_seconds",
        )
    )
    target = f"if(route = 'internal', {INTERNAL_TARGET.total_seconds()}, {EXTERNAL_TARGET.total_seconds()})"
    return compute_percentiles(
        counts,
        Slices.plan(counts, group_cols, "lag_seconds"),
        {"p99_seconds": 0.99},
        f"sum({OCCURRENCES_COLUMN}) AS settled",
        f"sum(if(lag_seconds < {target}, {OCCURRENCES_COLUMN}, 0)) AS on_time",
    ).selectExpr(
        *group_cols,
        "settled",
        "on_time",
        "on_time / settled AS share",
        "p99_seconds",
        f"100 * on_time >= {ON_TIME_PERCENT} * settled AS met",
    )


def _first_hour_after(timestamp_expr: str) -> Column:
    return period_number(timestamp_expr, HOUR) + 1


def _compute_running_total(
    deltas: DataFrame, first_hour: int, last_hour: int
) -> DataFrame:
    """Compute the hourly running sum. Deltas carry into each later block, so window partitions are independent."""
    block_expr = f"(hour - {first_hour}) div {_HOURS_PER_BLOCK}"
    hours = (
        deltas.sparkSession.range(first_hour, last_hour + 1)
        .toDF("hour")
        .selectExpr(f"{block_expr} AS block", "hour", "0L AS step")
    )
    block_deltas = deltas.selectExpr(
        "*",
        f"explode(sequence({block_expr}, {(last_hour - first_hour) // _HOURS_PER_BLOCK})) AS block",
    ).selectExpr(
        "block",
        f"greatest(hour, {first_hour} + block * {_HOURS_PER_BLOCK}) AS hour",
        "step",
    )
    running_total = F.sum("step").over(Window.partitionBy("block").orderBy("hour"))
    return combine(hours.union(block_deltas), step="sum").withColumn(
        "running", running_total
    )
