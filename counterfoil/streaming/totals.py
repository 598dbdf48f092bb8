"""Running totals of ledger lines: balances, settled amounts, and transactions that do not sum to zero.

Each job remembers the lines it has counted in a table that is ordered by time. To find its repeats, a
batch reads only the stretches of time that it touches, and it writes only what it changes.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, unix_micros

from counterfoil import model
from counterfoil.joins import lookup
from counterfoil.operators.balances import BALANCE_KEY, sum_distinct_lines
from counterfoil.operators.changes.decoding import decode
from counterfoil.operators.changes.replica import (
    REPORTING_LINES,
    first_arrivals,
    to_reporting_lines,
    settled_versions,
)
from counterfoil.operators.changes.topics import LINES_TOPIC, TRANSACTIONS_TOPIC
from counterfoil.operators.core.versions import combine
from counterfoil.sources.layout import BY_MONTH, Partitioning, Table
from counterfoil.sources.scratch import materialize
from counterfoil.sources.warehouse import Transaction, Warehouse
from counterfoil.streaming.runner import StreamJob


def _merge_weights(rows: DataFrame) -> DataFrame:
    """Sum `weight` per distinct row, dropping rows whose insertions (1) and retractions (-1) cancel out."""
    return combine(rows, weight="sum").where("weight != 0")


def _merge_totals(totals: DataFrame) -> DataFrame:
    return combine(totals, net_amount="sum", line_count="sum").where(
        "line_count != 0 OR net_amount != 0"
    )


_ACCOUNT_KEY_COLUMNS = dict.fromkeys(BALANCE_KEY, "string")
_PAYMENT_KEY_COLUMNS = ["transaction_id", "currency"]
_TIME_SORT_COLUMNS = ("created_at", "id")
_WEIGHTED_LINE_COLUMNS = REPORTING_LINES.columns | {"weight": "bigint"}
_WEIGHTED_AMOUNT_EXPR = f"cast(amount * int(weight) AS {model.TOTAL_TYPE})"

SEEN_LINES = Table(
    "seen_lines",
    {"id": "string", "created_at": "timestamp"},
    BY_MONTH,
    _TIME_SORT_COLUMNS,
)
BALANCES = Table(
    "account_balances",
    _ACCOUNT_KEY_COLUMNS
    | {
        "balance": model.TOTAL_TYPE,
        "line_count": "bigint",
        "last_line_at": "timestamp",
    },
    merge=partial(combine, balance="sum", line_count="sum", last_line_at="max"),
)

REPORTED_LINES = Table(
    "reported_lines",
    _WEIGHTED_LINE_COLUMNS,
    BY_MONTH,
    _TIME_SORT_COLUMNS,
    merge=_merge_weights,
)
WAITING_LINES = Table(
    "waiting_lines", _WEIGHTED_LINE_COLUMNS, BY_MONTH, merge=_merge_weights
)
SETTLED_TOTALS = Table(
    "settled_totals",
    _ACCOUNT_KEY_COLUMNS
    | {"created_month": "int", "net_amount": model.TOTAL_TYPE, "line_count": "bigint"},
    Partitioning("month", "created_month"),
    merge=_merge_totals,
)

WATCHED_LINES = Table(
    "watched_lines",
    _WEIGHTED_LINE_COLUMNS,
    BY_MONTH,
    _TIME_SORT_COLUMNS,
    merge=_merge_weights,
)
ZERO_SUM_ALERTS = Table(
    "zero_sum_alerts",
    dict.fromkeys(_PAYMENT_KEY_COLUMNS, "string") | {"net_amount": model.TOTAL_TYPE},
)


def balances_job(lines_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that adds each line to its account's balance exactly once, however late a duplicate arrives."""

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        seen_df = _read_existing_lines(warehouse, SEEN_LINES, batch_df)
        new_lines_df = materialize(
            batch_df.dropDuplicates(seen_df.columns).join(
                seen_df, seen_df.columns, "anti"
            )
        )
        txn.append(SEEN_LINES, new_lines_df)
        txn.upsert(BALANCES, sum_distinct_lines(new_lines_df))

    return StreamJob(
        BALANCES.name, warehouse, lines_df.drop("transaction_id"), write_batch
    )


def settled_totals_job(records_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Keep monthly settled totals per account. A line waits in a table until its transaction settles.

    Spark's state store remembers of each transaction whether it has settled and the time of its earliest line.
    So a batch looks for waiting lines only as far back as its own transactions reach.
    """

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        settled_ids_df = batch_df.where("settled").select("transaction_id")
        deltas_df = _compute_line_deltas(
            warehouse, REPORTED_LINES, batch_df.where("id IS NOT NULL").drop("settled")
        )
        newly_settled_df = warehouse.lookup(
            WAITING_LINES,
            settled_ids_df,
            settled_ids_df.columns,
            _build_min_time_predicate(batch_df.where("settled")),
        )
        # A retracted line's transaction may be absent from this batch. It has settled if the line is not buffered.
        retractions_df = deltas_df.where("weight < 0")
        settled_retractions_df = retractions_df.join(
            _read_existing_lines(warehouse, WAITING_LINES, retractions_df),
            list(model.ROW_KEY),
            "anti",
        )
        settled_ids_df = materialize(
            settled_ids_df.union(
                settled_retractions_df.select("transaction_id")
            ).distinct()
        )
        settled_deltas_df = lookup(
            deltas_df, settled_ids_df, "transaction_id", "left_semi"
        ).unionByName(newly_settled_df)
        waiting_deltas_df = lookup(
            deltas_df, settled_ids_df, "transaction_id", "anti"
        ).unionByName(_negate_weights(newly_settled_df))

        txn.append(REPORTED_LINES, deltas_df)
        txn.append(WAITING_LINES, waiting_deltas_df)
        txn.upsert(
            SETTLED_TOTALS,
            settled_deltas_df.select(
                *BALANCE_KEY,
                BY_MONTH.value(),
                expr(f"{_WEIGHTED_AMOUNT_EXPR} AS net_amount"),
                expr("weight AS line_count"),
            ),
        )

    lines_df = to_reporting_lines(decode(records_df, LINES_TOPIC))
    state_updates_df = lines_df.selectExpr(
        "transaction_id", "created_at", "false AS settled"
    ).union(
        settled_versions(decode(records_df, TRANSACTIONS_TOPIC)).selectExpr(
            "id", "NULL", "true"
        )
    )
    # Each batch contains its lines plus one state row, with a null line id, per updated transaction.
    lines_and_state_df = lines_df.unionByName(
        combine(state_updates_df, created_at="min", settled="bool_or"),
        allowMissingColumns=True,
    )
    return StreamJob(SETTLED_TOTALS.name, warehouse, lines_and_state_df, write_batch)


def zero_sum_job(records_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that keeps an alert open for each transaction whose lines so far do not sum to zero.

    A transaction without an alert sums to zero, so the open alerts and the batch suffice to find unbalanced ones.
    """

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        deltas_df = _compute_line_deltas(warehouse, WATCHED_LINES, batch_df)
        amounts_df = warehouse.read(ZERO_SUM_ALERTS).union(
            deltas_df.selectExpr(*_PAYMENT_KEY_COLUMNS, _WEIGHTED_AMOUNT_EXPR)
        )
        txn.append(WATCHED_LINES, deltas_df)
        txn.replace(
            ZERO_SUM_ALERTS,
            combine(amounts_df, net_amount="sum").where("net_amount != 0"),
        )

    return StreamJob(
        ZERO_SUM_ALERTS.name,
        warehouse,
        to_reporting_lines(decode(records_df, LINES_TOPIC)),
        write_batch,
    )


def get_open_zero_sum_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the open alerts with their line count and latest line timestamp. Only this report scans all lines."""
    alerts_df = warehouse.read(ZERO_SUM_ALERTS)
    grouped_lines = warehouse.lookup(
        WATCHED_LINES, alerts_df, _PAYMENT_KEY_COLUMNS
    ).groupBy(*_PAYMENT_KEY_COLUMNS)
    return alerts_df.join(
        grouped_lines.agg(
            expr("count(*) AS line_count"), expr("max(created_at) AS last_line_at")
        ),
        _PAYMENT_KEY_COLUMNS,
    )


def _read_existing_lines(
    warehouse: Warehouse, table: Table, lines_df: DataFrame
) -> DataFrame:
    """Return the stored rows matching `lines_df`. Its time range in each month is collected to prune the scan."""
    time_ranges = []
    if warehouse.has(table):
        created_micros = unix_micros("created_at")
        time_ranges = (
            lines_df.groupBy(BY_MONTH.value())
            .agg(F.min(created_micros), F.max(created_micros))
            .collect()
        )
    predicate_template = "created_month = {} AND created_at BETWEEN timestamp_micros({}) AND timestamp_micros({})"
    return warehouse.lookup(
        table,
        lines_df,
        model.ROW_KEY,
        " OR ".join(
            predicate_template.format(*time_range) for time_range in time_ranges
        )
        or "false",
    )


def _build_min_time_predicate(rows: DataFrame) -> str:
    min_month, min_micros = rows.agg(
        F.min(BY_MONTH.value()), F.min(unix_micros("created_at"))
    ).first()
    return (
        "false"
        if min_micros is None
        else f"created_month >= {min_month} AND created_at >= timestamp_micros({min_micros})"
    )


def _compute_line_deltas(
    warehouse: Warehouse, lines_table: Table, incoming_df: DataFrame
) -> DataFrame:
    """Return a batch's changes to the counted lines as weighted rows.

    A new line is inserted and a redelivered one is a no-op. If a line's earliest record arrives
    after a later one, the counted version is retracted and the earlier one is inserted.
    """
    existing_df = _read_existing_lines(warehouse, lines_table, incoming_df)
    updated_df = first_arrivals(
        incoming_df.unionByName(existing_df.drop("weight"))
    ).withColumn("weight", lit(1))
    return materialize(
        _merge_weights(updated_df.unionByName(_negate_weights(existing_df)))
    )


def _negate_weights(rows: DataFrame) -> DataFrame:
    return rows.withColumn("weight", expr("-weight"))
