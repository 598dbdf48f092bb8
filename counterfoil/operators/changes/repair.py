"""Resynchronize the reporting replica with the ledger after lost offsets or changes that are not replicated."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_trunc, lit

from counterfoil import model
from counterfoil.functions.times import MILLISECOND, truncate
from counterfoil.operators.changes.replica import REPORTING_LINES, SETTLED_TRANSACTIONS
from counterfoil.operators.changes.topics import ARRIVAL_COLUMNS
from counterfoil.operators.core.versions import combine, keep_first
from counterfoil.sources.layout import BY_MONTH, Table
from counterfoil.sources.scratch import materialize
from counterfoil.sources.warehouse import Warehouse


def repair_months(
    replica: Warehouse, transactions: DataFrame, lines: DataFrame, now: datetime
) -> None:
    """Atomically rebuild from the ledger every monthly partition of a reporting table that differs from it.

    Repaired rows have null arrival columns, which sort first, so a redelivered record cannot overwrite a line.
    """
    time_columns = {
        "exact_time": col("created_at"),
        "created_at": truncate("created_at", MILLISECOND),
    }
    expected_lines = keep_first(
        lines.withColumns(time_columns), model.ROW_KEY, ["exact_time"]
    ).drop("exact_time")
    settled = (
        transactions.where("status = 'SETTLED'")
        .withColumns(time_columns)
        .select("id", "status", "created_at")
    )
    expected_settled = combine(
        settled.select("*", BY_MONTH.value()), created_at="max"
    ).drop(BY_MONTH.name)
    metadata_columns = dict.fromkeys(ARRIVAL_COLUMNS, lit(None)) | {
        "updated_at": date_trunc("millisecond", lit(now))
    }
    with replica.transaction() as txn:
        for table, expected in (
            (REPORTING_LINES, expected_lines),
            (SETTLED_TRANSACTIONS, expected_settled),
        ):
            expected = materialize(expected)
            if months := _find_mismatched_months(replica, table, expected):
                txn.replace(
                    table,
                    expected.where(BY_MONTH.value().isin(months)).withColumns(
                        metadata_columns
                    ),
                    months,
                )


def _find_mismatched_months(
    replica: Warehouse, table: Table, expected: DataFrame
) -> list[int]:
    combined = expected.union(replica.read(table).select(*expected.columns))
    unmatched = combined.groupBy(*expected.columns).count().where("count = 1")
    return [
        month for (month,) in unmatched.select(BY_MONTH.value()).distinct().collect()
    ]
