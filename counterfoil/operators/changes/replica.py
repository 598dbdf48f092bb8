"""Table definitions for the reporting replica and the transforms that populate them from decoded records.

Timestamps are stored at millisecond precision. Deletes are not replicated because the ledger is append-only.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from counterfoil import model
from counterfoil.functions.times import MILLISECOND, truncate
from counterfoil.operators.changes.decoding import QUARANTINED_RECORD, usable
from counterfoil.operators.changes.topics import ARRIVAL_COLUMNS
from counterfoil.operators.core.versions import drop_copies, keep_first, keep_last
from counterfoil.sources.layout import BY_MONTH, Table

_SETTLED_COLUMNS = {
    "id": "string",
    "status": "string",
    "created_at": "timestamp",
    "updated_at": "timestamp",
}


def first_arrivals(lines: DataFrame) -> DataFrame:
    """Keep the first record to arrive for each line, since lines are immutable. Month filters can be pushed down."""
    return keep_first(
        lines,
        [name for name in (*model.ROW_KEY, BY_MONTH.name) if name in lines.columns],
        ARRIVAL_COLUMNS,
    )


def _keep_latest_per_id_and_month(versions: DataFrame) -> DataFrame:
    return keep_last(
        versions.select("*", BY_MONTH.value()), ["id", BY_MONTH.name], ARRIVAL_COLUMNS
    ).drop(BY_MONTH.name)


def _get_latest_with_version_count(versions: DataFrame) -> DataFrame:
    latest_expr = "max(struct(updated_at, partition_no, log_offset, status, created_at)) AS latest"
    merged = versions.groupBy("id", BY_MONTH.value()).agg(
        expr(latest_expr), expr("sum(versions) AS versions")
    )
    return merged.select("id", "latest.*", "versions")


# `id` is the final sort key so that even a single very large transaction can be split across files.
LINE_SORT_COLUMNS = ("created_at", "transaction_id", "id")

REPORTING_LINES = Table(
    "ledger_lines",
    model.LINE | ARRIVAL_COLUMNS,
    BY_MONTH,
    LINE_SORT_COLUMNS,
    first_arrivals,
    key=("created_at", "id"),
)
SETTLED_TRANSACTIONS = Table(
    "transactions_settled",
    _SETTLED_COLUMNS | ARRIVAL_COLUMNS,
    BY_MONTH,
    ("id",),
    _keep_latest_per_id_and_month,
    key=("id",),
)
# All versions of each settled transaction; merging keeps the latest version and the total version count.
SETTLED_VERSIONS = Table(
    "settled_versions",
    _SETTLED_COLUMNS
    | {"partition_no": "int", "log_offset": "bigint", "versions": "bigint"},
    BY_MONTH,
    ("id", "log_offset"),
    _get_latest_with_version_count,
)


def get_quarantine_table(table: Table) -> Table:
    """Define the deduplicated quarantine table for records that could not be loaded into `table`."""
    return Table(f"{table.name}_quarantine", QUARANTINED_RECORD, merge=drop_copies)


def to_reporting_lines(decoded: DataFrame) -> DataFrame:
    """Convert valid records to reporting lines, keeping the columns that define arrival order."""
    return _truncate_to_milliseconds(usable(decoded), "created_at").select(
        *REPORTING_LINES.columns
    )


def settled_versions(
    decoded: DataFrame, updated_at: datetime | None = None
) -> DataFrame:
    """Return valid SETTLED records with an `updated_at` timestamp, which defaults to each record's `logged_at`."""
    updated_at_col = col("logged_at") if updated_at is None else lit(updated_at)
    settled = (
        usable(decoded)
        .where("status = 'SETTLED'")
        .withColumn("updated_at", updated_at_col)
    )
    return _truncate_to_milliseconds(settled, "created_at", "updated_at").select(
        *SETTLED_TRANSACTIONS.columns
    )


def _truncate_to_milliseconds(df: DataFrame, *time_columns: str) -> DataFrame:
    return df.withColumns(
        {column: truncate(column, MILLISECOND) for column in time_columns}
    )
