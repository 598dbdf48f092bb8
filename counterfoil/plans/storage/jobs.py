"""Jobs that write the ledger to time-partitioned tables and summarize the output."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, expr, lit

from counterfoil import model
from counterfoil.functions.money import total
from counterfoil.functions.times import (
    MILLISECOND,
    truncate,
    in_time_range,
    year_bounds,
)
from counterfoil.operators.archiving import archive_years
from counterfoil.operators.changes.replica import LINE_SORT_COLUMNS
from counterfoil.operators.reporting import (
    compute_net_by_account,
    compute_year_end_balances,
)
from counterfoil.plans import EXTRACTED_AT
from counterfoil.sources.extract import read_table
from counterfoil.sources.layout import (
    BY_MONTH,
    BY_YEAR,
    Partitioning,
    Table,
    build_tiered_partitioning,
)
from counterfoil.sources.scratch import materialize
from counterfoil.sources.warehouse import Warehouse

ARCHIVE_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)

# Maps each source table in the extract to its year-partitioned target table.
YEARLY_TABLES = {
    "ledger_transactions": Table("yearly_transactions", model.TRANSACTION, BY_YEAR),
    "ledger_lines": Table("yearly_lines", model.LINE, BY_YEAR),
}
MONTHLY_LINES = Table("monthly_lines", model.LINE, BY_MONTH, sort_by=LINE_SORT_COLUMNS)
OPENING_BALANCES = Table(
    "opening_balances",
    {
        "account_id": "string",
        "currency": "string",
        "opening": model.TOTAL_TYPE,
        "opening_year": "int",
    },
    Partitioning("year", "opening_year", few=True),
)


def write_yearly_partitions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_year: int = 2024,
    last_year: int = 2026,
) -> DataFrame:
    """Store transactions and lines by year, quarantining rows outside the years that have a partition."""
    warehouse = Warehouse(spark, work_dir)
    is_in_range = in_time_range(
        "created_at", year_bounds(first_year)[0], year_bounds(last_year)[1]
    )
    quarantine_tables = {
        source: Table(f"{table.name}_rejected", table.columns)
        for source, table in YEARLY_TABLES.items()
    }
    with warehouse.transaction() as txn:
        for source, table in YEARLY_TABLES.items():
            df = read_table(spark, data_dir, source).distinct()
            txn.replace(table, df.where(is_in_range))
            txn.replace(quarantine_tables[source], df.where(~is_in_range))
    written = _read_row_timestamps(warehouse, YEARLY_TABLES, stored=True).union(
        _read_row_timestamps(warehouse, quarantine_tables, stored=False)
    )
    return written.groupBy("table_name", BY_YEAR.value(), "stored").agg(
        *_count_and_time_range_aggs("row_count")
    )


def write_monthly_sorted(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the reporting lines table: deduplicated, partitioned by month and sorted, with millisecond timestamps."""
    lines = read_table(spark, data_dir, "ledger_lines")
    reporting_lines = lines.distinct().withColumn(
        "created_at", truncate("created_at", MILLISECOND)
    )
    written = Warehouse(spark, work_dir).overwrite(MONTHLY_LINES, reporting_lines)
    input_counts = lines.groupBy(BY_MONTH.value(), "currency").agg(
        expr("count(*) AS received")
    )
    join_keys = [BY_MONTH.name, "currency"]
    return (
        written.groupBy(BY_MONTH.value(), "currency")
        .agg(total().alias("net_amount"), *_count_and_time_range_aggs("line_count"))
        .join(input_counts, join_keys)
        .withColumn("repeats_removed", expr("received - line_count"))
        .select(
            *join_keys,
            "line_count",
            "repeats_removed",
            "net_amount",
            "first_at",
            "last_at",
        )
    )


def write_tiered_partitions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    as_of: datetime = EXTRACTED_AT,
) -> DataFrame:
    """Write the lines to monthly partitions for the current year and yearly partitions for all other years."""
    partitioning = build_tiered_partitioning(as_of.astimezone(UTC).year)
    lines = read_table(spark, data_dir, "ledger_lines").distinct()
    written = Warehouse(spark, work_dir).overwrite(
        Table("tiered_lines", model.LINE, partitioning), lines
    )
    tier = expr(f"if({partitioning.name} LIKE '%_-__', 'monthly', 'yearly') AS tier")
    return (
        written.select(partitioning.value(), "created_at")
        .groupBy(partitioning.name, tier)
        .agg(*_count_and_time_range_aggs("line_count"))
    )


def archive_old_partitions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    archive_dir: str | None = None,
    cutoff: datetime = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Archive the yearly partitions that fall entirely before `cutoff`, and count partitions and rows per tier."""
    live = Warehouse(spark, work_dir)
    archive = Warehouse(spark, archive_dir or live.folder.path("archive"))
    with live.transaction() as txn:
        for source, table in YEARLY_TABLES.items():
            existing_keys = (
                live.read(table)
                .select(*model.ROW_KEY)
                .union(archive.read(table).select(*model.ROW_KEY))
            )
            txn.append(
                table,
                read_table(spark, data_dir, source)
                .join(existing_keys, existing_keys.columns, "anti")
                .distinct(),
            )
    archive_years(live, archive, list(YEARLY_TABLES.values()), cutoff)
    written = _read_row_timestamps(live, YEARLY_TABLES, tier="live").union(
        _read_row_timestamps(archive, YEARLY_TABLES, tier="archive")
    )
    partition_count = count_distinct(BY_YEAR.value()).alias("partition_count")
    return written.groupBy("table_name", "tier").agg(
        partition_count, *_count_and_time_range_aggs("row_count")
    )


def close_ledger_year(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, year: int = 2025
) -> DataFrame:
    """Write the ledger by year, report year-end balances, and carry them forward as next year's opening balances."""
    warehouse = Warehouse(spark, work_dir)
    transactions_table, lines_table = YEARLY_TABLES.values()

    def read_years_before(table: Table, end_year: int) -> DataFrame:
        return warehouse.read(
            table,
            [
                partition
                for partition in warehouse.state(table).folders
                if int(partition) < end_year
            ],
        )

    def write_opening_balances(
        opening_year: int, balances: DataFrame, amount_column: str
    ) -> None:
        opening_balances = balances.selectExpr(
            "account_id",
            "currency",
            f"{amount_column} AS opening",
            f"{opening_year} AS opening_year",
        )
        with warehouse.transaction() as txn:
            txn.replace(OPENING_BALANCES, opening_balances, [opening_year])

    with warehouse.transaction() as txn:
        for source, table in YEARLY_TABLES.items():
            txn.replace(table, read_table(spark, data_dir, source).distinct())
    write_opening_balances(
        year, compute_net_by_account(read_years_before(lines_table, year)), "net_amount"
    )
    report_inputs = (
        warehouse.read(OPENING_BALANCES, [year]),
        warehouse.read(lines_table, [year]),
        read_years_before(transactions_table, year + 1),
    )
    report = materialize(compute_year_end_balances(*report_inputs))
    write_opening_balances(year + 1, report, "closing")
    return report


def _read_row_timestamps(
    warehouse: Warehouse, tables: dict[str, Table], **labels: object
) -> DataFrame:
    """Return every row's `created_at` and source `table_name`, with `labels` added as literal columns."""
    dfs = [
        warehouse.read(table).select("created_at", lit(source).alias("table_name"))
        for source, table in tables.items()
    ]
    return reduce(DataFrame.union, dfs).withColumns(
        {name: lit(value) for name, value in labels.items()}
    )


def _count_and_time_range_aggs(count_alias: str) -> list[Column]:
    return [
        expr(f"count(*) AS {count_alias}"),
        expr("min(created_at) AS first_at"),
        expr("max(created_at) AS last_at"),
    ]
