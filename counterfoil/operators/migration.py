"""Online schema migration that adds a required column, with rollback support.

The steps are add, backfill and require; their inverses are roll_back, undo_backfill and relax. Each step
commits atomically and is idempotent, so a migration can be rerun from the start.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, isnull, lit, when

from counterfoil.functions.times import utc_date
from counterfoil.model import ROW_KEY
from counterfoil.operators.ledger import deduplicate_rows
from counterfoil.sources.layout import Table
from counterfoil.sources.warehouse import CheckFailedError, Warehouse


def compute_daily_coverage(
    df: DataFrame, column: str, placeholder: object
) -> DataFrame:
    """Compute the count and share of rows per creation date where `column` is neither null nor the placeholder.

    Until all writers populate the column, the backfill cannot finish and a NOT NULL constraint would reject writes.
    """
    is_filled = (col(column) != lit(placeholder)).alias("filled")
    return (
        deduplicate_rows(df.select(*ROW_KEY, is_filled), "filled")
        .groupBy(utc_date("created_at").alias("created_on"))
        .agg(expr("count(*) AS row_count"), expr("count_if(filled) AS filled_rows"))
        .selectExpr(
            "*",
            "filled_rows / row_count AS share",
            "filled_rows = row_count AS complete",
        )
    )


@dataclass(frozen=True)
class ColumnMigration:
    """Migration that adds a column to a partitioned table and backfills existing rows with `placeholder`."""

    warehouse: Warehouse
    table: Table
    column: str
    column_type: str
    placeholder: object

    def migrate(self) -> None:
        """Run all forward steps. Raises CheckFailedError if a concurrent writer has inserted a null."""
        self.add()
        self.backfill()
        self.require()

    def add(self) -> None:
        """Append the column to the schema as nullable. No files are rewritten; existing rows read as null."""
        with self.warehouse.transaction() as txn:
            columns = self.warehouse.state(self.table).columns
            if self.column not in columns:
                txn.alter(self.table, columns=columns | {self.column: self.column_type})

    def census(self) -> DataFrame:
        """Return `row_count`, `null_rows` and `placeholder_rows` for each partition."""
        return (
            self.warehouse.read(self.table)
            .groupBy(self.table.partitioning.value())
            .agg(
                expr("count(*) AS row_count"),
                count_if(isnull(self.column)).alias("null_rows"),
                count_if(self._is_placeholder()).alias("placeholder_rows"),
            )
        )

    def backfill(self, max_partitions: int | None = None) -> dict[object, int]:
        """Replace nulls with the placeholder, oldest partition first, and return the number replaced per partition.

        Each partition is committed separately, and partitions without nulls are skipped.
        If a run fails or reaches `max_partitions`, the next run resumes where it stopped.
        """
        null_counts = dict(
            islice(self._partitions_with(isnull(self.column)), max_partitions)
        )
        for partition in null_counts:
            self._rewrite([partition], coalesce(self.column, lit(self.placeholder)))
        return null_counts

    def require(self) -> None:
        """Add a NOT NULL constraint to the column. Raises CheckFailedError if an existing row violates it."""
        with self.warehouse.transaction() as txn:
            required_columns = self.warehouse.state(self.table).required
            if self.column not in required_columns:
                null_rows = self.warehouse.read(self.table).where(isnull(self.column))
                txn.require_none(
                    null_rows, f"{self.column} must be filled in every row"
                )
                txn.alter(self.table, required=[*required_columns, self.column])

    def try_require(self) -> bool:
        """Like `require`, but return False instead of raising CheckFailedError."""
        try:
            self.require()
        except CheckFailedError:
            return False
        return True

    def relax(self) -> None:
        """Drop the column's NOT NULL constraint."""
        with self.warehouse.transaction() as txn:
            required_columns = self.warehouse.state(self.table).required
            txn.alter(
                self.table,
                required=[name for name in required_columns if name != self.column],
            )

    def undo_backfill(self) -> None:
        """Drop the NOT NULL constraint and reset all placeholders to null, even those the backfill did not write."""
        self.relax()
        if partitions := [
            partition for partition, _ in self._partitions_with(self._is_placeholder())
        ]:
            self._rewrite(partitions, when(~self._is_placeholder(), col(self.column)))

    def roll_back(self) -> None:
        """Restore the original schema from any step of the migration.

        Data files are rewritten so that old values do not reappear if the column is added again.
        """
        self.relax()
        with self.warehouse.transaction() as txn:
            columns = dict(self.warehouse.state(self.table).columns)
            if columns.pop(self.column, None):
                txn.alter(self.table, columns=columns)
                txn.replace(self.table, self.warehouse.read(self.table))

    def _is_placeholder(self) -> Column:
        return col(self.column) == lit(self.placeholder)

    def _partitions_with(self, condition: Column) -> Iterator[tuple[object, int]]:
        """Yield each partition that has rows matching `condition`, with its match count, oldest first.

        For keyed tables, row versions are merged lazily and only in partitions where at least one version matches.
        """
        versions = self.warehouse.versions(self.table).where(condition)
        unmerged = self.warehouse.state(self.table).unmerged
        for partition, raw_count in sorted(
            versions.groupBy(self.table.partitioning.value()).count().collect()
        ):
            row_count = (
                self.warehouse.read(self.table, [partition]).where(condition).count()
                if unmerged
                else raw_count
            )
            if row_count:
                yield partition, row_count

    def _rewrite(self, partitions: list, value: Column) -> None:
        with self.warehouse.transaction() as txn:
            updated_rows = self.warehouse.read(self.table, partitions).withColumn(
                self.column, value
            )
            txn.replace(self.table, updated_rows, partitions)
