"""Table definitions: schema, partitioning, sort order and merge function."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, substring, when

from counterfoil.functions.times import month_start, utc_month, utc_year
from counterfoil.model import Columns


@dataclass(frozen=True)
class Partitioning:
    """Hive-style partitioning into `<name>=<value>` directories, with the value derived from `source`.

    Set `few` for low-cardinality values, where every task can write to every partition and still produce large files.
    """

    name: str
    source: str
    derive: Callable[[str], Column] = expr
    few: bool = False

    def value(self) -> Column:
        """Return the expression that computes the partition column."""
        return self.derive(self.source).alias(self.name)


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Setting `merge` makes this a keyed table. The function reduces each key to at most one row, such as
    the latest version or a sum. It must give the same result when subsets of the rows are merged
    first, and all rows for a key must be in the same partition. Large tables also set the `key`
    columns so that readers merge only the updated keys.
    """

    name: str
    columns: Columns
    partitioning: Partitioning | None = None
    sort_by: tuple[str, ...] = ()
    merge: Callable[[DataFrame], DataFrame] | None = None
    key: tuple[str, ...] = ()


BY_YEAR = Partitioning("created_year", "created_at", utc_year, few=True)
BY_MONTH = Partitioning("created_month", "created_at", utc_month)
TIER_COLUMN = "partition_name"


def build_tiered_partitioning(current_year: int) -> Partitioning:
    """Build a partitioning that is monthly (`2026-03`) for the current year and yearly (`2024`) for all others."""

    def derive_partition_value(timestamp_column: str) -> Column:
        month = substring(
            month_start(timestamp_column).cast("string"), 1, len("yyyy-MM")
        )
        return when(utc_year(timestamp_column) == current_year, month).otherwise(
            utc_year(timestamp_column).cast("string")
        )

    return Partitioning(TIER_COLUMN, "created_at", derive_partition_value, few=True)


def write_files(df: DataFrame, table: Table, path: str, merge: bool = False) -> None:
    """Write `df` to a new directory in the table's layout, applying its merge function first if `merge` is set.

    Rows are shuffled only for merging, sorting or high-cardinality partitioning. Large partitions are always spread
    across tasks, by range partitioning or adaptive rebalancing. Range partitioning on the table's key covers both
    the merge and the sort, so a sorted, keyed table needs only one shuffle.
    """
    partition_columns = [table.partitioning.name] if table.partitioning else []
    repartition_by_key = merge and table.key and table.sort_by
    if merge:
        df = table.merge(
            df.repartitionByRange(*table.key) if repartition_by_key else df
        ).select(*df.columns)
    if table.partitioning:
        df = df.select("*", table.partitioning.value())
    if table.sort_by:
        sort_columns = [*partition_columns, *table.sort_by]
        df = (
            df if repartition_by_key else df.repartitionByRange(*sort_columns)
        ).sortWithinPartitions(*sort_columns)
    elif partition_columns and not table.partitioning.few:
        df = df.hint("rebalance", *partition_columns)
    df.write.partitionBy(*partition_columns).parquet(path)
