"""Track processed offsets in bitmaps, one bit per offset in blocks of 64. Duplicate offsets count once."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from counterfoil.joins import lookup
from counterfoil.operators.core.versions import combine
from counterfoil.sources.layout import Table

_BLOCK_KEY = ["topic", "partition_no", "block"]
_BLOCK_EXPR = "shiftright(log_offset, 6) AS block"
_BIT_MASK_EXPR = "shiftleft(1L, int(log_offset & 63))"


def processed_offsets_table(name: str) -> Table:
    """Define the table that stores the output of `to_processed_offsets`."""
    columns = {
        "run_no": "int",
        "topic": "string",
        "partition_no": "int",
        "block": "bigint",
        "offsets": "bigint",
    }
    return Table(f"{name}_intake", columns, merge=partial(combine, offsets="bit_or"))


def to_processed_offsets(records: DataFrame, run_no: int) -> DataFrame:
    """Build the bitmap rows that mark these records as processed by the given run."""
    return records.selectExpr(
        f"{run_no} AS run_no",
        "topic",
        "partition_no",
        _BLOCK_EXPR,
        f"{_BIT_MASK_EXPR} AS offsets",
    )


def filter_unprocessed(records: DataFrame, processed_offsets: DataFrame) -> DataFrame:
    """Return the records that no run has processed, including those below the highest processed offset."""
    bitmaps = combine(processed_offsets.drop("run_no"), offsets="bit_or")
    joined = lookup(records.selectExpr("*", _BLOCK_EXPR), bitmaps, _BLOCK_KEY, "left")
    return joined.where(f"coalesce(offsets, 0) & {_BIT_MASK_EXPR} = 0").select(
        *records.columns
    )


def summarize_processed_offsets(processed_offsets: DataFrame) -> DataFrame:
    """Return the distinct count and range of processed offsets per run, topic and partition."""
    return processed_offsets.groupBy("run_no", "topic", "partition_no").agg(
        expr("sum(bit_count(offsets)) AS records"),
        expr("min(64 * block + instr(reverse(bin(offsets)), '1') - 1) AS first_offset"),
        expr("max(64 * block + length(bin(offsets)) - 1) AS last_offset"),
    )
