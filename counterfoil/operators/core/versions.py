"""Deduplicate or aggregate to one row per key. All functions use partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row for each key, ordered by the `order` columns."""
    return _deduplicate_by_key("min_by", rows, keys, order)


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row for each key, ordered by the `order` columns."""
    return _deduplicate_by_key("max_by", rows, keys, order)


def drop_copies(rows: DataFrame) -> DataFrame:
    """Remove exact duplicate rows."""
    return rows.distinct()


def combine(rows: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate the named columns, e.g. `balance="sum"`, grouping by all other columns."""
    keys = [name for name in rows.columns if name not in aggregates]
    return rows.groupBy(*keys).agg(
        *[
            expr(f"{agg_func}({name}) AS {name}")
            for name, agg_func in aggregates.items()
        ]
    )


def _deduplicate_by_key(
    agg_func: str, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    columns = rows.columns
    value_columns = ", ".join(name for name in columns if name not in keys)
    deduped = rows.groupBy(*keys).agg(
        expr(f"{agg_func}(struct({value_columns}), struct({', '.join(order)})) AS kept")
    )
    return deduped.selectExpr(
        *[name if name in keys else f"kept.{name}" for name in columns]
    )
