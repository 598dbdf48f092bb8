"""Exact percentiles for groups of any size.

Spark's built-in `percentile` holds all of a group's values in one task's memory. This module counts equal
values first, then derives their ranks from a running sum that is split into slices for large groups.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from counterfoil.operators.core.slices import Slices

OCCURRENCES_COLUMN = "occurrences"


def count_values(
    df: DataFrame, keys: Sequence[str], value_column: str, *aggregates: str
) -> DataFrame:
    """Return one row per group and value, with its count in `OCCURRENCES_COLUMN` and any additional aggregates."""
    return df.groupBy(*keys, value_column).agg(
        *map(expr, [f"count(*) AS {OCCURRENCES_COLUMN}", *aggregates])
    )


def compute_percentiles(
    counts: DataFrame, slices: Slices, quantiles: Mapping[str, float], *aggregates: str
) -> DataFrame:
    """Reduce `count_values` output to one row per group, with a column per quantile and any additional aggregates.

    The percentile p of n sorted values lies at position p * (n - 1), interpolated linearly.
    """
    ranked = slices.running_sums(counts, with_totals=True, rank=OCCURRENCES_COLUMN)
    percentile_exprs = []
    for name, quantile in quantiles.items():
        position = f"{quantile}D * (rank_total - 1)"
        low = f"min(if(rank > floor({position}), double({slices.order}), NULL))"
        high = f"min(if(rank > ceil({position}), double({slices.order}), NULL))"
        percentile_exprs.append(
            f"{low} + ({high} - {low}) * max({position} - floor({position})) AS {name}"
        )
    return ranked.groupBy(*slices.keys).agg(
        *map(expr, [*percentile_exprs, *aggregates])
    )
