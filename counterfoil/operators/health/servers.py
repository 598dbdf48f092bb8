"""Replication lag, lock contention and capacity metrics from server scrapes.

Rows with the same server and timestamp are duplicates. Metrics are computed before deduplication
to avoid shuffling the session arrays.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from counterfoil.functions.codes import map_codes
from counterfoil.functions.times import HOUR, truncate
from counterfoil.operators.core.percentiles import (
    OCCURRENCES_COLUMN,
    count_values,
    compute_percentiles,
)
from counterfoil.operators.core.slices import Slices
from counterfoil.operators.health import objectives

SAMPLE_KEY_COLUMNS = ("server_name", "ts")


def replication_lag(samples: DataFrame) -> DataFrame:
    """Compute replication lag in milliseconds and bytes per replica and hour."""
    group_columns = ["server_name", "hour_start"]
    lags = samples.where(f"{objectives.REPLICA_LAG_MS_EXPR} IS NOT NULL").select(
        *SAMPLE_KEY_COLUMNS,
        truncate("ts", HOUR).alias("hour_start"),
        F.expr(f"greatest({objectives.REPLICA_LAG_MS_EXPR}, 0) AS lag_ms"),
        F.expr(
            "if(primary_bytes < replica_bytes, 0, primary_bytes - replica_bytes) AS byte_gap"
        ),
    )
    return compute_percentiles(
        count_values(
            lags.distinct(), group_columns, "lag_ms", "max(byte_gap) AS byte_gap"
        ),
        Slices.plan(lags, group_columns, "lag_ms"),
        {"p99_lag_ms": 0.99},
        f"sum({OCCURRENCES_COLUMN}) AS samples",
        "max(lag_ms) AS max_lag_ms",
        "max(byte_gap) AS max_byte_gap",
    ).selectExpr(
        *group_columns,
        "samples",
        "p99_lag_ms",
        "max_lag_ms",
        "max_byte_gap",
        f"p99_lag_ms < {objectives.REPLICA_LAG_TARGET_MS} AS met",
    )


def lock_contention(samples: DataFrame) -> DataFrame:
    """Count slow lock waits and active lock waiters for each scrape that includes sessions."""
    return (
        samples.where("sessions IS NOT NULL")
        .selectExpr(
            *SAMPLE_KEY_COLUMNS,
            f"{objectives.SLOW_LOCK_WAITS_EXPR} AS slow_waits",
            f"{objectives.LOCK_WAITERS_EXPR} AS lock_waiters",
        )
        .distinct()
        .selectExpr(
            "*",
            "slow_waits = 0 AS met",
            f"lock_waiters > {objectives.MAX_LOCK_WAITERS} AS overloaded",
        )
    )


def capacity_status(samples: DataFrame) -> DataFrame:
    """Compute peak usage and the number of limit breaches per server, hour and metric."""
    usage_exprs = [
        f"{expr} AS {metric}"
        for metric, expr in objectives.CAPACITY_USAGE_EXPRS.items()
    ]
    return (
        samples.selectExpr(*SAMPLE_KEY_COLUMNS, *usage_exprs)
        .distinct()
        .unpivot(
            list(SAMPLE_KEY_COLUMNS),
            list(objectives.CAPACITY_USAGE_EXPRS),
            "metric",
            "used",
        )
        .where("used IS NOT NULL")
        .groupBy("server_name", truncate("ts", HOUR).alias("hour_start"), "metric")
        .agg(
            F.expr("count(*) AS samples"),
            F.expr("max(used) AS peak"),
            count_if(
                col("used") >= map_codes("metric", objectives.CAPACITY_LIMITS)
            ).alias("breaches"),
        )
        .selectExpr("*", "breaches = 0 AS met")
    )
