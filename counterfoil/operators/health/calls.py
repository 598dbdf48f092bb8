"""Latency and throughput metrics from the database query log. Rows with the same `query_id` are duplicates."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, percentile_approx

from counterfoil.functions.codes import map_codes
from counterfoil.functions.times import (
    MINUTE,
    period_number,
    period_start,
    truncate,
    utc_date,
)
from counterfoil.joins import optimizer_barrier
from counterfoil.operators.core.percentiles import (
    OCCURRENCES_COLUMN,
    count_values,
    compute_percentiles,
)
from counterfoil.operators.core.slices import Slices
from counterfoil.operators.core.versions import combine
from counterfoil.operators.health.objectives import (
    COMMIT_TARGET_PERMILLE,
    HAS_VALID_LATENCY,
    LATENCY_TARGET_MS,
)

LATENCY_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

_MINUTES_PER_DAY = 24 * 60


def compute_latency_per_minute(
    calls: DataFrame, percentiles: Mapping[str, float] = LATENCY_PERCENTILES
) -> DataFrame:
    """Return the number of `calls` and exact latency percentiles, per minute and kind."""
    group_keys = ["minute_start", "kind"]
    valid_calls = calls.where(HAS_VALID_LATENCY).select(
        "query_id", truncate("ts", MINUTE).alias(group_keys[0]), "kind", "duration_ms"
    )
    counts = count_values(valid_calls.distinct(), group_keys, "duration_ms")
    slices = Slices.plan(valid_calls, group_keys, "duration_ms")
    return compute_percentiles(
        counts, slices, percentiles, f"sum({OCCURRENCES_COLUMN}) AS calls"
    ).select(*group_keys, "calls", *percentiles)


def check_latency_targets(calls: DataFrame) -> DataFrame:
    """Return `compute_latency_per_minute` results, with `met` set where p99 is below the target for that kind."""
    return compute_latency_per_minute(calls).withColumn(
        "met", col("p99_ms") < map_codes("kind", LATENCY_TARGET_MS)
    )


def estimate_daily_latency(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate percentiles per server, kind and day using mergeable sketches, with rank error up to 1 / `accuracy`."""
    valid_calls = calls.where(HAS_VALID_LATENCY).select(
        "query_id",
        "server_name",
        "kind",
        utc_date("ts").alias("called_on"),
        "duration_ms",
    )
    estimates = percentile_approx(
        "duration_ms", list(LATENCY_PERCENTILES.values()), accuracy
    )
    percentile_exprs = [
        f"estimates[{index}] AS {name}"
        for index, name in enumerate(LATENCY_PERCENTILES)
    ]
    return (
        valid_calls.distinct()
        .groupBy("server_name", "kind", "called_on")
        .agg(expr("count(*) AS calls"), estimates.alias("estimates"))
        .selectExpr("* EXCEPT (estimates)", *percentile_exprs)
    )


def commit_rate(calls: DataFrame) -> DataFrame:
    """Return transactions per second and the commit rate for every minute of the log."""
    return (
        _count_outcomes_per_minute(calls)
        .withColumns(
            {
                "minute_start": period_start("minute", MINUTE),
                "finished": expr("commits + rollbacks"),
            }
        )
        .selectExpr(
            "minute_start",
            "commits",
            "rollbacks",
            "unknown_outcomes",
            "finished / 60 AS tps",
            "try_divide(commits, finished) AS commit_rate",
            f"if(finished > 0, 1000 * commits > {COMMIT_TARGET_PERMILLE} * finished, NULL) AS met",
        )
    )


def throughput_drops(
    calls: DataFrame, baseline_minutes: int = 10, critical_minutes: int = 3
) -> DataFrame:
    """Flag each minute as `dropped` if throughput is below half the trailing mean, and `critical` if that persists.

    Windows are partitioned by day, and each partition also includes the preceding minutes needed for the lookback.
    """
    lookback_minutes = baseline_minutes + critical_minutes - 1
    day_template = f"floor((minute + {{}}) / {_MINUTES_PER_DAY})"
    window_spec = "PARTITION BY day ORDER BY minute"
    baseline_window = f"OVER ({window_spec} ROWS BETWEEN {baseline_minutes} PRECEDING AND 1 PRECEDING)"
    critical_window = f"OVER ({window_spec} ROWS {critical_minutes - 1} PRECEDING)"
    return (
        _count_outcomes_per_minute(calls)
        .selectExpr(
            "minute",
            "commits + rollbacks AS finished",
            f"explode(sequence({day_template.format(0)}, {day_template.format(lookback_minutes)})) AS day",
        )
        .selectExpr(
            "*",
            f"if(count(*) {baseline_window} = {baseline_minutes}, avg(finished) {baseline_window}, NULL) AS baseline",
        )
        .selectExpr("*", "(2 * finished < baseline) IS TRUE AS dropped")
        .selectExpr(
            "*", f"count_if(dropped) {critical_window} = {critical_minutes} AS critical"
        )
        .where(f"day = {day_template.format(0)}")
        .select(
            period_start("minute", MINUTE).alias("minute_start"),
            "finished",
            "baseline",
            "dropped",
            "critical",
        )
    )


def _count_outcomes_per_minute(calls: DataFrame) -> DataFrame:
    """Count calls by outcome for each `minute` index in the log's time range, filling gaps with zeros."""
    outcomes = {
        "commits": "committed",
        "rollbacks": "NOT committed",
        "unknown_outcomes": "committed IS NULL",
    }
    outcome_counts = optimizer_barrier(
        calls.select(
            "query_id", period_number("ts", MINUTE).alias("minute"), "committed"
        )
        .distinct()
        .groupBy("minute")
        .agg(
            *[
                expr(f"count_if({condition}) AS {name}")
                for name, condition in outcomes.items()
            ]
        )
    )
    # Explode into days first, then minutes, to avoid building one array of every minute in the log.
    time_spine = (
        outcome_counts.agg(expr("min(minute) AS first"), expr("max(minute) AS last"))
        .selectExpr(
            "last", f"explode(sequence(first, last, {_MINUTES_PER_DAY})) AS start"
        )
        .selectExpr(
            f"explode(sequence(start, least(start + {_MINUTES_PER_DAY - 1}, last))) AS minute"
        )
        .selectExpr("minute", *[f"0L AS {name}" for name in outcomes])
    )
    return combine(outcome_counts.union(time_spine), **dict.fromkeys(outcomes, "sum"))
