"""Detect alert episodes, in which a metric breaches a threshold for a minimum duration.

This is a gaps-and-islands problem: a running count of non-breaching samples identifies each run of
breaches. Samples with a null metric are neither breaching nor non-breaching, so they do not end a run.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, session_window

from counterfoil.operators.core.slices import Slices
from counterfoil.operators.health.calls import compute_latency_per_minute
from counterfoil.operators.health.objectives import (
    LOCK_ALERT,
    LOCK_WAITERS_EXPR,
    SERVER_ALERTS,
    WRITE_LATENCY_ALERTS,
    LatencyAlert,
    ServerAlert,
)
from counterfoil.operators.health.servers import SAMPLE_KEY_COLUMNS

_DURATION_SECONDS_EXPR = (
    "(unix_micros(ended_at) - unix_micros(started_at)) / 1e6 AS seconds"
)


def find_server_alert_episodes(
    samples: DataFrame, alerts: tuple[ServerAlert, ...] = SERVER_ALERTS
) -> DataFrame:
    """Return runs of breaching samples that meet the alert's minimum duration, per server and alert."""
    breaches = samples.selectExpr(
        *SAMPLE_KEY_COLUMNS, *[f"{alert.breach} AS {alert.name}" for alert in alerts]
    )
    runs = Slices.plan(samples, ["server_name"], "ts").running_sums(
        breaches.distinct(),
        **{f"{alert.name}_run": f"int({alert.name} IS FALSE)" for alert in alerts},
    )
    stack_args = ", ".join(
        f"'{alert.name}', {alert.name}, {alert.name}_run" for alert in alerts
    )
    return (
        runs.selectExpr(
            *SAMPLE_KEY_COLUMNS,
            f"stack({len(alerts)}, {stack_args}) AS (alert, breached, run)",
        )
        .where("breached")
        .groupBy("server_name", "alert", "run")
        .agg(
            expr("min(ts) AS started_at"),
            expr("max(ts) AS ended_at"),
            expr("count(*) AS samples"),
        )
        .selectExpr("*", _DURATION_SECONDS_EXPR)
        .where(
            " OR ".join(
                f"(alert = '{alert.name}' AND {alert.long_enough})" for alert in alerts
            )
        )
        .drop("run", "seconds")
    )


def lock_readings(samples: DataFrame) -> DataFrame:
    """Return the number of active lock `waiters` for each sample with non-null `sessions`."""
    return samples.where("sessions IS NOT NULL").selectExpr(
        *SAMPLE_KEY_COLUMNS, f"{LOCK_WAITERS_EXPR} AS waiters"
    )


def lock_episodes(readings: DataFrame) -> DataFrame:
    """Return runs of `lock_readings` above the waiter threshold, with `alerting` set if they last long enough.

    `cleared_at` is the timestamp of the non-breaching reading that ended the run, or null if it is ongoing.
    """
    with_breach_flag = readings.distinct().selectExpr(
        "*", f"{LOCK_ALERT.breach} AS breached"
    )
    runs = Slices.plan(readings, ["server_name"], "ts").running_sums(
        with_breach_flag, calm="int(NOT breached)"
    )
    return (
        runs.groupBy("server_name", expr("calm - int(NOT breached) AS run"))
        .agg(
            expr("min(if(breached, ts, NULL)) AS started_at"),
            expr("max(if(breached, ts, NULL)) AS ended_at"),
            expr("count_if(breached) AS samples"),
            expr("max(waiters) AS peak_waiters"),
            expr("max(if(breached, NULL, ts)) AS cleared_at"),
        )
        .where("samples > 0")
        .selectExpr(
            "*", _DURATION_SECONDS_EXPR, f"{LOCK_ALERT.long_enough} AS alerting"
        )
        .drop("run", "seconds")
    )


def find_slow_write_episodes(
    calls: DataFrame, alerts: tuple[LatencyAlert, ...] = WRITE_LATENCY_ALERTS
) -> DataFrame:
    """Return runs of consecutive minutes where p99 write latency exceeded a threshold for the minimum duration."""
    stack_args = ", ".join(
        f"'{alert.severity}', {alert.p99_ms}, {alert.minutes}" for alert in alerts
    )
    return (
        compute_latency_per_minute(calls.where("kind = 'write'"), {"p99_ms": 0.99})
        .selectExpr(
            "*",
            f"stack({len(alerts)}, {stack_args}) AS (severity, threshold_ms, least_minutes)",
        )
        .where("p99_ms > threshold_ms")
        # A 90-second session gap merges consecutive minutes, but starts a new session if a minute is skipped.
        .groupBy(
            "severity", "least_minutes", session_window("minute_start", "90 seconds")
        )
        .agg(
            expr("min(minute_start) AS started_at"),
            expr("max(minute_start) + INTERVAL 1 MINUTE AS ended_at"),
            expr("count(*) AS minute_count"),
            expr("max(p99_ms) AS peak_p99_ms"),
        )
        .where("minute_count >= least_minutes")
        .drop("least_minutes", "session_window")
    )
