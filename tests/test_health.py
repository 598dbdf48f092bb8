"""Test service-level jobs with metrics that are on threshold boundaries, null or non-finite."""

import math
import random

import pytest

from counterfoil.plans.health import jobs
from tests.building import after_noon, lock_waiters, sample, write_extract
from tests.comparing import assert_matches_sql

MIDNIGHT = 12 * 3600
MISSING_MEASUREMENTS = [None, math.nan, math.inf, -math.inf]


@pytest.fixture(scope="module")
def troubled_night(spark, tmp_path_factory):
    """Build an extract with an outage spanning midnight, a third of all queries in one minute, and periods near each threshold."""
    rng = random.Random(1)
    queries, samples = [], []
    for minute in [*range(-40, -1), *range(3, 20), *range(21, 40)]:
        max_duration_ms = [50.0, 100.0, 250.0, 251.0, 900.0][minute // 4 % 5]
        for _ in range(1500 if minute == -30 else 40):
            duration_ms = rng.choice(
                [
                    *MISSING_MEASUREMENTS,
                    -1.0,
                    0.0,
                    10.0,
                    rng.uniform(0, 50),
                    *[max_duration_ms] * 5,
                ]
            )
            kind = rng.choice(["read", "write", "write", "READ", None])
            committed = rng.choice([True, False, None])
            ts = after_noon(MIDNIGHT + 60 * minute + rng.choice([0, 59.999999]))
            queries.append((len(queries), ts, "db", kind, duration_ms, committed))
    for scrape_index in range(900):
        seconds = MIDNIGHT + 15 * (scrape_index - 450)
        level = math.isqrt(scrape_index % 150 * 2) % 4
        wait_ms = rng.choice([*MISSING_MEASUREMENTS, 500.0, 501.0])
        blocked_session = {
            "wait_event_type": "Lock",
            "relation": "transactions",
            "wait_ms": wait_ms,
        }
        metrics = {
            "applied_at": after_noon(seconds - [0.5, 5, 5.000001, -1][level]),
            "connections_active": [90, 80, 91, 79][level],
            "connections_max": rng.choice([0, *[100] * 9]),
            "txid_age": [10**9 - 1, 10**9, 1_200_000_000, 1_200_000_001][level],
            "disk_used_pct": rng.choice([*MISSING_MEASUREMENTS, 74.9, 75.0]),
            "primary_bytes": 5,
            "replica_bytes": rng.randrange(10),
            "sessions": [None, blocked_session, *lock_waiters(9 + level)],
        }
        reported_metrics = {
            name: value for name, value in metrics.items() if rng.random() < 0.9
        }
        samples.append(
            sample(seconds, "db" if scrape_index % 50 else "other", **reported_metrics)
        )
    tables = {
        "query_log": queries + queries[::3],
        "server_samples": samples + samples[::3],
    }
    return write_extract(tmp_path_factory.mktemp("night"), tables)


@pytest.mark.parametrize(
    "job",
    [
        jobs.slo_scorecard,
        jobs.latency_percentiles,
        jobs.throughput_commit_rate,
        jobs.throughput_drops,
        jobs.write_latency_alerts,
        jobs.replication_lag,
        jobs.lock_contention,
        jobs.capacity_status,
        jobs.server_alert_episodes,
        jobs.stream_lock_alerts,
    ],
)
def test_job_matches_sql_with_outage_and_edge_case_metrics(
    spark, troubled_night, slice_at, job
):
    slice_at(60)
    assert assert_matches_sql(spark, job, troubled_night)
