"""Approximate aggregations stay within their error bounds relative to exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from counterfoil.plans.balances.jobs import active_accounts_approx, hot_accounts_approx
from counterfoil.plans.health.jobs import latency_percentiles_approx
from tests.building import (
    MICROSECOND,
    add_file,
    make_ledger_line,
    read_rows,
    utc_datetime,
)
from tests.comparing import assert_matches_sql, collect_rows


@pytest.fixture(params=["sample", "odd rows"])
def data_dir(request, sample_dir, extract):
    if request.param == "sample":
        return sample_dir("sf0.1")
    midnight = utc_datetime(2026, 3, 1)
    timestamps = [
        midnight - MICROSECOND,
        midnight,
        midnight + timedelta(days=29),
        midnight + timedelta(days=30),
    ]
    lines = [
        make_ledger_line("t", f"{prefix}{day}", 0, ts)
        for day, ts in enumerate(timestamps)
        for prefix in ("", " ", *"aAbBcC")
    ]
    durations = [
        None,
        math.nan,
        math.inf,
        -1.0,
        0.0,
        1e300,
        *[5.0] * 20,
        *map(float, range(50)),
    ]
    kinds = ["read", "write", "Read", None]
    queries = [
        (i, timestamps[i % 3], "db", kinds[i % 4], duration, None)
        for i, duration in enumerate(durations * 5)
    ]
    return extract(
        ledger_lines=lines * 2,
        query_log=queries + queries[:1] * 200 + queries[4:5] * 200,
    )


def test_active_account_estimates_are_within_tolerance_for_each_day(spark, data_dir):
    accounts_by_day = defaultdict(set)
    for row in read_rows(data_dir, "ledger_lines"):
        accounts_by_day[row["created_at"].date()].add(row["account_id"])
    estimates = collect_rows(active_accounts_approx(spark, data_dir))
    assert sorted(day for day, *_ in estimates) == sorted(accounts_by_day)
    for day, daily_estimate, trailing_estimate in estimates:
        trailing_accounts = set().union(
            *[
                accounts_by_day.get(day - timedelta(days=offset), ())
                for offset in range(30)
            ]
        )
        for estimate, exact_count in (
            (daily_estimate, len(accounts_by_day[day])),
            (trailing_estimate, len(trailing_accounts)),
        ):
            assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_hot_accounts_include_account_at_one_percent_threshold(spark, extract):
    data_dir = extract()
    for file_index in range(4):
        account_ids = (
            ["just hot"] * 10
            + ["not quite"] * 9
            + [f"{file_index}-{i}" for i in range(981)]
        )
        add_file(
            data_dir,
            "ledger_lines",
            [make_ledger_line("t", account_id, 1) for account_id in account_ids],
        )
    assert assert_matches_sql(spark, hot_accounts_approx, data_dir) == [
        ("just hot", 40, 4000)
    ]


def test_latency_percentiles_are_observed_values_within_rank_error(spark, data_dir):
    durations_by_group = defaultdict(list)
    for query in {
        row["query_id"]: row for row in read_rows(data_dir, "query_log")
    }.values():
        duration = query["duration_ms"]
        if (
            query["kind"] in ("read", "write")
            and duration is not None
            and 0 <= duration < math.inf
        ):
            durations_by_group[
                query["server_name"], query["kind"], query["ts"].date()
            ].append(duration)
    estimates = collect_rows(latency_percentiles_approx(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(durations_by_group)
    for *group_key, query_count, p50, p95, p99 in estimates:
        durations = sorted(durations_by_group[tuple(group_key)])
        assert query_count == len(durations) and p50 <= p95 <= p99
        for quantile, estimate in ((0.5, p50), (0.95, p95), (0.99, p99)):
            assert estimate in durations
            assert (
                bisect_left(durations, estimate) <= (quantile + 0.001) * query_count + 1
            )
            assert (
                bisect_right(durations, estimate)
                >= (quantile - 0.001) * query_count - 1
            )
