"""Test SLO and ledger reports against hand-calculated results on both sides of each threshold."""

import math
from decimal import Decimal
from itertools import count

from counterfoil.model import GATEWAY_ACCOUNT
from counterfoil.plans.catalog import get_all_jobs
from tests.building import (
    MICROSECOND,
    NOON,
    account,
    after_noon,
    make_ledger_line,
    lock_waiters,
    make_payment_lines,
    sample,
    transaction,
    utc_datetime,
)
from tests.comparing import assert_same_rows

JOBS = get_all_jobs()

_call_id_counter = count()


def calls(num_calls, minute=0, duration_ms=1.0, kind="write", committed=True):
    return [
        (
            next(_call_id_counter),
            after_noon(60 * minute + 59.999999),
            "db",
            kind,
            duration_ms,
            committed,
        )
        for _ in range(num_calls)
    ]


def make_lag_sample(offset_seconds, lag_seconds, server="db", **overrides):
    return sample(
        offset_seconds,
        server,
        applied_at=after_noon(offset_seconds - lag_seconds),
        **overrides,
    )


def test_latency_percentiles_interpolate_and_breach_slo_at_threshold(spark, extract):
    query_log = [
        row
        for duration_ms in (0.0, 10.0, -1.0, math.nan, math.inf, None)
        for row in calls(1, 0, duration_ms, "read")
    ]
    query_log += (
        calls(1, 1, 10.0, "read")
        + calls(1, 0, 49.0)
        + calls(1, 1, 50.0)
        + calls(1, 2, kind="READ")
    )
    expected = [
        (NOON, "read", 2, 5.0, 9.5, 9.9, True),
        (after_noon(60), "read", 1, 10.0, 10.0, 10.0, False),
    ]
    expected += [
        (NOON, "write", 1, 49.0, 49.0, 49.0, True),
        (after_noon(60), "write", 1, 50.0, 50.0, 50.0, False),
    ]
    assert_same_rows(
        JOBS["latency_percentiles"](spark, extract(query_log=query_log * 2)), expected
    )


def test_commit_rate_breaches_slo_at_one_rollback_per_thousand(spark, extract):
    query_log = (
        calls(999)
        + calls(1, committed=False)
        + calls(1000, 2)
        + calls(1, 2, committed=False)
    )
    query_log += calls(1, 2, kind=None, committed=None)
    expected = [
        (NOON, 999, 1, 0, 1000 / 60, 0.999, False),
        (after_noon(60), 0, 0, 0, 0.0, None, None),
    ]
    expected += [(after_noon(120), 1000, 1, 1, 1001 / 60, 1000 / 1001, True)]
    assert_same_rows(
        JOBS["throughput_commit_rate"](spark, extract(query_log=query_log * 2)),
        expected,
    )


def test_throughput_drop_is_flagged_below_half_baseline_and_critical_on_third_minute(
    spark, extract
):
    metrics_per_minute = [(20, None, False, False)] * 10 + [
        (10, 20.0, False, False),
        (9, 19.0, True, False),
    ]
    metrics_per_minute += [
        (0, 17.9, True, False),
        (0, 15.9, True, True),
        (7, 13.9, False, False),
    ]
    query_log = [
        row
        for minute, (completed_count, *_) in enumerate(metrics_per_minute)
        for row in calls(completed_count, minute)
    ]
    result_df = JOBS["throughput_drops"](
        spark, extract(query_log=query_log * 2 + calls(30, 12, committed=None))
    )
    assert_same_rows(
        result_df,
        [
            (after_noon(60 * minute), *row)
            for minute, row in enumerate(metrics_per_minute)
        ],
    )


def test_write_latency_alert_ends_on_minute_at_threshold_or_without_writes(
    spark, extract
):
    latencies_ms = [101.0] * 4 + [
        100.0,
        101.0,
        251.0,
        300.0,
        251.0,
        250.0,
        None,
        251.0,
        251.0,
    ]
    query_log = [
        row
        for minute, duration_ms in enumerate(latencies_ms)
        for row in calls(1, minute, duration_ms)
    ]
    expected = [
        ("WARNING", after_noon(300), after_noon(600), 5, 300.0),
        ("CRITICAL", after_noon(360), after_noon(540), 3, 300.0),
    ]
    assert_same_rows(
        JOBS["write_latency_alerts"](spark, extract(query_log=query_log)), expected
    )


def test_negative_replication_lag_is_clamped_to_zero(spark, extract):
    samples = [
        make_lag_sample(0, -1, primary_bytes=5, replica_bytes=90),
        make_lag_sample(15, 0.05, primary_bytes=9, replica_bytes=5),
    ]
    samples += [
        make_lag_sample(3600, 0.05),
        make_lag_sample(30, 9, server_role="primary"),
        sample(45),
    ]
    expected = [
        ("db", NOON, 2, 49.5, 50.0, 4, True),
        ("db", after_noon(3600), 1, 50.0, 50.0, None, False),
    ]
    assert_same_rows(
        JOBS["replication_lag"](spark, extract(server_samples=samples * 2)), expected
    )


def test_server_alerts_require_minimum_duration_and_skip_missing_metrics(
    spark, extract
):
    samples = [
        make_lag_sample(second, lag)
        for second, lag in {0: 0.501, 180: 0.501, 195: 0.5, 200: 5, 379: 5}.items()
    ]
    samples += [
        sample(90),
        make_lag_sample(0, 5.001, "stalled"),
        make_lag_sample(60, 5.001, "stalled"),
    ]
    connections_by_second = {
        0: (91, 100),
        120: (91, 100),
        130: (90, 100),
        140: (91, 100),
        150: (1, 0),
        261: (91, 100),
    }
    for second, (active_connections, max_connections) in connections_by_second.items():
        samples.append(
            sample(
                second,
                "crowded",
                connections_active=active_connections,
                connections_max=max_connections,
            )
        )
    samples += [
        sample(0, "aged", txid_age=1_200_000_000),
        sample(15, "aged", txid_age=1_200_000_001),
    ]
    assert_same_rows(
        JOBS["server_alert_episodes"](spark, extract(server_samples=samples * 2)),
        [
            ("db", "replica_lag_warning", NOON, after_noon(180), 2),
            ("stalled", "replica_lag_critical", NOON, after_noon(60), 2),
            ("crowded", "connections_critical", after_noon(140), after_noon(261), 2),
            ("aged", "txid_age_warning", after_noon(15), after_noon(15), 1),
        ],
    )


def test_lock_alert_fires_only_after_more_than_two_seconds(spark, extract):
    waiters_by_second = {6.5: 12, 0: 11, 2: 11, 3: 10, 4: 11}
    samples = [
        sample(second, sessions=lock_waiters(num_waiters))
        for second, num_waiters in waiters_by_second.items()
    ] + [sample(5)]
    result_df = JOBS["stream_lock_alerts"](spark, extract(server_samples=samples * 2))
    assert_same_rows(result_df, [("db", after_noon(4), after_noon(6.5), 2, 12)])


def test_slo_scorecard_allows_one_percent_slow_calls_but_no_capacity_breach(
    spark, extract
):
    query_log = (
        calls(99, 0, 9.9, "read")
        + calls(1, 0, 10.0, "read")
        + calls(98, 0, 49.9)
        + calls(2, 0, 50.0)
    )
    samples = [
        make_lag_sample(0, 0.05, sessions=[], disk_used_pct=math.inf),
        make_lag_sample(15, 0.049, txid_age=10**9),
    ]
    expected_scores = [
        ("read_latency", 100, 99, True),
        ("write_latency", 100, 98, False),
        ("commit_rate", 200, 200, True),
    ]
    expected_scores += [
        ("replica_lag", 2, 1, False),
        ("lock_waits", 1, 1, True),
        ("capacity", 2, 1, False),
    ]
    result_df = JOBS["slo_scorecard"](
        spark, extract(query_log=query_log * 2, server_samples=samples * 2)
    )
    assert_same_rows(result_df, [(NOON.date(), *score) for score in expected_scores])


def test_settlement_is_late_at_one_second_internal_or_five_minutes_external(
    spark, extract
):
    payments = {
        "a": ("wallet", 0.5),
        "b": ("wallet", 1),
        "c": ("s", 299),
        "d": ("s", 300),
    }
    data_dir = extract(
        accounts=[account("s", "SUSPENSE")],
        ledger_transactions=[
            transaction(tx_id, "SETTLED") for tx_id in [*payments, "without lines"]
        ]
        * 2,
        ledger_lines=[
            make_ledger_line(tx_id, account_id, 1, after_noon(lag))
            for tx_id, (account_id, lag) in payments.items()
        ],
    )
    expected = [
        (202610, "internal", 2, 1, 0.5, 0.995, False),
        (202610, "external", 2, 1, 0.5, 299.99, False),
    ]
    assert_same_rows(JOBS["settlement_lag_slo"](spark, data_dir), expected)


def test_lines_with_same_timestamp_are_netted_and_zero_balance_is_not_overdraft(
    spark, extract
):
    postings = [(0, -5, 0), (0, 5, 0), (1, -1, -1), (2, -3, -4), (3, 9, 5)]
    lines = [
        make_ledger_line("t", "a", amount, after_noon(second))
        for second, amount, _ in postings
    ] + [make_ledger_line("t", GATEWAY_ACCOUNT, -7)]
    data_dir = extract(ledger_lines=lines * 2)
    assert_same_rows(
        JOBS["first_overdrafts"](spark, data_dir), [("a", "VND", after_noon(1), -1, -4)]
    )
    running_balances_df = JOBS["running_balances"](spark, data_dir).select(
        "created_at", "amount", "balance_after"
    )
    assert_same_rows(
        running_balances_df,
        [(NOON, -7, -7), *((after_noon(second), *rest) for second, *rest in postings)],
    )


def test_balances_include_as_of_timestamp_and_accounts_without_lines(spark, extract):
    as_of = utc_datetime(2026, 1, 1)
    lines = [
        make_ledger_line("t", "a", 1, as_of),
        make_ledger_line("t", "a", 2, as_of + MICROSECOND),
        make_ledger_line("t", "a", 4, currency="USD"),
    ]
    lines += [make_ledger_line("t", "unknown", 8, as_of)]
    data_dir = extract(accounts=[account("a"), account("idle")], ledger_lines=lines * 2)
    expected_as_of_balances = [
        ("a", "VND", 1, 1, as_of),
        ("unknown", "VND", 8, 1, as_of),
    ]
    assert_same_rows(JOBS["balances_as_of"](spark, data_dir), expected_as_of_balances)
    current_balances_df = JOBS["account_balances"](spark, data_dir).drop("account_type")
    assert_same_rows(
        current_balances_df,
        [("a", "VND", 3, 2), ("a", "USD", 4, 1), ("idle", "VND", 0, 0)],
    )


def test_transactions_must_balance_exactly_per_currency(spark, extract):
    lines = make_payment_lines("sound", "a", "b", 1) + make_payment_lines(
        "self", "a", "a", 1
    )
    lines += [
        make_ledger_line("off", "a", "-1"),
        make_ledger_line("off", "b", "1.0001"),
    ]
    lines += [
        make_ledger_line("mixed", "a", -1),
        make_ledger_line("mixed", "b", 1, currency="USD"),
    ]
    expected = [
        ("self", "VND", 0, 2, 1, "ONE_ACCOUNT", False),
        ("mixed", "VND", -1, 1, 1, "NOT_ZERO", True),
    ]
    expected += [
        ("mixed", "USD", 1, 1, 1, "NOT_ZERO", True),
        ("off", "VND", Decimal("0.0001"), 2, 2, "NOT_ZERO", True),
    ]
    assert_same_rows(
        JOBS["unbalanced_transactions"](spark, extract(ledger_lines=lines * 2)),
        expected,
    )


def test_residual_suspense_balance_from_settled_hold_is_critical(spark, extract):
    statuses = [
        ("open", "PENDING", NOON),
        ("left", "PENDING", NOON),
        ("left", "SETTLED", after_noon(1)),
    ]
    data_dir = extract(
        accounts=[account("s", "SUSPENSE")],
        ledger_transactions=[transaction(*row) for row in statuses],
        ledger_lines=(
            make_payment_lines("open", "a", "s", 5)
            + make_payment_lines("left", "a", "s", 2, NOON, "USD")
        )
        * 2,
    )
    expected = [("VND", 5, 5, 0, False), ("USD", 2, 0, 2, True)]
    assert_same_rows(JOBS["suspense_reconciliation"](spark, data_dir), expected)


def test_settled_report_filters_by_transaction_timestamp_not_line_timestamp(
    spark, extract
):
    start = utc_datetime(2025, 1, 1)
    end = utc_datetime(2026, 1, 1)
    timestamps_by_amount = {
        1: start - MICROSECOND,
        2: start,
        4: end - MICROSECOND,
        8: end,
    }
    data_dir = extract(
        ledger_transactions=[
            transaction(f"t{amount}", "SETTLED", ts)
            for amount, ts in timestamps_by_amount.items()
        ]
        * 2,
        ledger_lines=[
            make_ledger_line(f"t{amount}", "a", amount)
            for amount in timestamps_by_amount
        ]
        * 2,
    )
    assert_same_rows(JOBS["settled_report"](spark, data_dir), [("a", "VND", 6, 2)])
