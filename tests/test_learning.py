"""Evaluate models on holdout data and check for data leakage."""

from datetime import timedelta

import numpy as np
import pytest

from counterfoil.plans.forecasts import jobs
from tests.building import (
    NOON,
    account,
    make_ledger_line,
    make_payment_lines,
    read_rows,
    make_transfer_edge,
    transaction,
    make_usage_edge,
    user,
    utc_datetime,
)
from tests.comparing import collect_rows


def area_under_curve(scores: dict, labels: dict) -> float:
    positive_scores, negative_scores = (
        np.array([scores[k] for k in scores if labels[k] is label])
        for label in (True, False)
    )
    assert min(len(positive_scores), len(negative_scores)) >= 15
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_fraud_scores_rank_holdout_users_without_label_leakage(
    spark, sample_dir, extract
):
    users = read_rows(sample_dir("sf0.1"), "app_users")
    labels = {row["user_id"]: row["is_fraud"] for row in users}
    scores = dict(collect_rows(jobs.fraud_user_scores(spark, sample_dir("sf0.1"))))
    assert set(scores) == {
        user_id
        for user_id, label in labels.items()
        if label is None or user_id % 5 == 0
    }
    assert all(0 <= score <= 1 for score in scores.values())
    assert area_under_curve(scores, labels) >= 0.7

    relabelled_users = [
        row | {"is_fraud": not row["is_fraud"]} if row["user_id"] % 5 == 0 else row
        for row in users
    ]
    modified_dir = extract(
        app_users=relabelled_users,
        user_links=read_rows(sample_dir("sf0.1"), "user_links") * 2,
    )
    assert dict(
        collect_rows(jobs.fraud_user_scores(spark, modified_dir))
    ) == pytest.approx(scores, abs=1e-8)


def test_hold_scores_rank_holds_after_training_cutoff_without_label_leakage(
    spark, sample_dir, extract
):
    table_names = ("accounts", "ledger_transactions", "ledger_lines")
    tables = {name: read_rows(sample_dir("sf0.1"), name) for name in table_names}
    latest_transactions = {
        row["id"]: row
        for row in sorted(
            tables["ledger_transactions"], key=lambda row: row["created_at"]
        )
    }
    scores = dict(collect_rows(jobs.hold_failure_scores(spark, sample_dir("sf0.1"))))
    suspense_account_ids = {
        row["id"] for row in tables["accounts"] if row["type"] == "SUSPENSE"
    }
    credit_lines = [row for row in tables["ledger_lines"] if row["amount"] > 0]
    hold_ids = {
        row["transaction_id"]
        for row in credit_lines
        if row["account_id"] in suspense_account_ids
    }
    assert set(scores) == {
        tx_id
        for tx_id in hold_ids & set(latest_transactions)
        if latest_transactions[tx_id]["created_at"] >= jobs.HOLD_TRAINING_END
    }
    labels = {
        tx_id: {"FAILED": True, "SETTLED": False}.get(row["status"])
        for tx_id, row in latest_transactions.items()
    }
    assert area_under_curve(scores, labels) >= 0.68

    lines_newest_first = sorted(
        tables["ledger_lines"], key=lambda row: row["created_at"], reverse=True
    )
    placed_at = {row["transaction_id"]: row["created_at"] for row in lines_newest_first}
    modified_dir = extract(
        accounts=tables["accounts"],
        ledger_transactions=[
            row | {"status": "PENDING"} if row["id"] in scores else row
            for row in tables["ledger_transactions"]
        ],
        ledger_lines=[
            (
                row
                if row["created_at"] == placed_at[row["transaction_id"]]
                else row | {"currency": "XXX"}
            )
            for row in lines_newest_first
        ],
    )
    assert dict(
        collect_rows(jobs.hold_failure_scores(spark, modified_dir))
    ) == pytest.approx(scores, abs=1e-8)


def test_hourly_baseline_outperforms_constant_forecast_without_data_leakage(
    spark, sample_dir, extract
):
    transactions = read_rows(sample_dir("sf0.1"), "ledger_transactions")
    timestamps = [
        created_at
        for _, created_at in {(row["id"], row["created_at"]) for row in transactions}
    ]
    hours, predicted, actual = zip(
        *sorted(collect_rows(jobs.payment_rate_baseline(spark, sample_dir("sf0.1")))),
        strict=True,
    )
    transaction_hours = [
        ts.replace(minute=0, second=0, microsecond=0)
        for ts in timestamps
        if ts >= jobs.FORECAST_START
    ]
    assert len(hours) == 744 and list(actual) == [
        transaction_hours.count(hour) for hour in hours
    ]
    september_hourly_mean = (
        sum((ts.year, ts.month) == (2026, 9) for ts in timestamps) / 720
    )
    assert np.mean(np.subtract(predicted, actual) ** 2) <= 0.85 * np.mean(
        np.subtract(september_hourly_mean, actual) ** 2
    )

    training_dir = extract(
        ledger_transactions=[
            row for row in transactions if row["created_at"] < jobs.FORECAST_START
        ]
    )
    assert [
        row[1]
        for row in sorted(collect_rows(jobs.payment_rate_baseline(spark, training_dir)))
    ] == list(predicted)


def test_models_fall_back_to_base_rate_when_a_class_is_missing(spark, extract):
    data_dir = extract(
        app_users=[user(1, False), user(2, False), user(3, None)],
        user_links=[make_usage_edge(1, "phone"), make_usage_edge(3, "phone")],
        accounts=[account("suspense", "SUSPENSE")],
        ledger_transactions=[
            transaction("open", "PENDING"),
            transaction("done", "SETTLED"),
        ],
        ledger_lines=make_payment_lines("open", "a", "suspense", 9, NOON) * 2
        + make_payment_lines("done", "a", "suspense", 5, NOON),
    )
    assert collect_rows(jobs.fraud_user_scores(spark, data_dir)) == [(3, 0.25)]
    assert collect_rows(jobs.expected_refunds(spark, data_dir)) == [
        ("suspense", "VND", 1, 9, 0.5, 4.5)
    ]


def test_holdout_ring_members_outrank_legitimate_users_despite_shared_ip(
    spark, extract
):
    labels = {user_id: user_id // 4 % 3 == 0 for user_id in range(400)}
    edges = [make_usage_edge(user_id, f"phone{user_id // 4}") for user_id in labels] * 2
    edges += [
        make_usage_edge(user_id, "192.0.2.1", "IPAddress", None)
        for user_id in range(450)
    ]
    edges += [
        make_usage_edge(1, None),
        make_transfer_edge(1, 1),
        make_transfer_edge(2, None),
        make_transfer_edge(3, 999),
    ]
    users = [user(*pair) for pair in labels.items()] + [user(-1, None)]
    scores = dict(
        collect_rows(
            jobs.fraud_user_scores(spark, extract(app_users=users, user_links=edges))
        )
    )
    assert 0 < scores.pop(-1) < 1
    assert area_under_curve(scores, labels) == 1


def test_hold_scores_are_higher_for_failure_prone_account_and_cover_edge_cases(
    spark, extract
):
    labels = {f"t{i}": i % 3 == 0 for i in range(200)}
    transactions = [
        transaction(tx_id, "REVERSED") for tx_id in ("unheard of", "credited late")
    ]
    lines = []
    for i, (tx_id, is_failed) in enumerate(labels.items()):
        ts = utc_datetime(2026, 1 if i < 100 else 6, 1, i % 5)
        transactions += [
            transaction(tx_id, "FAILED" if is_failed else "SETTLED", ts)
        ] * 2
        lines += (
            make_payment_lines(
                tx_id, "a", "flaky" if is_failed else "steady", 1 + i % 7, ts
            )
            * 2
        )
    lines += make_payment_lines(
        "unheard of", "a", "new", 10**15 - 1, NOON, "XXX"
    ) + make_payment_lines("not stored", "a", "flaky", 1)
    lines += [
        make_ledger_line("credited late", "a", -1),
        make_ledger_line("credited late", "flaky", 1, utc_datetime(2027, 1, 1)),
    ]
    accounts = [
        account(account_id, "SUSPENSE") for account_id in ("flaky", "steady", "new")
    ]
    data_dir = extract(
        accounts=accounts, ledger_transactions=transactions, ledger_lines=lines
    )
    scores = dict(collect_rows(jobs.hold_failure_scores(spark, data_dir)))
    assert scores.pop("unheard of") == scores.pop("credited late")
    assert len(scores) == 100 and area_under_curve(scores, labels) == 1


def test_baseline_learns_weekly_peak_from_short_history(spark, extract):
    peak_timestamps = [
        utc_datetime(2026, 8, 7, 23, 59, 59) + timedelta(weeks=week)
        for week in range(13)
    ]
    rows = [
        transaction(f"t{i}", "", ts)
        for ts in [*peak_timestamps, utc_datetime(1999, 1, 1)]
        for i in range(300)
    ]
    for _, predicted, actual in collect_rows(
        jobs.payment_rate_baseline(spark, extract(ledger_transactions=rows * 2))
    ):
        assert predicted == pytest.approx(actual, rel=0.1, abs=0.2)


def test_baseline_uses_old_history_and_tracks_rapid_growth(spark, extract):
    def forecast_first_friday_noon(counts):
        rows = [
            transaction(f"t{i}", "", ts)
            for ts, count in counts.items()
            for i in range(count)
        ]
        forecast = collect_rows(
            jobs.payment_rate_baseline(spark, extract(ledger_transactions=rows))
        )
        return next(predicted for hour, predicted, _ in forecast if hour == friday_noon)

    friday_noon = utc_datetime(2026, 10, 2, 12)
    old_counts = {friday_noon - timedelta(weeks=60 + week): 1000 for week in range(4)}
    assert forecast_first_friday_noon(old_counts) == pytest.approx(1000, rel=0.1)
    doubling_counts = {
        friday_noon - timedelta(weeks=1 + week): 4000 // 2**week for week in range(5)
    }
    assert 5500 < forecast_first_friday_noon(doubling_counts) < 8000


def test_refund_estimates_include_pending_holds_before_training_cutoff(spark, extract):
    before_cutoff = utc_datetime(2024, 1, 1)
    data_dir = extract(
        accounts=[account("suspense", "SUSPENSE")],
        ledger_transactions=[
            transaction("old", "PENDING", before_cutoff),
            transaction("credited late", "PENDING", before_cutoff),
        ],
        ledger_lines=[
            *make_payment_lines("old", "a", "suspense", 8, before_cutoff),
            *(
                make_ledger_line("credited late", "a", -2, before_cutoff),
                make_ledger_line("credited late", "suspense", 2, NOON),
            ),
        ],
    )
    assert collect_rows(jobs.expected_refunds(spark, data_dir)) == [
        ("suspense", "VND", 2, 10, 1, 5)
    ]
    assert collect_rows(jobs.hold_failure_scores(spark, data_dir)) == []
