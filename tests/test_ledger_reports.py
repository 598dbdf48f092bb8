"""Test balances, reports and audits on a small ledger with many data quality issues, skewed towards one account."""

import random
from datetime import timedelta

import pytest

from counterfoil.model import GATEWAY_ACCOUNT
from counterfoil.plans import EXTRACTED_AT
from counterfoil.plans.catalog import get_all_jobs
from tests.building import (
    MICROSECOND,
    account,
    key,
    make_ledger_line,
    make_payment_lines,
    transaction,
    make_usage_edge,
    user,
    utc_datetime,
    write_extract,
)
from tests.comparing import assert_matches_sql

JOBS = get_all_jobs()

TIME_BOUNDARIES = [
    utc_datetime(2025, 1, 1),
    utc_datetime(2026, 1, 1),
    *[EXTRACTED_AT - timedelta(minutes=offset) for offset in (0, 5, 15, 75)],
]
BOUNDARY_TIMESTAMPS = [
    boundary + offset * MICROSECOND
    for boundary in TIME_BOUNDARIES
    for offset in (-1, 0, 1)
]


@pytest.fixture(scope="module")
def damaged_ledger(spark, tmp_path_factory):
    rng = random.Random(1)
    account_types = {
        "held": "SUSPENSE",
        "lower": "suspense",
        "fees": "SYSTEM_FEES",
        "all": "ALL",
        "a": "USER_WALLET",
    }
    account_ids = [*account_types, "held", "held", "held", "unknown", GATEWAY_ACCOUNT]
    lines, transactions = [], []
    for i in range(500):
        tx_id = "busy" if i % 3 == 0 else f"t{rng.randrange(300)}"
        amount, ts = rng.choice([0, 1, 7, 10**15 - 1]), rng.choice(BOUNDARY_TIMESTAMPS)
        lines += make_payment_lines(
            tx_id,
            *rng.choices(account_ids, k=2),
            amount,
            ts,
            rng.choice(["VND", "VND", "vnd"]),
        )
        if i % 11 == 0:
            lines.append(make_ledger_line(tx_id, "a", "0.0001", ts))
        status = rng.choice(
            ["PENDING", "PENDING", "SETTLED", "SETTLED", "FAILED", "SETTLED "]
        )
        idempotency_key = rng.choice([None, f"k{rng.randrange(200)}"])
        transactions.append(
            transaction(
                f"t{rng.randrange(300)}", status, ts, idempotency_key=idempotency_key
            )
        )
    transactions = list(
        {(row["id"], row["created_at"]): row for row in transactions}.values()
    )
    tables = {
        "accounts": [account(*pair) for pair in account_types.items()]
        + [account("idle", currency="EUR")],
        "ledger_lines": lines + lines[::4] + lines[:1] * 400,
        "ledger_transactions": [
            *transactions,
            *transactions[::4],
            transaction("busy", "SETTLED", TIME_BOUNDARIES[0]),
        ],
        "idempotency_keys": [
            key(f"k{n}", rng.choice(["COMPLETED", "PROCESSING"])) for n in range(150)
        ],
        "app_users": [
            user(user_id, None) | {"account_id": account_id}
            for user_id, account_id in enumerate([*account_ids, "idle", None])
        ],
        "user_links": [
            make_usage_edge(user_id, None, "Card", ts)
            for user_id in range(14)
            for ts in [*BOUNDARY_TIMESTAMPS, BOUNDARY_TIMESTAMPS[0], None]
        ],
    }
    return write_extract(tmp_path_factory.mktemp("damaged"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "account_balances",
        "balances_as_of",
        "balances_at_card_use",
        "running_balances",
        "daily_closing_balances",
        "monthly_account_statements",
        "trial_balance",
        "first_overdrafts",
        "column_rule_violations",
        "relationship_violations",
        "unbalanced_transactions",
        "key_status_audit",
        "suspense_reconciliation",
        "suspense_breaks",
        "settled_lines_view",
        "settled_report",
        "settled_volume_daily",
        "payment_flows",
        "hold_legs",
        "stuck_pending_gauge",
        "stuck_pending_history",
        "pending_hold_aging",
        "settlement_lag_slo",
    ],
)
def test_job_matches_sql_on_ledger_with_data_quality_issues(
    spark, damaged_ledger, slice_at, name
):
    slice_at(40)
    assert assert_matches_sql(spark, JOBS[name], damaged_ledger)
