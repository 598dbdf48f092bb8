"""Test jobs against hand-calculated results, using boundary values and edge cases."""

import pytest

from counterfoil.operators.changes.loading import decoded_table
from counterfoil.operators.changes.topics import LINES_TOPIC, TRANSACTIONS_TOPIC
from counterfoil.plans.catalog import get_all_jobs
from counterfoil.plans.migration import jobs as migration
from counterfoil.plans.replication.jobs import REPLICA_BREAKS
from counterfoil.sources.warehouse import Warehouse
from tests.building import (
    MICROSECOND,
    NOON,
    account,
    after_noon,
    envelope,
    key,
    make_ledger_line,
    make_line_record,
    lock_waiters,
    make_payment_lines,
    make_change_record,
    sample,
    make_status_record,
    transaction,
    utc_datetime,
)
from tests.comparing import assert_same_rows, collect_rows

JOBS = get_all_jobs()
NIL_BATCH_ID = "00000000-0000-0000-0000-000000000000"
BATCHES = [
    (2023, "kept"),
    (2024, None),
    (2024, NIL_BATCH_ID),
    (2025, ""),
    (2026, None),
    (2026, None),
]
PARTIALLY_MIGRATED_TRANSACTIONS = [
    transaction(
        f"t{index}", "SETTLED", utc_datetime(year, 1, 1), settlement_batch_id=batch_id
    )
    for index, (year, batch_id) in enumerate(BATCHES)
] * 2


def test_time_range_includes_start_and_excludes_end(spark, extract):
    start = utc_datetime(2025, 10, 1)
    end = utc_datetime(2026, 4, 1)
    rows = [
        transaction("t", "SETTLED", ts)
        for ts in (start - MICROSECOND, start, start, end - MICROSECOND, end)
    ]
    rows += [transaction("other", status, start) for status in ("settled", "SETTLED ")]
    result_df = JOBS["settled_transactions_in_range"](
        spark, extract(ledger_transactions=rows)
    )
    assert_same_rows(
        result_df,
        [("t", None, None, "SETTLED", ts) for ts in (start, end - MICROSECOND)],
    )


def test_settled_lines_view_truncates_timestamps_and_filters_by_range(spark, extract):
    lines = [
        make_ledger_line("t", "a", 1, after_noon(0.0019)),
        make_ledger_line("t", "a", 2, after_noon(1)),
        make_ledger_line("open", "a", 3, after_noon(0.5)),
    ]
    data_dir = extract(
        ledger_lines=lines * 2, ledger_transactions=[transaction("t", "SETTLED")] * 2
    )
    result_df = JOBS["settled_lines_view"](
        spark, data_dir, start=NOON, end=after_noon(1)
    )
    assert collect_rows(result_df) == [
        ("t", "a", 1, "VND", after_noon(0.001), "SETTLED")
    ]


def test_primary_key_violations_require_exact_match_on_full_key(spark, extract):
    data_dir = extract(
        accounts=[account("a"), account("a", "SUSPENSE"), account("A")],
        idempotency_keys=[key("k"), key("k ")],
        ledger_transactions=[
            transaction("t", "PENDING"),
            transaction("t", "SETTLED", NOON + MICROSECOND),
        ],
        ledger_lines=[make_ledger_line("t", "a", 1) | {"id": "l"}] * 3,
    )
    result_df = JOBS["primary_key_violations"](spark, data_dir)
    assert_same_rows(
        result_df, [("accounts", "a", None, 2), ("ledger_lines", "l", NOON, 3)]
    )


def test_quarantine_preserves_raw_bytes_and_decodes_valid_records(
    spark, extract, work_dir
):
    # Synthetic records, deliberately corrupted for this test.
    invalid_records = [
        make_change_record(LINES_TOPIC, 1, None),
        make_change_record(LINES_TOPIC, 2, b"\xff"),
        make_change_record(TRANSACTIONS_TOPIC, 3, envelope(None, "d")),
    ]
    invalid_records += [
        make_line_record(4, id=None, amount=""),
        make_line_record(5, amount="1,000"),
        make_line_record(6, created_at="noon"),
    ]
    records = [
        *invalid_records,
        make_line_record(7),
        make_change_record(LINES_TOPIC, 8, None) | {"topic": "other"},
    ] * 2
    result_df = JOBS["quarantine_change_records"](
        spark, extract(change_records=records), work_dir
    )
    reasons = [
        "TOMBSTONE",
        "BAD_JSON",
        "NO_ROW",
        "MISSING_FIELD",
        "BAD_AMOUNT",
        "BAD_TIME",
    ]
    assert_same_rows(
        result_df.select("log_offset", "reason"), enumerate(reasons, start=1)
    )
    decoded_df = (
        Warehouse(spark, work_dir)
        .read(decoded_table(LINES_TOPIC))
        .where("log_offset IN (2, 7)")
    )
    assert_same_rows(
        decoded_df.select("log_offset", "msg_value", "amount"),
        [(2, b"\xff", None), (7, None, 1)],
    )


def test_settled_report_from_changes_filters_by_transaction_year(spark, extract):
    records = [
        make_line_record(2, amount="9"),
        make_line_record(1, amount="1.00005"),
        make_line_record(
            3, id="next year", amount="2", created_at="2027-03-01T00:00:00Z"
        ),
        make_line_record(4, id="other", transaction_id="last year"),
        make_status_record(1, "t", "SETTLED"),
        make_status_record(2, "t", "FAILED"),
        make_status_record(
            3, "last year", "SETTLED", created_at="2026-01-01T06:59:59+07:00"
        ),
    ]
    result_df = JOBS["settled_report_from_changes"](
        spark, extract(change_records=records * 2)
    )
    assert collect_rows(
        result_df.selectExpr("account_id", "string(net_amount)", "line_count")
    ) == [("a", "3.0001", 2)]


def test_reconciliation_counts_breaks_by_type_and_persists_keys(
    spark, extract, work_dir
):
    source_lines = [
        make_ledger_line("t", "a", 1) | {"id": line_id}
        for line_id in ("same", "altered", "lost")
    ]
    records = [
        make_line_record(1, id="same"),
        make_line_record(2, id="same", amount="2"),
    ]
    records.append(make_line_record(3, id="altered", amount="2"))
    records.append(
        make_line_record(4, id="lost", created_at=(NOON + MICROSECOND).isoformat())
    )
    result_df = JOBS["replica_reconciliation"](
        spark, extract(ledger_lines=source_lines * 2, change_records=records), work_dir
    )
    assert collect_rows(result_df) == [(202610, 1, 1, 1, 1)]
    expected_breaks = [
        ("altered", NOON, "differing"),
        ("lost", NOON, "missing"),
        ("lost", NOON + MICROSECOND, "extra"),
    ]
    assert_same_rows(Warehouse(spark, work_dir).read(REPLICA_BREAKS), expected_breaks)


def test_settlement_is_incomplete_until_last_distinct_line_arrives(spark, extract):
    records = [
        make_line_record(1),
        make_status_record(2, "t", "SETTLED"),
        make_line_record(5, id="late"),
        make_line_record(9),
    ]
    records += [
        make_line_record(3, id="timely", transaction_id="whole"),
        make_status_record(3, "whole", "SETTLED"),
    ]
    result_df = JOBS["incomplete_settlements"](spark, extract(change_records=records))
    assert collect_rows(result_df) == [("t", after_noon(2), after_noon(5), 3000)]


def test_migration_backfills_only_nulls_and_rollback_drops_column(
    spark, extract, work_dir
):
    data_dir = extract(ledger_transactions=PARTIALLY_MIGRATED_TRANSACTIONS)
    old_schema_rows = [
        (f"t{index}", None, None, "SETTLED", utc_datetime(year, 1, 1))
        for index, (year, _) in enumerate(BATCHES)
    ]
    expected_batch_ids = [
        "kept",
        NIL_BATCH_ID,
        NIL_BATCH_ID,
        "",
        NIL_BATCH_ID,
        NIL_BATCH_ID,
    ]
    migrated_df = migration.migrate_settlement_batch(spark, data_dir, work_dir)
    assert_same_rows(
        migrated_df,
        [
            (*row, batch_id)
            for row, batch_id in zip(old_schema_rows, expected_batch_ids)
        ],
    )
    assert Warehouse(spark, work_dir).state(migration.TRANSACTIONS).required == [
        "settlement_batch_id"
    ]
    for _ in range(2):
        assert_same_rows(
            migration.rollback_settlement_batch(spark, data_dir, work_dir),
            old_schema_rows,
        )
    assert Warehouse(spark, work_dir).state(migration.TRANSACTIONS).required == []


def test_resumed_backfill_rewrites_only_years_with_nulls(spark, extract):
    result_df = migration.resume_backfill(
        spark, extract(ledger_transactions=PARTIALLY_MIGRATED_TRANSACTIONS)
    )
    assert_same_rows(
        result_df,
        [
            (2023, 1, 0, 0, None),
            (2024, 2, 1, 2, 1),
            (2025, 1, 0, 0, None),
            (2026, 2, 2, 2, 2),
        ],
    )


def test_dual_write_coverage_does_not_count_placeholder_as_written(spark, extract):
    rows = [
        *PARTIALLY_MIGRATED_TRANSACTIONS,
        transaction(
            "new", "PENDING", utc_datetime(2026, 1, 1, 23, 59), settlement_batch_id="b"
        ),
    ]
    result_df = migration.dual_write_coverage(spark, extract(ledger_transactions=rows))
    coverage_by_year = {
        2023: (1, 1, 1.0, True),
        2024: (2, 0, 0.0, False),
        2025: (1, 1, 1.0, True),
        2026: (3, 1, 1 / 3, False),
    }
    assert_same_rows(
        result_df,
        [
            (utc_datetime(year, 1, 1).date(), *coverage)
            for year, coverage in coverage_by_year.items()
        ],
    )


@pytest.mark.parametrize("stuck", [0, 50, 51])
def test_stuck_gauge_counts_pending_over_fifteen_minutes_and_warns_above_fifty(
    spark, extract, stuck
):
    cutoff = utc_datetime(2026, 10, 31, 23, 45)
    rows = [
        transaction("t", "PENDING", cutoff - offset * MICROSECOND)
        for offset in range(stuck + 1)
    ] * 2
    assert collect_rows(
        JOBS["stuck_pending_gauge"](spark, extract(ledger_transactions=rows))
    ) == [(stuck, stuck > 50)]


def test_holds_are_late_between_five_and_fifteen_minutes_inclusive(spark, extract):
    late_cutoff = utc_datetime(2026, 10, 31, 23, 55)
    stuck_cutoff = utc_datetime(2026, 10, 31, 23, 45)
    timestamps_by_amount = {
        1: late_cutoff + MICROSECOND,
        2: late_cutoff,
        4: stuck_cutoff,
        8: stuck_cutoff - MICROSECOND,
    }
    data_dir = extract(
        accounts=[account("s", "SUSPENSE")],
        ledger_transactions=[
            transaction(f"t{amount}", "PENDING", ts)
            for amount, ts in timestamps_by_amount.items()
        ],
        ledger_lines=[
            row
            for amount in timestamps_by_amount
            for row in make_payment_lines(f"t{amount}", "a", "s", amount)
        ]
        * 2,
    )
    age_buckets = [
        ("on_target", 1, 1, timestamps_by_amount[1]),
        ("late", 2, 6, stuck_cutoff),
        ("stuck", 1, 8, timestamps_by_amount[8]),
    ]
    assert_same_rows(
        JOBS["pending_hold_aging"](spark, data_dir),
        [("s", "VND", *bucket) for bucket in age_buckets],
    )


def test_lock_contention_flags_waits_over_500ms_and_more_than_ten_waiters(
    spark, extract
):
    (waiter,) = lock_waiters(1)
    waits = [waiter | {"wait_ms": wait_ms} for wait_ms in (500.0, 500.1, float("inf"))]
    waits += [
        waiter | {"wait_ms": 900.0, "wait_event_type": "LWLock"},
        waiter | {"wait_ms": 900.0, "state": "idle"},
    ]
    sessions_per_sample = [lock_waiters(10), lock_waiters(11), waits, [], None]
    data_dir = extract(
        server_samples=[
            sample(second, sessions=sessions)
            for second, sessions in enumerate(sessions_per_sample)
        ]
        * 2
    )
    expected_metrics = [
        (0, 10, True, False),
        (0, 11, True, True),
        (2, 3, False, False),
        (0, 0, True, False),
    ]
    expected = [
        ("db", after_noon(second), *row) for second, row in enumerate(expected_metrics)
    ]
    assert_same_rows(JOBS["lock_contention"](spark, data_dir), expected)


def test_capacity_is_breached_at_threshold(spark, extract):
    samples = [
        sample(
            0,
            disk_used_pct=74.9,
            connections_active=80,
            connections_max=100,
            txid_age=10**9 - 1,
        ),
        sample(3599, disk_used_pct=75.0, connections_active=5, connections_max=0),
    ]
    expected_metrics = [
        ("disk", 2, 75.0, 1, False),
        ("connections", 1, 80.0, 1, False),
        ("txid_age", 1, 1e9 - 1, 0, True),
    ]
    result_df = JOBS["capacity_status"](spark, extract(server_samples=samples * 2))
    assert_same_rows(result_df, [("db", NOON, *metric) for metric in expected_metrics])
