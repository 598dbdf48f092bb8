"""Test multi-step jobs on a live ledger or its replica, including reruns in the same working directory."""

from counterfoil.model import IDEMPOTENCY_KEY
from counterfoil.operators.changes.replica import REPORTING_LINES
from counterfoil.operators.posting.journal import OUTCOMES, Journal
from counterfoil.plans.migration import jobs as migration
from counterfoil.plans.replication import jobs as replication
from counterfoil.plans.storage import jobs as storage
from counterfoil.sources.extract import read_ledger
from counterfoil.sources.warehouse import Warehouse
from tests.building import (
    MICROSECOND,
    NOON,
    add_file,
    after_noon,
    key,
    make_ledger_line,
    make_line_record,
    make_status_record,
    transaction,
    utc_datetime,
)
from tests.comparing import assert_same_rows
from tests.serial_ledger import SerialLedger
from tests.test_changes import make_log_entry
from tests.test_posting import make_contention_tables


def test_bootstrap_prefers_snapshot_lines_then_earliest_change(
    spark, extract, work_dir
):
    snapshot_line = make_ledger_line("t", "a", 1)
    new_line = make_ledger_line("t", "b", 0)
    conflicting_lines = {
        lsn: make_ledger_line("t", "b", lsn, after_noon(lsn / 1e6))
        | {"id": new_line["id"]}
        for lsn in range(9, 2, -1)
    }
    wal_entries = [
        make_log_entry(lsn, "u", row, "ledger_lines")
        for lsn, row in conflicting_lines.items()
    ]
    wal_entries += [
        make_log_entry(1, "u", snapshot_line | {"account_id": "x"}, "ledger_lines"),
        make_log_entry(2, "d", new_line, "ledger_lines"),
    ]
    wal_entries += [
        make_log_entry(10, "u", transaction("t", "SETTLED")),
        make_log_entry(11, "u", transaction("t", "FAILED")),
    ]
    data_dir = extract(
        ledger_transactions=[transaction("t", "PENDING")],
        ledger_lines=[snapshot_line] * 2,
        wal_changes=wal_entries,
    )
    versions = set()
    for _ in range(2):
        view_df = replication.bootstrap_replica(spark, data_dir, work_dir)
        assert_same_rows(
            view_df,
            [
                ("t", "a", 1, "VND", NOON, "SETTLED"),
                ("t", "b", 3, "VND", NOON, "SETTLED"),
            ],
        )
        versions.add(Warehouse(spark, work_dir).version)
    assert len(versions) == 1


def test_live_reporting_view_reflects_each_change_batch(spark, extract, work_dir):
    before_cutoff = {"logged_at": replication.STOPPED_AT - MICROSECOND}
    at_cutoff = {"logged_at": replication.STOPPED_AT}
    records = [
        make_line_record(1) | before_cutoff,
        make_status_record(1, "t", "SETTLED") | at_cutoff,
        make_line_record(2, id="m", amount="-3"),
    ]
    data_dir = extract(change_records=records * 2)
    view_df = replication.follow_reporting_view(spark, data_dir, work_dir)
    assert_same_rows(
        view_df, [(2, 202610, "VND", 1, 1, 1), (3, 202610, "VND", 2, -2, 1)]
    )
    add_file(data_dir, "change_records", [make_line_record(3, id="n", amount="2")])
    view_df = replication.follow_reporting_view(spark, data_dir, work_dir)
    assert_same_rows(
        view_df, [(2, 202610, "VND", 1, 1, 1), (3, 202610, "VND", 3, 0, 3)]
    )


def test_repair_rewrites_only_mismatched_month_partitions(spark, extract, work_dir):
    july = utc_datetime(2026, 7, 1)
    lines = [
        make_ledger_line("t", "a", 1, july) | {"id": "same"},
        make_ledger_line("t", "a", 5) | {"id": "l"},
        make_ledger_line("unheard of", "b", 7),
    ]
    lines.append(make_ledger_line("t", "a", 9, NOON + MICROSECOND) | {"id": "l"})
    records = [
        make_line_record(1, id="same", created_at=july.isoformat()),
        make_line_record(2),
    ]
    records += [
        make_line_record(3, id="extra", account_id="c"),
        make_status_record(1, "t", "SETTLED"),
    ]
    transactions = [transaction(tx_id, "SETTLED") for tx_id in ("t", "unheard of")]
    data_dir = extract(
        change_records=records,
        ledger_lines=lines * 2,
        ledger_transactions=transactions * 2,
    )
    replication.replicate_to_reporting_view(spark, data_dir, work_dir)
    warehouse = Warehouse(spark, work_dir)
    original_july_folders = warehouse.state(REPORTING_LINES).folders["202607"]

    expected = [
        ("a", 202607, 1, 1, 1, 1),
        ("a", 202610, 1, 1, 1, 5),
        ("b", 202610, 0, 1, 0, 7),
        ("c", 202610, 1, 0, 1, 0),
    ]
    assert_same_rows(
        replication.repair_replica(spark, data_dir, work_dir).drop("currency"), expected
    )
    assert warehouse.state(REPORTING_LINES).folders["202607"] == original_july_folders
    version = warehouse.version
    replication.repair_replica(spark, data_dir, work_dir)
    assert warehouse.version == version


def test_year_end_close_uses_only_records_before_year_end(spark, extract, work_dir):
    start = utc_datetime(2025, 1, 1)
    end = utc_datetime(2026, 1, 1)
    lines = [
        make_ledger_line("t", "a", 1, start - MICROSECOND),
        make_ledger_line("t", "a", 2, start),
        make_ledger_line("t", "a", 100, end),
    ]
    lines += [
        make_ledger_line("late", "a", 4, end - MICROSECOND),
        make_ledger_line("orphan", "new", 8, start),
    ]
    lines.append(make_ledger_line("t", "idle", 16, utc_datetime(2020, 1, 1)))
    transactions = [
        transaction("t", "SETTLED", ts) for ts in (utc_datetime(2024, 1, 1), start)
    ]
    data_dir = extract(
        ledger_lines=lines * 2,
        ledger_transactions=[*transactions, transaction("late", "SETTLED", end)],
    )
    expected = [
        ("a", "VND", 1, 2, 4, 7, 2),
        ("new", "VND", 0, 0, 8, 8, 1),
        ("idle", "VND", 16, 0, 0, 16, 0),
    ]
    for _ in range(2):
        assert_same_rows(storage.close_ledger_year(spark, data_dir, work_dir), expected)
    opening_balances_df = Warehouse(spark, work_dir).read(
        storage.OPENING_BALANCES, [2026]
    )
    assert_same_rows(
        opening_balances_df, [(row[0], "VND", row[5], 2026) for row in expected]
    )


def test_posting_during_migration_preserves_all_writes(spark, extract, work_dir):
    data_dir = extract(**make_contention_tables(seed=4, size=900, families=60))
    cutover_at = after_noon(60 * 300)
    serial_ledger = SerialLedger(data_dir)
    serial_ledger.run_all()
    batch_ids = [migration.PLACEHOLDER_BATCH_ID, migration.FIRST_BATCH_ID]
    expected = [
        (
            row["id"],
            row["created_at"],
            row["status"],
            batch_ids[row["created_at"] >= cutover_at],
        )
        for row in serial_ledger.transactions
    ]
    for _ in range(2):
        assert_same_rows(
            migration.migrate_while_posting(spark, data_dir, work_dir, cutover_at),
            expected,
        )
    assert Warehouse(spark, work_dir).state(migration.LIVE_TRANSACTIONS).required == [
        migration.NEW_COLUMN
    ]


def test_migration_batches_skip_history_not_referenced_by_commands(
    spark, extract, work_dir, monkeypatch
):
    tables = make_contention_tables(seed=5, size=300, families=20)
    tables["ledger_lines"] += [
        make_ledger_line(f"past-{i}", f"{i % 20}-b", 9) for i in range(200)
    ]
    tables["idempotency_keys"] += [key(f"past-{i}") for i in range(200)]
    data_dir = extract(**tables)
    unreferenced_row_counts = []
    original_apply = Journal.apply

    def spy_apply(journal, *args):
        keys_df, _, lines_df = journal.extract
        ids_df = keys_df.select("key_value").union(lines_df.select("transaction_id"))
        unreferenced_row_counts.append(ids_df.where("key_value LIKE 'past-%'").count())
        original_apply(journal, *args)

    monkeypatch.setattr(Journal, "apply", spy_apply)
    migration.migrate_while_posting(spark, data_dir, work_dir, after_noon(60 * 100))
    assert unreferenced_row_counts == [0, 0, 0]

    serial_ledger = SerialLedger(data_dir)
    warehouse = Warehouse(spark, work_dir)
    assert_same_rows(warehouse.read(OUTCOMES), serial_ledger.run_all())
    keys_df = Journal(read_ledger(spark, data_dir), warehouse).ledger().keys
    assert_same_rows(
        keys_df,
        [
            tuple(row[column] for column in IDEMPOTENCY_KEY)
            for row in serial_ledger.keys.values()
        ],
    )
