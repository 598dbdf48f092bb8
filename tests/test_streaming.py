"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import os
import random
import shutil
import time
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from counterfoil.operators.changes.replica import REPORTING_LINES, get_quarantine_table
from counterfoil.operators.changes.topics import LINES_TOPIC
from counterfoil.plans.catalog import get_all_jobs
from counterfoil.sources.connectors import format_sink
from counterfoil.sources.extract import stream_table
from counterfoil.sources.warehouse import Warehouse
from counterfoil.streaming import runner
from counterfoil.streaming.monitors import PENDING_GAUGE, pending_gauge_job
from counterfoil.streaming.replication import Replica
from counterfoil.streaming.totals import BALANCES, WAITING_LINES, balances_job
from tests.building import (
    MICROSECOND,
    NOON,
    add_file,
    after_noon,
    make_ledger_line,
    make_line_record,
    lock_waiters,
    read_rows,
    make_change_record,
    sample,
    make_status_record,
    utc_datetime,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    read_table_files,
    get_partition_filters,
    collect_rows,
)

JOBS = get_all_jobs()


def assert_incremental_run_matches_sql(spark, job, data_dir, work_dir, table, batches):
    """Restart the job after each new file and assert that the final result matches the reference SQL over all files."""
    for rows in batches[:-1]:
        add_file(data_dir, table, rows)
        job(spark, data_dir, work_dir)
    add_file(data_dir, table, batches[-1])
    return assert_matches_sql(spark, job, data_dir, work_dir)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("replicate_to_reporting_view", "change_records"),
        ("stream_transaction_upsert", "change_records"),
        ("stream_settled_report", "change_records"),
        ("stream_zero_sum_watch", "change_records"),
        ("stream_stuck_pending", "change_records"),
        ("stream_account_balances", "ledger_lines"),
        ("stream_shared_addresses", "user_links"),
    ],
)
def test_out_of_order_overlapping_batches_match_sql(
    spark, sample_dir, extract, work_dir, name, table
):
    rows = read_rows(sample_dir("sf0.01"), table)
    random.Random(1).shuffle(rows)
    batches = [rows[: len(rows) * 2 // 3], rows[len(rows) // 3 :]]
    assert assert_incremental_run_matches_sql(
        spark, JOBS[name], extract(), work_dir, table, batches
    )


@pytest.mark.parametrize(
    "name", ["stream_ledger_lines", "stream_settled_report", "stream_zero_sum_watch"]
)
def test_late_record_with_lower_offset_replaces_line(spark, extract, work_dir, name):
    first = [
        make_line_record(
            10, id="moved", transaction_id="wrong", account_id="wrong", amount="9"
        ),
        make_line_record(11, id="altered", amount="-4"),
        make_line_record(12, id="lone", transaction_id="open"),
        make_status_record(1, "wrong", "SETTLED"),
    ]
    second = [
        make_line_record(1, id="moved", amount="5"),
        make_line_record(2, id="altered", amount="-5"),
    ]
    third = [
        make_line_record(20, id="moved", amount="6"),
        make_status_record(2, "t", "SETTLED"),
        *second,
    ]
    assert assert_incremental_run_matches_sql(
        spark, JOBS[name], extract(), work_dir, "change_records", [first, second, third]
    )
    if name == "stream_settled_report":
        assert collect_rows(
            Warehouse(spark, work_dir).read(WAITING_LINES).select("id")
        ) == [("lone",)]


def test_late_samples_split_extend_and_start_lock_alerts(spark, extract, work_dir):
    rng = random.Random(2)
    samples = [
        sample(
            hours * 3600,
            f"db{server}",
            sessions=rng.choice([None, [], *map(lock_waiters, (10, 11, 12, 13))]),
        )
        for hours in range(100)
        for server in range(12)
    ]
    samples.sort(key=lambda row: row["ts"] + timedelta(hours=rng.expovariate(0.15)))
    batches = [
        samples[:400],
        samples[380:800],
        [row for row in samples[800:] if row["server_name"] != "db0"],
    ]
    assert assert_incremental_run_matches_sql(
        spark,
        JOBS["stream_lock_alerts"],
        extract(),
        work_dir,
        "server_samples",
        batches,
    )


def test_batch_replay_after_crash_is_idempotent(spark, extract, work_dir, monkeypatch):
    data_dir = extract(ledger_lines=[make_ledger_line("t", "a", 5)])
    original_process = runner.StreamJob.process

    def crash_after_commit(job, batch_df, batch_id):
        original_process(job, batch_df, batch_id)
        raise RuntimeError("crashed before saving progress")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(runner.StreamJob, "process", crash_after_commit)
        JOBS["stream_account_balances"](spark, data_dir, work_dir)
    assert Warehouse(spark, work_dir).version == 1
    assert collect_rows(JOBS["stream_account_balances"](spark, data_dir, work_dir)) == [
        ("a", "VND", 5, 1, NOON)
    ]
    assert Warehouse(spark, work_dir).version == 1


def test_restore_without_checkpoint_does_not_lose_or_duplicate_rows(
    spark, extract, work_dir, tmp_path
):
    data_dir = extract(ledger_lines=[make_ledger_line("t", "a", 1)])
    JOBS["stream_account_balances"](spark, data_dir, work_dir)
    restored_dir = shutil.copytree(
        work_dir, tmp_path / "restored", ignore=shutil.ignore_patterns("progress")
    )
    add_file(data_dir, "ledger_lines", [make_ledger_line("t", "a", 2)])
    assert collect_rows(
        JOBS["stream_account_balances"](spark, data_dir, str(restored_dir))
    ) == [("a", "VND", 3, 2, NOON)]


def test_backlog_is_processed_in_batches_and_compacted(
    spark, extract, work_dir, monkeypatch
):
    monkeypatch.setattr(runner, "COMPACT_AT_FOLDERS", 2)
    duplicate_line = make_ledger_line("t", "a", 5)
    data_dir = extract(ledger_lines=[duplicate_line])
    add_file(
        data_dir,
        "ledger_lines",
        [duplicate_line, make_ledger_line("t", "a", 2, utc_datetime(2020, 1, 1))],
    )
    warehouse = Warehouse(spark, work_dir)
    runner.run(
        balances_job(
            stream_table(spark, data_dir, "ledger_lines", batch_bytes=1), warehouse
        )
    )
    assert warehouse.last_batch(BALANCES.name).endswith("/1")
    assert collect_rows(warehouse.read(BALANCES)) == [("a", "VND", 7, 2, NOON)]
    assert [len(folders) for folders in warehouse.state(BALANCES).folders.values()] == [
        1
    ]


def test_lines_are_printed_and_written_sorted_in_monthly_partitions(
    spark, sample_dir, capsys
):
    lines_df = JOBS["stream_ledger_lines"](spark, sample_dir("sf0.001"))
    stdout = capsys.readouterr().out
    assert any(row[0] in stdout for row in collect_rows(lines_df))
    for path, rows in read_table_files(lines_df):
        assert all(f"created_month={row['created_at']:%Y%m}" in path for row in rows)
        sort_keys = [(row["created_at"], row["transaction_id"]) for row in rows]
        assert sort_keys == sorted(sort_keys)


def test_restart_is_idempotent_and_extra_sinks_receive_each_batch(
    spark, extract, work_dir, tmp_path
):
    records = [
        make_line_record(1),
        make_line_record(2),
        make_change_record(LINES_TOPIC, 3, None),
        make_status_record(1, "t", "SETTLED"),
    ]
    stream_df = stream_table(
        spark, extract(change_records=records + records), "change_records"
    )
    sink = format_sink("json", {"path": str(tmp_path / "{table}")})
    replica = Replica(Warehouse(spark, work_dir), sinks=[sink], live_view="live_lines")
    replica.replicate(stream_df, stream_df)
    version = replica.warehouse.version
    replica.replicate(stream_df, stream_df)
    assert replica.warehouse.version == version
    assert collect_rows(spark.sql("SELECT * FROM live_lines")) == [
        ("t", "a", 1, "VND", NOON, "SETTLED", 202610)
    ]
    assert collect_rows(
        replica.warehouse.read(get_quarantine_table(REPORTING_LINES)).select("reason")
    ) == [("TOMBSTONE",)]
    assert spark.read.json(str(tmp_path / "ledger_lines")).count() == 4
    assert spark.read.json(str(tmp_path / "transactions_settled")).count() == 2


def test_keeps_latest_settled_record_per_month(spark, extract, work_dir):
    job = JOBS["stream_settled_transactions"]
    data_dir = extract(
        change_records=[
            make_status_record(
                5, "t", "SETTLED", created_at="2026-10-02T00:00:00.1239Z"
            )
        ]
    )
    job(spark, data_dir, work_dir)
    late_records = [
        make_status_record(1, "t", "SETTLED"),
        make_status_record(2, "t", "SETTLED", created_at="2026-10-01T05:00:00+07:00"),
        make_status_record(6, "t", "FAILED"),
        make_status_record(7, "other", "settled"),
    ]
    add_file(data_dir, "change_records", late_records)
    rows = collect_rows(job(spark, data_dir, work_dir))
    expected = [
        ("t", "SETTLED", utc_datetime(2026, 10, 2, 0, 0, 0, 123000)),
        ("t", "SETTLED", utc_datetime(2026, 9, 30, 22)),
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(updated_at.microsecond % 1000 == 0 for *_, updated_at in rows)


def test_pending_gauge_updates_over_time_without_new_records(spark, extract, work_dir):
    data_dir = extract(
        change_records=[make_status_record(i, f"t{i}", "PENDING") for i in range(51)]
    )
    job = JOBS["stream_stuck_pending"]
    assert collect_rows(job(spark, data_dir, work_dir, as_of=after_noon(900))) == [
        (51, 0, NOON, False)
    ]
    assert collect_rows(
        job(spark, data_dir, work_dir, as_of=after_noon(900) + MICROSECOND)
    ) == [(51, 51, NOON, True)]

    warehouse = Warehouse(spark, work_dir)
    records_df = stream_table(spark, data_dir, "change_records")
    query = pending_gauge_job(records_df, warehouse).start(
        every=timedelta(milliseconds=100)
    )
    try:
        deadline = time.monotonic() + 120
        while query.isActive and warehouse.version < 4 and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        query.stop()
    assert warehouse.read(PENDING_GAUGE).count() >= 4


def test_new_file_with_old_modification_time_is_not_skipped(spark, extract, work_dir):
    data_dir = extract(ledger_lines=[make_ledger_line("t", "a", 1)])
    JOBS["stream_account_balances"](spark, data_dir, work_dir)
    os.utime(
        add_file(data_dir, "ledger_lines", [make_ledger_line("t", "a", 2)]), (0, 0)
    )
    assert collect_rows(JOBS["stream_account_balances"](spark, data_dir, work_dir)) == [
        ("a", "VND", 3, 2, NOON)
    ]


def test_streaming_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "ledger_lines")


def test_view_prunes_monthly_partitions_and_late_line_updates_only_its_key(
    spark, extract, work_dir
):
    job = JOBS["replicate_to_reporting_view"]
    old_ts = "2025-01-05T00:00:00Z"
    initial_records = [make_line_record(10 + i, id=f"l{i}") for i in range(50)] + [
        make_line_record(99, created_at=old_ts)
    ]
    data_dir = extract(
        change_records=[*initial_records, make_status_record(1, "t", "SETTLED")]
    )
    job(spark, data_dir, work_dir)
    add_file(
        data_dir,
        "change_records",
        [
            make_line_record(1, id="l0", amount="3"),
            make_line_record(100, created_at=old_ts),
        ],
    )
    assert job(spark, data_dir, work_dir).count() == 51

    month_df = spark.sql(
        "SELECT sum(amount) FROM v_reporting_settled WHERE created_month = 202610"
    )
    plan = month_df._jdf.queryExecution().executedPlan().toString()
    scans = [scan for scan in plan.splitlines() if "FileScan" in scan]
    assert all(
        "= 202610" in filters
        for scan, filters in zip(scans, get_partition_filters(month_df))
        if "created_at" in scan
    )
    assert "LeftAnti, BuildRight" in plan
    assert collect_rows(month_df) == [(52,)]
    recent_df = spark.sql(
        "SELECT * FROM v_reporting_settled WHERE ledger_created_at >= '2026-10-01'"
    )
    assert (
        "GreaterThanOrEqual(created_at"
        in recent_df._jdf.queryExecution().executedPlan().toString()
    )


def test_restart_ingests_late_records_regardless_of_timestamp(spark, extract, work_dir):
    backdated = {"logged_at": utc_datetime(2026, 9, 1)}
    data_dir = extract(
        change_records=[
            make_line_record(5) | backdated,
            make_line_record(5) | backdated,
            make_line_record(70),
        ]
    )
    job = JOBS["resume_replication"]
    assert_same_rows(
        job(spark, data_dir, work_dir),
        [(1, LINES_TOPIC.name, 0, 1, 5, 5), (2, LINES_TOPIC.name, 0, 1, 70, 70)],
    )
    add_file(
        data_dir,
        "change_records",
        [
            make_line_record(5) | backdated,
            make_change_record(LINES_TOPIC, 4, None) | backdated,
            make_line_record(127),
        ],
    )
    assert_same_rows(
        job(spark, data_dir, work_dir),
        [(1, LINES_TOPIC.name, 0, 1, 5, 5), (2, LINES_TOPIC.name, 0, 3, 4, 127)],
    )


def test_compaction_rerun_counts_new_versions_and_ignores_duplicates(
    spark, extract, work_dir
):
    job = JOBS["compact_settled_versions"]
    first_record = make_status_record(1, "t", "SETTLED")
    data_dir = extract(change_records=[first_record, first_record])
    assert collect_rows(job(spark, data_dir, work_dir)) == [
        ("t", 202610, NOON, after_noon(1), 1)
    ]
    add_file(
        data_dir,
        "change_records",
        [first_record, make_status_record(2, "t", "SETTLED")],
    )
    for _ in range(2):
        assert collect_rows(job(spark, data_dir, work_dir)) == [
            ("t", 202610, NOON, after_noon(2), 2)
        ]
