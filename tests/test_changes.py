"""Tests for decoding, publishing and inspecting change data capture (CDC) records."""

import json
import re
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from counterfoil import model
from counterfoil.operators.changes.decoding import decode, get_invalid_records, usable
from counterfoil.operators.changes.topics import LINES_TOPIC, TOPICS, TRANSACTIONS_TOPIC
from counterfoil.plans.migration.jobs import change_schema_drift, read_mixed_versions
from counterfoil.plans.replication import jobs
from counterfoil.sources.connectors import from_kafka, build_kafka_options, to_kafka
from counterfoil.sources.extract import read_table, stream_table
from counterfoil.sources.warehouse import Warehouse
from counterfoil.streaming.routing import routing_job
from counterfoil.streaming.runner import run
from tests.building import (
    NOON,
    add_file,
    after_noon,
    envelope,
    frame,
    make_ledger_line,
    make_line_fields,
    read_rows,
    make_change_record,
    make_status_record,
    transaction,
    utc_datetime,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    read_table_files,
    collect_rows,
)


def make_log_entry(lsn, op, row, table="transactions_2026", schema="operation"):
    return {
        "lsn": lsn,
        "committed_at": NOON,
        "schema_name": schema,
        "table_name": table,
        "op": op,
        "row_data": row,
    }


@pytest.fixture(params=["sample", "odd rows"])
def data_dir(request, sample_dir, extract):
    if request.param == "sample":
        return sample_dir("sf0.01")
    # Synthetic edge-case payment descriptions.
    descriptions = [None, "", "null", 'said "ok" \\ left\n\t', "🍜\u0000"]
    transactions = [
        transaction("t", " ", after_noon(i / 1e6), description=description)
        for i, description in enumerate(descriptions)
    ]
    lines = [
        make_ledger_line("t", "a", amount, utc_datetime(1969, 12, 31))
        for amount in ("0", "-0.5", "0.0001", "999999999999999.9999")
    ]
    wal_entries = [
        make_log_entry(100 - lsn, "u", row) for lsn, row in enumerate(transactions * 3)
    ]
    wal_entries += [
        make_log_entry(lsn, "c", row, "ledger_lines")
        for lsn, row in enumerate(lines, start=1)
    ]
    wal_entries += [
        make_log_entry(10, "d", {"id": "t", "created_at": NOON}),
        make_log_entry(11, "c", {}, "ledger_lines_2024"),
    ]
    wal_entries += [
        make_log_entry(12, "c", lines[0], "ledger_lines_202"),
        make_log_entry(13, "c", lines[0], "ledger_lines", "Operation"),
    ]
    return extract(
        ledger_transactions=transactions * 2,
        ledger_lines=lines * 2,
        wal_changes=wal_entries * 2,
    )


def read_published_changes(data_dir):
    """Return deduplicated changes to published tables as a mapping of LSN to (topic, change)."""
    return {
        change["lsn"]: (topic, change)
        for change in read_rows(data_dir, "wal_changes")
        for topic in TOPICS
        if change["schema_name"] == "operation"
        and re.fullmatch(rf"{topic.table}(_\d{{4}})?", change["table_name"])
    }


def test_invalid_records_keep_raw_bytes_and_report_first_error(spark):
    valid_json = envelope(make_line_fields())
    # Synthetic messages, deliberately malformed.
    cases = [
        (None, "TOMBSTONE"),
        ("", "BAD_JSON"),
        (valid_json[:-1], "BAD_JSON"),
        (valid_json + valid_json, "BAD_JSON"),
        (f"[{valid_json}]", "BAD_JSON"),
        (valid_json.replace('"', "'"), "BAD_JSON"),
        (valid_json.encode().replace(b"VND", b"\xff\xfe"), "BAD_JSON"),
        (json.dumps({"after": make_line_fields()}), "NO_ROW"),
        ('{"payload": 3}', "NO_ROW"),
        (envelope(None, op="d"), "NO_ROW"),
        (envelope([make_line_fields()]), "NO_ROW"),
        (envelope(json.dumps(make_line_fields())), "NO_ROW"),
        (envelope({}), "MISSING_FIELD"),
        (envelope(make_line_fields(currency=None, amount="n/a")), "MISSING_FIELD"),
        (valid_json.replace('"id"', '"ID"'), "MISSING_FIELD"),
        (envelope(make_line_fields(amount="", created_at="never")), "BAD_AMOUNT"),
        (envelope(make_line_fields(amount="1000000000000000")), "BAD_AMOUNT"),
        (envelope(make_line_fields(amount=True)), "BAD_AMOUNT"),
        (envelope(make_line_fields(created_at="2026-10-28T12:00:00")), "BAD_TIME"),
        (envelope(make_line_fields(created_at=1793188800)), "BAD_TIME"),
    ]
    records = [
        make_change_record(LINES_TOPIC, offset, value)
        for offset, (value, _) in enumerate(cases)
    ]
    invalid_df = get_invalid_records(
        decode(frame(spark, model.CHANGE_RECORD, records), LINES_TOPIC)
    ).select("msg_value", "reason")
    assert collect_rows(invalid_df) == [
        (row["msg_value"], reason)
        for row, (_, reason) in zip(records, cases, strict=True)
    ]


def test_non_string_json_values_are_decoded_as_text(spark):
    value = envelope(
        make_line_fields(id=17, amount="AMOUNT", extra={"a": [1]}), lsn="not a number"
    )
    records = [
        make_change_record(
            LINES_TOPIC, 0, value.replace('"AMOUNT"', "123456789012345.67895")
        ),
        make_change_record(TRANSACTIONS_TOPIC, 1, value),
    ]
    valid_df = usable(
        decode(frame(spark, model.CHANGE_RECORD, records), LINES_TOPIC)
    ).select(*model.LINE, "lsn")
    assert collect_rows(valid_df) == [
        ("17", "t", "a", Decimal("123456789012345.6790"), "VND", NOON, None)
    ]


def test_published_records_round_trip_and_preserve_order(spark, data_dir, work_dir):
    expected = [
        (topic.name, "r", None, row)
        for topic, table in (
            (LINES_TOPIC, "ledger_lines"),
            (TRANSACTIONS_TOPIC, "ledger_transactions"),
        )
        for row in {tuple(row.values()) for row in read_rows(data_dir, table)}
    ]
    for lsn, (topic, change) in read_published_changes(data_dir).items():
        row = (
            ()
            if change["op"] == "d"
            else tuple(change["row_data"][name] for name in topic.columns)
        )
        expected.append((topic.name, change["op"], lsn, row))

    jobs.publish_snapshot_then_changes(spark, data_dir, work_dir)
    published_df = jobs.publish_snapshot_then_changes(spark, data_dir, work_dir)
    parsers = {"amount": Decimal, "created_at": datetime.fromisoformat}
    actual = []
    for topic, op, lsn, *_, amount, value in collect_rows(published_df):
        payload = json.loads(value)["payload"]
        after = payload["after"] or {}
        assert payload["op"] == op and all(
            isinstance(text, str | None) for text in after.values()
        )
        assert amount is None or re.fullmatch(r"-?\d+\.\d{4}", amount)
        row = tuple(
            None if text is None else parsers.get(name, str)(text)
            for name, text in after.items()
        )
        actual.append((topic, op, lsn, row))
    assert len(actual) == len(expected) and set(actual) == set(expected)
    files = sorted(read_table_files(published_df))
    for folders in (
        Warehouse(spark, work_dir).state(jobs.PUBLISHED_RECORDS).folders.values()
    ):
        lsns = [
            row["lsn"] or 0
            for folder in folders
            for path, rows in files
            if folder in path
            for row in rows
        ]
        assert lsns == sorted(lsns) and lsns[0] == 0 < lsns[-1]


def test_changes_with_same_key_route_to_same_partition(spark, data_dir):
    routed_rows = collect_rows(jobs.route_changes(spark, data_dir))
    expected = [
        (
            lsn,
            topic.name,
            change["op"],
            change["row_data"]["id"],
            change["row_data"]["created_at"],
        )
        for lsn, (topic, change) in read_published_changes(data_dir).items()
    ]
    assert_same_rows([row[:2] + row[3:] for row in routed_rows], expected)
    partitions_by_key = defaultdict(set)
    for _, topic, partition_no, _, row_id, created_at in routed_rows:
        partitions_by_key[topic, row_id, created_at].add(partition_no)
    assert {frozenset(partitions) for partitions in partitions_by_key.values()} == {
        frozenset([n]) for n in range(3)
    }


def test_merge_applies_latest_change_per_key(spark, extract):
    wal_entries = [
        make_log_entry(3, "c", transaction("revived", "FAILED"), table="transactions"),
        make_log_entry(2, "d", {"id": "revived", "created_at": NOON}),
        make_log_entry(4, "d", {"id": "deleted", "created_at": NOON}),
        make_log_entry(5, "u", transaction("unseen", "SETTLED")),
        make_log_entry(
            6, "u", transaction("kept", "FAILED"), table="transactions_2025_old"
        ),
        make_log_entry(7, "u", transaction("kept", "FAILED"), table="transactions\n"),
        make_log_entry(8, "u", transaction("kept", "FAILED"), schema="staging"),
        make_log_entry(9, "t", transaction("kept", "FAILED")),
        make_log_entry(10, "c", transaction(None, "FAILED")),
    ]
    snapshot_rows = [
        transaction(tx_id, "PENDING", description="note")
        for tx_id in ("kept", "kept", "revived", "deleted")
    ]
    merged_df = jobs.merge_log_into_snapshot(
        spark,
        extract(
            ledger_transactions=snapshot_rows, wal_changes=wal_entries + wal_entries
        ),
    )
    assert_same_rows(
        merged_df.select("id", "status", "description", "last_lsn"),
        [
            ("kept", "PENDING", "note", None),
            ("revived", "FAILED", None, 3),
            ("unseen", "SETTLED", None, 5),
        ],
    )


def test_duplicate_json_field_uses_last_value(spark, extract):
    rows = [
        '{"id": "a", "id": null, "settlement_batch_id": null}',
        '{"id": null, "id": "b", "ID": 1}',
        "{}",
    ]
    records = [
        make_change_record(
            TRANSACTIONS_TOPIC, offset, f'{{"payload": {{"after": {row}}}}}'
        )
        for offset, row in enumerate(rows)
    ]
    data_dir = extract(change_records=records + records)
    assert_same_rows(
        change_schema_drift(spark, data_dir).drop("topic"),
        [
            ("id", True, 2, 1, 1, after_noon(0), after_noon(1)),
            ("ID", False, 1, 0, 2, after_noon(1), after_noon(1)),
            ("settlement_batch_id", False, 1, 1, 2, after_noon(0), after_noon(0)),
        ],
    )
    mixed_versions_df = read_mixed_versions(spark, data_dir)
    assert_same_rows(
        mixed_versions_df.select("id", "has_column"),
        [(None, True), ("b", False), (None, False)],
    )
    assert all(
        ("settlement_batch_id" in row) == row["has_column"]
        for _, rows in read_table_files(mixed_versions_df)
        for row in rows
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.status_transition_audit,
        jobs.lost_offset_ranges,
        jobs.capture_delay,
        jobs.compact_settled_versions,
    ],
)
def test_job_matches_sql_with_skewed_transaction_id(spark, extract, slice_at, job):
    slice_at(20)
    statuses = [
        "PENDING",
        "SETTLED",
        "SETTLED",
        "FAILED",
        "PENDING",
        "settled",
        "PENDING",
    ]
    records = [
        make_status_record(
            offset,
            "busy" if offset % 4 else f"t{offset % 12}",
            statuses[offset % 7],
            lsn=offset * 37 % 101,
        )
        for offset in range(400)
        if offset % 50 > 2
    ]
    assert assert_matches_sql(
        spark, job, extract(change_records=records + records[::5])
    )


def test_kafka_column_mapping_round_trips(spark):
    kafka_schema = {
        "key": "binary",
        "value": "binary",
        "topic": "string",
        "partition": "int",
        "offset": "bigint",
    }
    records_df = from_kafka(
        frame(
            spark,
            kafka_schema | {"timestamp": "timestamp"},
            [(b"k", b"v", "t", 2, 9, NOON)],
        )
    )
    assert dict(records_df.dtypes) == model.CHANGE_RECORD
    assert collect_rows(to_kafka(records_df)) == [("t", 2, b"k", b"v")]
    options = build_kafka_options("broker.example:9092", [LINES_TOPIC.name])
    assert (options["startingOffsets"], options["failOnDataLoss"]) == (
        "earliest",
        "false",
    )


def test_routing_sends_decodable_records_to_additional_sinks(
    spark, sample_dir, work_dir
):
    sent_records = []

    def fake_sink(_, records_df):
        sent_records.extend(records_df.toArrow().to_pylist())

    run(
        routing_job(
            stream_table(spark, sample_dir("sf0.001"), "wal_changes"),
            Warehouse(spark, work_dir),
            [fake_sink],
        )
    )
    records = [
        make_change_record(LINES_TOPIC, offset, row["msg_value"])
        | {"topic": row["topic"]}
        for offset, row in enumerate(sent_records)
    ]
    expected = [
        (lsn, *[change["row_data"][name] for name in model.LINE])
        for lsn, (topic, change) in read_published_changes(
            sample_dir("sf0.001")
        ).items()
        if topic is LINES_TOPIC and change["op"] != "d"
    ]
    decoded_df = usable(decode(frame(spark, model.CHANGE_RECORD, records), LINES_TOPIC))
    assert expected
    assert_same_rows(decoded_df.select("lsn", *model.LINE), expected)


def test_decode_preserves_numeric_literals_and_rejects_injected_end_marker(spark):
    value = envelope(
        make_line_fields(id="ID", amount="AMOUNT", account_id='a", "id": 1.50, "b')
    )
    value = value.replace('"ID"', "1.50").replace('"AMOUNT"', "0.12344999999999999999")
    # Synthetic messages, deliberately malformed.
    malformed_values = [
        value + ',{"end_of_text":true}]} junk',
        value.replace(": 1.50,", ": 01.50,", 1),
    ]
    records = [
        make_change_record(LINES_TOPIC, offset, text)
        for offset, text in enumerate([value, *malformed_values])
    ]
    decoded_df = decode(frame(spark, model.CHANGE_RECORD, records), LINES_TOPIC).select(
        "id", "account_id", "amount", "reason"
    )
    rejected_row = (None, None, None, "BAD_JSON")
    assert collect_rows(decoded_df) == [
        ("1.50", 'a", "id": 1.50, "b', Decimal("0.1234"), None),
        rejected_row,
        rejected_row,
    ]


def test_replication_reads_snapshot_and_incremental_changes_exactly_once(
    spark, extract, tmp_path
):
    pending_tx = transaction("t", "PENDING")
    topics_dir = str(tmp_path / "topics")
    data_dir = extract(
        ledger_transactions=[pending_tx],
        ledger_lines=[make_ledger_line("t", "a", 5)] * 2,
    )
    for change in (
        make_log_entry(1, "c", make_ledger_line("t", "b", -5), "ledger_lines"),
        make_log_entry(2, "u", pending_tx | {"status": "SETTLED"}),
    ):
        add_file(data_dir, "wal_changes", [change])
        jobs.publish_snapshot_then_changes(spark, data_dir, records_dir=topics_dir)
    records = collect_rows(
        read_table(spark, topics_dir, "change_records").select(
            "log_offset", "msg_value"
        )
    )
    assert [
        json.loads(value)["payload"]["op"] for _, value in sorted(dict(records).items())
    ] == list("rrcu")
    assert len(records) == 4
    reporting_df = jobs.replicate_to_reporting_view(spark, topics_dir)
    assert_same_rows(reporting_df.select("account_id", "amount"), [("a", 5), ("b", -5)])
