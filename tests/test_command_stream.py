"""Test that command batches prune their ledger scans but are still validated against the full ledger."""

import pytest

from counterfoil.model import GATEWAY_ACCOUNT, IDEMPOTENCY_KEY, TRANSACTION, Ledger
from counterfoil.operators.posting.journal import (
    OUTCOMES,
    POSTED_KEYS,
    POSTED_TRANSACTIONS,
    Journal,
)
from counterfoil.sources.extract import TABLE_SCHEMAS, read_ledger, stream_table
from counterfoil.sources.warehouse import Warehouse
from counterfoil.streaming.commands import posting_job
from counterfoil.streaming.runner import run
from tests.building import (
    add_file,
    fail,
    frame,
    hold,
    sequence_commands,
    key,
    make_payment_lines,
    settle,
    transaction,
    transfer,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.serial_ledger import SerialLedger


def deposit(tx_id, **overrides):
    return transfer(tx_id, GATEWAY_ACCOUNT, "a", 10, **overrides)


@pytest.fixture
def searched(monkeypatch):
    """For each batch, the ids of the transactions that it had to search."""
    scanned_ids, original_apply = [], Journal.apply

    def spy_apply(journal, *args):
        scanned_ids.append(
            {
                tx_id
                for (tx_id,) in collect_rows(journal.ledger().transactions.select("id"))
            }
        )
        original_apply(journal, *args)

    monkeypatch.setattr(Journal, "apply", spy_apply)
    return scanned_ids


def test_batches_scan_only_history_needed_for_referenced_ids_and_keys(
    spark, extract, work_dir, searched
):
    data_dir = extract(
        idempotency_keys=[key("key-done"), key("key-held", "PROCESSING")],
        ledger_transactions=[
            transaction(tx_id, status, idempotency_key=f"key-{tx_id}")
            for tx_id, status in {
                "done": "SETTLED",
                "idle": "FAILED",
                "held": "PENDING",
                "keyless": "PENDING",
            }.items()
        ],
        ledger_lines=make_payment_lines("held", "b", "suspense", 3)
        + make_payment_lines("keyless", "b", "suspense", 4),
    )
    first_batch = [
        deposit("old"),
        hold("early", "a", 5),
        deposit("squatter", idempotency_key="key-keyless"),
    ]
    external_batch = [hold("foreign", "a", 1)]
    short_lookback_batch = [
        deposit("new"),
        deposit("done", idempotency_key="fresh"),
        deposit("x", idempotency_key="key-done"),
    ]
    short_lookback_batch += [settle("held", "c"), settle("foreign", "c"), fail("done")]
    long_lookback_batch = [
        fail("keyless"),
        deposit("y", idempotency_key="key-foreign"),
        fail("held"),
        deposit("new"),
    ]
    sequenced_commands = iter(
        sequence_commands(
            first_batch + external_batch + short_lookback_batch + long_lookback_batch
        )
    )

    warehouse = Warehouse(spark, work_dir)
    ledger = read_ledger(spark, data_dir)
    stream_dir = extract()
    for batch in (
        first_batch,
        external_batch,
        short_lookback_batch,
        long_lookback_batch,
    ):
        commands = [next(sequenced_commands) for _ in batch]
        add_file(data_dir, "payment_commands", commands)
        if batch is external_batch:
            with warehouse.transaction() as txn:
                Journal(ledger, warehouse).apply(
                    frame(spark, TABLE_SCHEMAS["payment_commands"], commands), txn
                )
            continue
        if batch is long_lookback_batch:
            for table in (POSTED_KEYS, POSTED_TRANSACTIONS):
                warehouse.compact(table)
        add_file(stream_dir, "payment_commands", commands)
        # Only the first run may read the extract; restarts must not depend on it.
        journal = Journal(
            ledger if batch is first_batch else Ledger(None, None, None), warehouse
        )
        run(posting_job(stream_table(spark, stream_dir, "payment_commands"), journal))

    assert searched[2] == {"held", "keyless", "done", "foreign"}
    assert {"old", "squatter"} < searched[3]
    reference_ledger = SerialLedger(data_dir)
    posted_ledger = Journal(ledger, warehouse).ledger()
    assert_same_rows(warehouse.read(OUTCOMES), reference_ledger.run_all())
    assert_same_rows(posted_ledger.lines.drop("id"), reference_ledger.all_lines())
    assert_same_rows(
        posted_ledger.transactions,
        [tuple(map(row.get, TRANSACTION)) for row in reference_ledger.transactions],
    )
    assert_same_rows(
        posted_ledger.keys,
        [
            tuple(map(row.get, IDEMPOTENCY_KEY))
            for row in reference_ledger.keys.values()
        ],
    )
    # The stream closed this hold without ever seeing its idempotency key, so later batches must not prune that key.
    assert collect_rows(
        warehouse.read(POSTED_KEYS)
        .where("key_value = 'key-foreign'")
        .select("stream_id")
    ) == [(None,)]
