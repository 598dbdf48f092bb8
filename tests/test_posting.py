import random
from collections import Counter
from decimal import Decimal
from uuid import UUID

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from counterfoil.model import (
    FEE_ACCOUNT,
    GATEWAY_ACCOUNT,
    IDEMPOTENCY_KEY,
    LINE,
    TRANSACTION,
)
from counterfoil.operators.posting import admission, entries
from counterfoil.operators.posting.journal import Journal
from counterfoil.plans.end_to_end.jobs import post_replicate_report, roll_ledger_forward
from counterfoil.plans.posting import jobs
from counterfoil.sources.extract import read_ledger, read_table, write_tables
from counterfoil.sources.layout import Table
from counterfoil.sources.warehouse import CheckFailedError, Warehouse
from tests.building import (
    account,
    add_file,
    after_noon,
    fail,
    frame,
    hold,
    sequence_commands,
    key,
    make_ledger_line,
    make_payment_lines,
    read_rows,
    settle,
    transaction,
    transfer,
)
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.serial_ledger import SerialLedger, is_valid

MAX_AMOUNT = "999999999999999.9999"


def assert_matches_serial_run(spark, data_dir, work_dir, charge_fees=False):
    """Apply the commands, assert that the outcomes and all three tables match a serial run, and return the outcomes."""
    serial = SerialLedger(data_dir, charge_fees)
    outcomes = serial.run_all()
    assert_same_rows(
        jobs.apply_commands(spark, data_dir, work_dir, charge_fees=charge_fees),
        outcomes,
    )
    ledger = Journal(read_ledger(spark, data_dir), Warehouse(spark, work_dir)).ledger()
    assert_same_rows(ledger.lines.distinct().drop("id"), serial.all_lines())
    assert_same_rows(
        ledger.transactions,
        [tuple(map(row.get, TRANSACTION)) for row in serial.transactions],
    )
    assert_same_rows(
        ledger.keys,
        [tuple(map(row.get, IDEMPOTENCY_KEY)) for row in serial.keys.values()],
    )
    return [outcome for _, outcome in outcomes]


def make_contention_tables(seed, size, families):
    """Generate input tables whose commands contend for funds, keys and IDs; families share only the gateway account."""
    rng = random.Random(seed)
    commands, lines, transactions = [], [], []
    for family in range(families):
        lines += make_payment_lines(
            f"{family}-deposit", GATEWAY_ACCOUNT, f"{family}-a", 150
        )
        lines += make_payment_lines(
            f"{family}-0", f"{family}-b", f"{family}-suspense", 40
        )
        lines += [make_ledger_line(f"{family}-1", f"{family}-c", 5)]
        transactions += [
            transaction(f"{family}-0", "PENDING", idempotency_key=f"{family}-k0")
        ]
    for i in range(size):
        family = rng.randrange(families)
        account_ids = [f"{family}-{name}" for name in ("a", "a", "b", "c", "suspense")]
        base_id = i // families // 2
        tx_id, request_key = (
            f"{family}-{prefix}{base_id + rng.randrange(4)}" for prefix in ("", "k")
        )
        source = rng.choice([*account_ids, GATEWAY_ACCOUNT])
        dest = rng.choice(account_ids)
        amount = rng.choice([0, 5, 10, 20, 30, 50, 80, 130])
        candidates = [
            transfer(tx_id, source, dest, amount, idempotency_key=request_key),
            hold(
                tx_id,
                source,
                amount,
                idempotency_key=request_key,
                suspense_id=account_ids[-1],
            ),
            settle(tx_id, dest, idempotency_key=request_key),
            fail(tx_id, dest_id=dest),
        ]
        commands += rng.choices(candidates, weights=[3, 4, 2, 1])
    return {
        "payment_commands": sequence_commands(commands),
        "ledger_lines": lines + lines[:3],
        "ledger_transactions": transactions,
        "idempotency_keys": [
            key(f"{family}-k0", "PROCESSING", "{}") for family in range(families)
        ],
    }


def test_deposit_bill_payment_and_refund_end_to_end(spark, extract, work_dir):
    commands = [
        transfer("deposit", GATEWAY_ACCOUNT, "a", 500_000),
        hold("bill", "a", 200_000),
        settle("bill", "b"),
        hold("ticket", "a", 300_000),
        fail("ticket"),
        transfer("too much", "a", "b", 999_000_000),
    ]
    data_dir = extract(payment_commands=sequence_commands(commands))
    report_df = post_replicate_report(spark, data_dir, work_dir).select(
        "account_id", "net_amount", "line_count"
    )
    assert_same_rows(
        report_df,
        [
            (GATEWAY_ACCOUNT, -500_000, 1),
            ("a", 300_000, 2),
            ("b", 200_000, 1),
            ("suspense", 0, 2),
        ],
    )

    ledger = Journal(read_ledger(spark, data_dir), Warehouse(spark, work_dir)).ledger()
    assert ledger.lines.count() == 10
    assert_same_rows(
        ledger.transactions.select("id", "status"),
        [("deposit", "SETTLED"), ("bill", "SETTLED"), ("ticket", "FAILED")],
    )
    assert_same_rows(
        ledger.keys.select("status"), [("COMPLETED",), ("COMPLETED",), ("FAILED",)]
    )


def test_admission_rules_produce_expected_outcomes(spark, extract, work_dir):
    cases = [
        (transfer("deposit", GATEWAY_ACCOUNT, "a", 500_000), "ACCEPTED"),
        (hold("bill", "a", 200_000), "ACCEPTED"),
        (settle("bill", "b", idempotency_key="key-deposit"), "ACCEPTED"),
        (hold("whole balance", "a", 300_000), "ACCEPTED"),
        (fail("whole balance", idempotency_key="key-bill"), "ACCEPTED"),
        (transfer("too much", "a", "b", 999_000_000), "INSUFFICIENT_BALANCE"),
        (
            transfer("spends the rejected", "b", "a", 999_000_000),
            "INSUFFICIENT_BALANCE",
        ),
        (transfer("80", "hundred", "b", 80), "ACCEPTED"),
        (transfer("50", "hundred", "b", 50), "INSUFFICIENT_BALANCE"),
        (transfer("20", "hundred", "b", 20), "ACCEPTED"),
        (transfer("20", "hundred", "b", 20), "INSUFFICIENT_BALANCE"),
        (transfer("refill", "b", "hundred", 100), "ACCEPTED"),
        (transfer("50", "hundred", "b", 50), "ACCEPTED"),
        (transfer("50", "hundred", "b", 50), "DUPLICATE_KEY"),
        (transfer("new", "a", "b", 1, idempotency_key="stored"), "DUPLICATE_KEY"),
        (transfer("50", "a", "b", 1, idempotency_key="unused"), "DUPLICATE_TX_ID"),
        (transfer("reused", "a", "b", 1), "DUPLICATE_TX_ID"),
        (
            transfer("to nobody", "a", "unknown account", 1, idempotency_key="unused"),
            "ACCEPTED",
        ),
        (transfer("to oneself", "empty", "empty", 1), "INSUFFICIENT_BALANCE"),
        (transfer("largest", GATEWAY_ACCOUNT, "b", MAX_AMOUNT), "ACCEPTED"),
        (settle("later", "b"), "UNKNOWN_TRANSACTION"),
        (hold("later", "a", 1), "ACCEPTED"),
        (hold("rejected", "empty", 1), "INSUFFICIENT_BALANCE"),
        (fail("rejected"), "UNKNOWN_TRANSACTION"),
        (fail("bill"), "NOT_PENDING"),
        (settle("deposit", "b"), "NOT_PENDING"),
        (settle("reused", None), "INVALID_ARGUMENT"),
        (settle("reused", "empty"), "ACCEPTED"),
        (transfer("spends dollars", "empty", "b", 1), "INSUFFICIENT_BALANCE"),
        (fail("one line"), "BROKEN_HOLD"),
        (fail("no lines"), "BROKEN_HOLD"),
        (hold("stray", "a", 1), "ACCEPTED"),
        (fail("stray"), "BROKEN_HOLD"),
        (transfer("zero", "a", "b", 0), "INVALID_ARGUMENT"),
        (transfer("negative", "a", "b", -1), "INVALID_ARGUMENT"),
        (transfer("no amount", "a", "b", None), "INVALID_ARGUMENT"),
        (transfer("shouted", "a", "b", 1, kind="TRANSFER"), "INVALID_ARGUMENT"),
        (hold("nowhere", "a", 1, suspense_id=None), "INVALID_ARGUMENT"),
        (fail(None), "INVALID_ARGUMENT"),
    ]
    usd_lines = make_payment_lines("reused", "a", "suspense", 7, after_noon(1), "USD")
    data_dir = extract(
        payment_commands=sequence_commands(command for command, _ in cases),
        idempotency_keys=[key("stored", "PROCESSING", '{"code": 200}')],
        ledger_transactions=[
            transaction("reused", "SETTLED"),
            transaction(
                "reused",
                "PENDING",
                after_noon(1),
                idempotency_key="stored",
                settlement_batch_id="batch",
            ),
            transaction("one line", "PENDING"),
            transaction("no lines", "PENDING"),
        ],
        ledger_lines=[
            *usd_lines,
            *usd_lines,
            make_ledger_line("one line", "hundred", 100),
            make_ledger_line("stray", "b", 3),
        ],
    )
    assert assert_matches_serial_run(spark, data_dir, work_dir) == [
        outcome for _, outcome in cases
    ]
    assert_matches_serial_run(spark, data_dir, work_dir)


def test_sample_commands_match_serial_run(spark, sample_dir, work_dir):
    assert_matches_serial_run(spark, sample_dir("sf0.01"), work_dir)


def test_contending_commands_match_serial_run(spark, extract, work_dir):
    outcomes = assert_matches_serial_run(
        spark,
        extract(**make_contention_tables(seed=1, size=6000, families=150)),
        work_dir,
    )
    assert len(set(outcomes)) == 8


def test_groups_too_large_for_one_task_match_serial_run(
    spark, extract, work_dir, slice_at
):
    slice_at(60)
    assert_matches_serial_run(
        spark, extract(**make_contention_tables(seed=2, size=600, families=4)), work_dir
    )


def test_rejection_propagates_through_long_dependency_chain(spark, extract):
    commands = [transfer(f"t{i}", f"a{i}", f"a{i + 1}", 10) for i in range(2000)]
    outcomes_df = jobs.apply_commands(
        spark, extract(payment_commands=sequence_commands(commands))
    )
    assert Counter(outcome for _, outcome in collect_rows(outcomes_df)) == {
        "INSUFFICIENT_BALANCE": 2000
    }


def test_streamed_commands_match_serial_run_and_resume(spark, extract, work_dir):
    data_dir = extract(**make_contention_tables(seed=3, size=1500, families=50))
    serial = SerialLedger(data_dir)
    serial.run_all()
    expected = [
        (account_id, serial.balances[account_id], count)
        for account_id, count in serial.line_counts.items()
    ]
    assert_same_rows(jobs.stream_apply_commands(spark, data_dir, work_dir), expected)
    assert Warehouse(spark, work_dir).last_batch("commands").endswith("/2")
    assert_same_rows(
        jobs.stream_apply_commands(spark, data_dir, work_dir, batches=1), expected
    )


def test_end_to_end_report_matches_settled_lines_of_serial_run(spark, extract):
    accounts = [account("0-a"), account("0-suspense", "SUSPENSE"), account("idle")]
    data_dir = extract(
        accounts=accounts, **make_contention_tables(seed=6, size=1000, families=50)
    )
    serial = SerialLedger(data_dir)
    serial.run_all()
    settled_ids = {
        row["id"] for row in serial.transactions if row["status"] == "SETTLED"
    }
    account_types = {row["id"]: row["type"] for row in read_rows(data_dir, "accounts")}
    net_amounts, line_counts = Counter(), Counter()
    for tx_id, account_id, amount, currency, _ in serial.all_lines():
        if tx_id in settled_ids:
            net_amounts[account_id, currency] += amount
            line_counts[account_id, currency] += 1
    expected = [
        (*group, account_types.get(group[0]), net_amounts[group], line_counts[group])
        for group in line_counts
    ]
    assert_same_rows(post_replicate_report(spark, data_dir), expected)


def test_posting_resumes_from_rolled_forward_extract(spark, extract, tmp_path):
    tables = make_contention_tables(seed=7, size=1200, families=40)
    commands = tables.pop("payment_commands")
    next_dir = str(tmp_path / "next")
    serial = SerialLedger(extract(payment_commands=commands, **tables))
    for command in serial.commands[:600]:
        serial.run(command)
    counts_df = roll_ledger_forward(
        spark, extract(payment_commands=commands[:600], **tables), next_dir=next_dir
    )
    assert dict(collect_rows(counts_df)) == {
        "accounts": 0,
        "idempotency_keys": len(serial.keys),
        "ledger_transactions": len(serial.transactions),
        "ledger_lines": len(serial.all_lines()),
    }
    add_file(next_dir, "payment_commands", commands[600:])
    expected = [
        (command["seq"], serial.run(command)) for command in serial.commands[600:]
    ]
    assert_same_rows(jobs.apply_commands(spark, next_dir), expected)


def assert_posted(result_df, expected):
    """Assert that posted lines have unique UUIDs and otherwise match ``expected``; return the rows with their IDs."""
    rows = collect_rows(result_df)
    assert len({str(UUID(row[2])) for row in rows}) == len(rows) > 0
    assert_same_rows([row[:2] + row[3:] for row in rows], expected)
    return rows


@pytest.mark.parametrize(
    ("job", "kind", "target", "status", "charges"),
    [
        (jobs.post_transfers, "transfer", "dest_id", "SETTLED", False),
        (jobs.post_transfers_with_fee, "transfer", "dest_id", "SETTLED", True),
        (jobs.post_holds, "hold", "suspense_id", "PENDING", False),
    ],
)
def test_posts_one_transaction_per_idempotency_key(
    spark, sample_dir, work_dir, job, kind, target, status, charges
):
    serial = SerialLedger(sample_dir("sf0.01"))
    used_keys, expected = set(serial.keys), []
    for command in serial.commands:
        fee = (command["fee"] or 0) if charges else 0
        if (
            command["kind"] == kind
            and is_valid(command)
            and fee >= 0
            and command["idempotency_key"] not in used_keys
        ):
            used_keys.add(command["idempotency_key"])
            legs = [("debit", command["source_id"], -command["amount"] - fee)]
            legs += [
                ("credit", command[target], command["amount"]),
                ("fee", FEE_ACCOUNT, fee),
            ]
            expected += [
                (
                    command["seq"],
                    leg,
                    command["tx_id"],
                    account_id,
                    amount,
                    "VND",
                    command["ts"],
                    status,
                )
                for leg, account_id, amount in legs
                if amount
            ]
    rows = assert_posted(job(spark, sample_dir("sf0.01"), work_dir), expected)
    assert_same_rows(job(spark, sample_dir("sf0.01"), work_dir), rows)


@pytest.mark.parametrize(
    ("job", "kind", "status"),
    [(jobs.settle_holds, "settle", "SETTLED"), (jobs.fail_holds, "fail", "FAILED")],
)
def test_each_existing_hold_is_closed_once(
    spark, sample_dir, work_dir, job, kind, status
):
    serial = SerialLedger(sample_dir("sf0.01"))
    expected = []
    for command in serial.commands:
        if (
            command["kind"] in ("settle", "fail")
            and serial.run(command) == "ACCEPTED"
            and command["kind"] == kind
        ):
            for leg, line in zip(
                ("debit", "credit"), serial.lines[command["tx_id"]][-2:], strict=True
            ):
                expected.append((command["seq"], leg, command["tx_id"], *line, status))
    rows = assert_posted(job(spark, sample_dir("sf0.01"), work_dir), expected)
    assert_same_rows(job(spark, sample_dir("sf0.01"), work_dir), rows)


def test_later_posting_closes_hold_despite_lower_seq(spark, extract, work_dir):
    data_dir = extract(
        payment_commands=sequence_commands([settle("t", "b"), hold("t", "a", 5)])
    )
    jobs.post_holds(spark, data_dir, work_dir)
    assert jobs.settle_holds(spark, data_dir, work_dir).count() == 2
    ledger = Journal(read_ledger(spark, data_dir), Warehouse(spark, work_dir)).ledger()
    assert collect_rows(ledger.transactions.select("status")) == [("SETTLED",)]
    assert collect_rows(ledger.keys.select("status")) == [("COMPLETED",)]


def test_invalid_fee_does_not_consume_key_and_line_ids_are_deterministic(
    spark, extract
):
    requests = [
        transfer("t", "a", "b", MAX_AMOUNT, fee=Decimal("0.0001")),
        transfer("t", "a", "b", 5, fee=Decimal(-1)),
        transfer("t", "a", "b", 5, fee=Decimal(2)),
    ]
    data_dir = extract(payment_commands=sequence_commands(requests))
    legs = [("debit", "a", -7), ("credit", "b", 5), ("fee", FEE_ACCOUNT, 2)]
    expected = [
        (3, leg, "t", account_id, amount, "VND", after_noon(180), "SETTLED")
        for leg, account_id, amount in legs
    ]
    rows = assert_posted(jobs.post_transfers_with_fee(spark, data_dir), expected)
    assert_same_rows(jobs.post_transfers_with_fee(spark, data_dir), rows)


def test_unbalanced_lines_abort_commit(spark, extract, work_dir, monkeypatch):
    original_lines_of = entries.lines_of
    monkeypatch.setattr(
        entries,
        "lines_of",
        lambda *args: original_lines_of(*args).withColumn("amount", F.abs("amount")),
    )
    with pytest.raises(CheckFailedError, match="sum to zero"):
        jobs.post_transfers(
            spark,
            extract(payment_commands=sequence_commands([transfer("t", "a", "b", 1)])),
            work_dir,
        )
    assert Warehouse(spark, work_dir).version == 0


@pytest.mark.parametrize("rows_per_slice", [40, 10_000])
def test_admits_only_funded_transfers_from_hot_account(
    spark, extract, slice_at, rows_per_slice
):
    slice_at(rows_per_slice)
    rng = random.Random(4)
    sources = rng.choices(
        ["busy", GATEWAY_ACCOUNT, "overdrawn", "unknown", "quiet"],
        [30, 10, 1, 1, 1],
        k=600,
    )
    amounts = rng.choices(
        [1, 70, 90, 3000, 9000, MAX_AMOUNT], [1, 20, 20, 1, 1, 1], k=600
    )
    requests = [
        transfer("t", source, "b", amount)
        for source, amount in zip(sources, amounts, strict=True)
    ]
    opening_lines = [
        make_ledger_line("t", "busy", "20000.5"),
        make_ledger_line("t", "overdrawn", -5),
        make_ledger_line("t", "quiet", 300),
    ]
    lines = [
        *opening_lines,
        *opening_lines,
        make_ledger_line("t", "unknown", 900, currency="USD"),
    ]
    assert_matches_sql(
        spark,
        jobs.admit_by_funds,
        extract(payment_commands=sequence_commands(requests), ledger_lines=lines),
    )


@pytest.mark.parametrize(
    "job",
    [
        jobs.upsert_key_states,
        jobs.resolve_transaction_status,
        jobs.dedupe_requests,
        jobs.duplicate_responses,
    ],
)
def test_keys_and_statuses_match_sql_under_contention(spark, extract, slice_at, job):
    slice_at(4)
    tables = make_contention_tables(seed=5, size=800, families=40)
    tables["ledger_transactions"] += [
        transaction(f"{n}-2", "PENDING", idempotency_key=f"{n}-k9") for n in range(40)
    ]
    assert assert_matches_sql(spark, job, extract(**tables))


def test_fees_require_sufficient_balance_and_are_spendable_from_fee_account(
    spark, extract, work_dir, slice_at
):
    slice_at(150)
    rng = random.Random(8)
    tables = make_contention_tables(seed=8, size=600, families=4)
    for command in tables["payment_commands"]:
        command["fee"] = rng.choice([None, *map(Decimal, (0, -1, 3, 20))])
        if command["kind"] == "transfer" and rng.random() < 0.2:
            command["source_id"] = FEE_ACCOUNT
    assert_matches_serial_run(spark, extract(**tables), work_dir, charge_fees=True)


def test_spark_jobs_per_range_are_bounded_for_low_balance_hot_account(
    spark, extract, slice_at
):
    rng = random.Random(9)
    account_pairs = [
        rng.choice([(GATEWAY_ACCOUNT, "busy"), ("busy", "shop"), ("busy", "shop")])
        for _ in range(4000)
    ]
    commands = [
        transfer(f"t{i}", *pair, rng.randint(1, 100))
        for i, pair in enumerate(account_pairs)
    ]
    data_dir = extract(payment_commands=sequence_commands(commands))
    sc = spark.sparkContext
    job_counts = []
    for rows_per_slice in (10_000, 500):
        slice_at(rows_per_slice)
        sc.setJobGroup(f"ranges of {rows_per_slice}", "")
        assert_same_rows(
            jobs.apply_commands(spark, data_dir), SerialLedger(data_dir).run_all()
        )
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"ranges of {rows_per_slice}"))
        )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_counts[1] - job_counts[0] < 30 + 10 * 8


def test_posted_transactions_satisfy_required_settlement_batch_id(
    spark, extract, work_dir
):
    data_dir = extract(
        payment_commands=sequence_commands(
            [hold("t", GATEWAY_ACCOUNT, 5), settle("t", "a")]
        )
    )
    jobs.apply_commands(spark, data_dir, work_dir, settlement_batch_id="batch-7")
    warehouse = Warehouse(spark, work_dir)
    migrated_table = Table("migrated", TRANSACTION)
    with warehouse.transaction() as txn:
        txn.alter(migrated_table, required=["settlement_batch_id"])
        txn.append(
            migrated_table,
            Journal(read_ledger(spark, data_dir), warehouse).ledger().transactions,
        )
    assert collect_rows(
        warehouse.read(migrated_table).select("status", "settlement_batch_id")
    ) == [("SETTLED", "batch-7")]


def test_extract_write_is_atomic_and_accepts_only_identical_retries(spark, tmp_path):
    lines_df = frame(spark, LINE, make_payment_lines("t", "a", "b", 5))
    target_dir = tmp_path / "out" / "next"
    tables = {
        "ledger_lines": lines_df,
        "ledger_transactions": frame(spark, TRANSACTION, [transaction("t", "SETTLED")]),
    }
    failing_df = lines_df.repartition(1).withColumn(
        "id", raise_error("crash").cast("string")
    )
    with pytest.raises(PySparkException):
        write_tables(spark, str(target_dir), tables | {"ledger_lines": failing_df})
    assert list(target_dir.parent.iterdir()) == []
    for _ in range(2):
        write_tables(spark, str(target_dir), tables)
    with pytest.raises(FileExistsError):
        write_tables(
            spark, str(target_dir), tables | {"ledger_lines": lines_df.limit(1)}
        )
    assert_same_rows(
        read_table(spark, str(target_dir), "ledger_lines"), collect_rows(lines_df)
    )


def test_commands_are_grouped_by_source_only_when_overdraft_is_possible(
    spark, extract, work_dir, monkeypatch
):
    commands = [transfer(f"t{i // 2}", "rich", "shop", 5) for i in range(40)]
    # The suspense account's opening balance covers this debit, but not after the existing hold is settled.
    commands += [settle("held", "shop"), transfer("late", "suspense", "shop", 10)]
    data_dir = extract(
        payment_commands=sequence_commands(commands),
        ledger_transactions=[transaction("held", "PENDING")],
        ledger_lines=make_payment_lines("deposit", GATEWAY_ACCOUNT, "rich", 200)
        + make_payment_lines("held", "a", "suspense", 10),
    )
    group_sizes = []
    original_replay = admission.replay_in_order

    def replay_spy(undecided_df):
        group_sizes.extend(
            size for _, size in collect_rows(undecided_df.groupBy("group").count())
        )
        return original_replay(undecided_df)

    monkeypatch.setattr(admission, "replay_in_order", replay_spy)
    assert_matches_serial_run(spark, data_dir, work_dir)
    # The 20 retries and the suspense debit are undecided but independent, so each forms its own group.
    assert group_sizes == [1] * 21
