"""Jobs that validate payment commands and post them to the ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from counterfoil import model
from counterfoil.operators.posting import funds, holds, requests, statuses
from counterfoil.operators.posting.journal import (
    BALANCES,
    OUTCOMES,
    POSTED_LINES,
    Journal,
    compute_spendable_balances,
)
from counterfoil.sources.extract import read_ledger, read_table, read_tables
from counterfoil.sources.inbox import Inbox
from counterfoil.sources.layout import BY_YEAR, Table
from counterfoil.sources.scratch import materialize
from counterfoil.sources.warehouse import Warehouse
from counterfoil.streaming.commands import posting_job, split_backlog
from counterfoil.streaming.runner import run

MERGED_KEYS = Table("merged_keys", model.IDEMPOTENCY_KEY)
RESOLVED_TRANSACTIONS = Table("resolved_transactions", model.TRANSACTION, BY_YEAR)


def apply_commands(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settlement_batch_id: str | None = None,
    charge_fees: bool = False,
) -> DataFrame:
    """Post a batch of mixed commands as if they ran sequentially, and return each command's outcome.

    With `charge_fees`, a transfer's source account also pays the fee and must have sufficient funds for both.
    """
    journal = _open_journal(spark, data_dir, work_dir, settlement_batch_id)
    with journal.warehouse.transaction() as txn:
        journal.apply(_read_commands(spark, data_dir), txn, charge_fees)
    return journal.warehouse.read(OUTCOMES)


def stream_apply_commands(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batches: int = 3,
    settlement_batch_id: str | None = None,
) -> DataFrame:
    """Process the commands as micro-batches in ascending `seq` order, and return the resulting balances.

    The stream stops after each batch and resumes from its checkpoint for the next.
    """
    journal = _open_journal(spark, data_dir, work_dir, settlement_batch_id)
    journal.keep_running_tables()
    inbox = Inbox(spark, journal.warehouse.folder.path("command_inbox"), model.COMMAND)
    for name, batch in split_backlog(_read_commands(spark, data_dir), batches).items():
        inbox.deliver(name, batch)
        # Files within a delivery are not ordered by seq, so they must be read in a single micro-batch.
        run(posting_job(inbox.stream(batch_bytes=None), journal))
    return journal.warehouse.read(BALANCES)


def post_transfers(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settlement_batch_id: str | None = None,
) -> DataFrame:
    """Post funded direct transfers once per idempotency key, and return their lines."""
    journal = _open_journal(spark, data_dir, work_dir, settlement_batch_id)
    journal.open_transactions(_read_commands(spark, data_dir), "transfer")
    return _get_posted_lines(journal, "transfer")


def post_transfers_with_fee(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settlement_batch_id: str | None = None,
) -> DataFrame:
    """Post funded transfers, charging any fee to the sender, and return their lines."""
    journal = _open_journal(spark, data_dir, work_dir, settlement_batch_id)
    journal.open_transactions(
        _read_commands(spark, data_dir), "transfer", charge_fees=True
    )
    return _get_posted_lines(journal, "transfer")


def post_holds(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settlement_batch_id: str | None = None,
) -> DataFrame:
    """Post funded holds to suspense once per idempotency key, and return their lines."""
    journal = _open_journal(spark, data_dir, work_dir, settlement_batch_id)
    journal.open_transactions(_read_commands(spark, data_dir), "hold")
    return _get_posted_lines(journal, "hold")


def settle_holds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Release stored holds in full to the destinations named at settlement, and return the new lines."""
    journal = _open_journal(spark, data_dir, work_dir)
    journal.close_holds(_read_commands(spark, data_dir), "settle")
    return _get_posted_lines(journal, "settle")


def fail_holds(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Refund stored holds to their source accounts, and return the reversing lines."""
    journal = _open_journal(spark, data_dir, work_dir)
    journal.close_holds(_read_commands(spark, data_dir), "fail")
    return _get_posted_lines(journal, "fail")


def admit_by_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check debits in order against each account's stored balance; rejected debits do not consume funds."""
    debits = funds.get_requested_debits(_read_commands(spark, data_dir))
    lines = read_table(spark, data_dir, "ledger_lines")
    return funds.admit_debits(
        debits,
        compute_spendable_balances(lines, debits.selectExpr("source_id AS account_id")),
    )


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request's idempotency key as already stored, new, or a duplicate within the batch."""
    return requests.classify_requests(
        *read_tables(spark, data_dir, "payment_commands", "idempotency_keys")
    )


def duplicate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original transaction and response for each request that reuses an idempotency key."""
    tables = read_tables(
        spark, data_dir, "payment_commands", "idempotency_keys", "ledger_transactions"
    )
    return requests.get_duplicate_responses(*tables)


def hold_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each pending hold's source account, suspense account and amount from its lines."""
    return holds.hold_legs(
        *read_tables(spark, data_dir, "ledger_transactions", "ledger_lines")
    )


def upsert_key_states(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert idempotency keys from a batch of accepted commands and write the merged table."""
    tables = read_tables(
        spark, data_dir, "idempotency_keys", "ledger_transactions", "payment_commands"
    )
    return (
        Warehouse(spark, work_dir)
        .overwrite(MERGED_KEYS, statuses.upsert_idempotency_keys(*tables))
        .drop("response_payload")
    )


def resolve_transaction_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the transactions with the statuses that settles and fails give them, and return each outcome."""
    transactions, commands = read_tables(
        spark, data_dir, "ledger_transactions", "payment_commands"
    )
    resolved = materialize(statuses.resolve_statuses(transactions, commands))
    with Warehouse(spark, work_dir).transaction() as txn:
        txn.replace(
            RESOLVED_TRANSACTIONS,
            statuses.with_resolved_statuses(transactions, resolved),
        )
    return statuses.get_resolution_outcomes(commands, resolved)


def _read_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_commands")


def _open_journal(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None,
    batch_id: str | None = None,
) -> Journal:
    return Journal(
        read_ledger(spark, data_dir),
        Warehouse(spark, work_dir),
        settlement_batch_id=batch_id,
    )


def _get_posted_lines(journal: Journal, kind: str) -> DataFrame:
    lines = journal.warehouse.read(POSTED_LINES).where(col("kind") == kind)
    return lines.select("seq", "leg", *model.LINE, "status").withColumnRenamed(
        "id", "line_id"
    )
