"""Jobs that run several pipeline stages in sequence."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from counterfoil import model
from counterfoil.operators.changes import publishing
from counterfoil.operators.changes.topics import LINES_TOPIC, TRANSACTIONS_TOPIC
from counterfoil.operators.posting.entries import IS_CLOSING, IS_OPENING
from counterfoil.operators.posting.journal import (
    POSTED_LINES,
    POSTED_TRANSACTIONS,
    Journal,
)
from counterfoil.operators.reporting import compute_net_by_account
from counterfoil.sources.extract import (
    LEDGER_TABLES,
    read_ledger,
    read_table,
    write_tables,
)
from counterfoil.sources.inbox import Inbox
from counterfoil.sources.scratch import new_scratch_path
from counterfoil.sources.warehouse import Warehouse
from counterfoil.streaming.replication import Replica


def post_replicate_report(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Post the commands, publish and replicate the change events, and report the net settled amount per account.

    The stored ledger is published first as a snapshot, so an existing hold settled by a command is
    reported with all its lines. Accounts missing from the accounts table have a null type.
    """
    journal = _post_commands(spark, data_dir, work_dir)
    inbox = Inbox(
        spark, journal.warehouse.folder.path("change_inbox"), model.CHANGE_RECORD
    )
    _publish(journal, inbox)

    replica = Replica(Warehouse(spark, journal.warehouse.folder.path("reporting")))
    replica.replicate(lines=inbox.stream(), transactions=inbox.stream())

    account_types = read_table(spark, data_dir, "accounts").selectExpr(
        "id AS account_id", "type AS account_type"
    )
    report = compute_net_by_account(replica.publish_view()).join(
        account_types, "account_id", "left"
    )
    return report.select(
        "account_id", "currency", "account_type", "net_amount", "line_count"
    )


def roll_ledger_forward(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    next_dir: str | None = None,
) -> DataFrame:
    """Post the commands and write the resulting ledger as the next extract.

    The extract contains the four ledger tables without duplicates; add new commands to it to continue posting.
    The write is atomic and idempotent. Returns the row count of each table.
    """
    keys, transactions, lines = _post_commands(spark, data_dir, work_dir).ledger()
    tables = dict(
        zip(LEDGER_TABLES, (keys, transactions, lines.distinct()), strict=True)
    )
    tables["accounts"] = read_table(spark, data_dir, "accounts")
    next_dir = next_dir or new_scratch_path(spark, "extract")
    write_tables(spark, next_dir, tables)
    counts = [
        read_table(spark, next_dir, name).select(
            lit(name).alias("table_name"), expr("count(*) AS row_count")
        )
        for name in tables
    ]
    return reduce(DataFrame.union, counts)


def _post_commands(spark: SparkSession, data_dir: str, work_dir: str | None) -> Journal:
    journal = Journal(read_ledger(spark, data_dir), Warehouse(spark, work_dir))
    with journal.warehouse.transaction() as txn:
        journal.apply(read_table(spark, data_dir, "payment_commands"), txn)
    return journal


def _publish(journal: Journal, inbox: Inbox) -> None:
    """Publish the snapshot once and the journal once per warehouse version. Consumers ignore duplicate rows."""
    extract = journal.extract
    warehouse = journal.warehouse
    snapshot = publishing.to_change_events(
        extract.transactions, TRANSACTIONS_TOPIC, "r"
    )
    publishing.deliver(
        inbox,
        "snapshot",
        snapshot.union(publishing.to_change_events(extract.lines, LINES_TOPIC, "r")),
    )

    transactions = warehouse.read(POSTED_TRANSACTIONS)
    change_events = (
        publishing.to_change_events(
            warehouse.read(POSTED_LINES), LINES_TOPIC, "c", lsn="seq"
        )
        .union(
            publishing.to_change_events(
                transactions.where(IS_OPENING), TRANSACTIONS_TOPIC, "c", lsn="seq"
            )
        )
        .union(
            publishing.to_change_events(
                transactions.where(IS_CLOSING), TRANSACTIONS_TOPIC, "u", lsn="seq"
            )
        )
    )
    publishing.deliver(inbox, f"journal-{warehouse.version}", change_events)
