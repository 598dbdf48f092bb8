"""Replicate the two CDC topics into the reporting tables."""

import threading
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame

from counterfoil import model
from counterfoil.operators.changes.decoding import decode, get_invalid_records, usable
from counterfoil.operators.changes.offsets import (
    to_processed_offsets,
    processed_offsets_table,
)
from counterfoil.operators.changes.replica import (
    REPORTING_LINES,
    SETTLED_TRANSACTIONS,
    get_quarantine_table,
    to_reporting_lines,
    settled_versions,
)
from counterfoil.operators.changes.topics import (
    ARRIVAL_COLUMNS,
    LINES_TOPIC,
    TOPICS,
    TRANSACTIONS_TOPIC,
    Topic,
)
from counterfoil.operators.core.versions import keep_last
from counterfoil.operators.reporting import SETTLED_VIEW, to_reporting_view
from counterfoil.sources.connectors import Sink
from counterfoil.sources.layout import BY_MONTH, Table
from counterfoil.sources.warehouse import Transaction, Warehouse
from counterfoil.streaming.runner import Clock, StreamJob, run, wall_clock

MIRRORED_TRANSACTIONS = Table(
    "transactions_mirror",
    model.TRANSACTION | {"lsn": "bigint"} | ARRIVAL_COLUMNS,
    BY_MONTH,
    merge=partial(keep_last, keys=model.ROW_KEY, order=["lsn", *ARRIVAL_COLUMNS]),
    key=model.ROW_KEY,
)

# Prevents one stream from publishing a stale view that it read before the other stream's latest commit.
_VIEW_LOCK = threading.Lock()


@dataclass(frozen=True)
class Replica:
    """The reporting replica of the ledger, fed by one stream per topic.

    The streams are stateless and never read their own output: each batch is appended, and the tables'
    merge rules deduplicate redelivered rows. Every batch is also sent to the `sinks`, duplicates included.
    If `live_view` is set, that view is refreshed after each batch. If `run_no` is set, the offsets that
    this run consumes are recorded for `intake`.
    """

    warehouse: Warehouse
    sinks: Sequence[Sink] = ()
    clock: Clock = wall_clock
    live_view: str | None = None
    run_no: int | None = None

    def lines_job(self, records_df: DataFrame) -> StreamJob:
        """Build the job that replicates ledger lines."""

        def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
            self._store(
                LINES_TOPIC,
                batch_df,
                REPORTING_LINES,
                to_reporting_lines(batch_df),
                txn,
            )

        return StreamJob(
            REPORTING_LINES.name,
            self.warehouse,
            decode(records_df, LINES_TOPIC),
            write_batch,
            self._refresh_view,
        )

    def settled_job(self, records_df: DataFrame) -> StreamJob:
        """The stream that replicates settled transactions, stamped with the time of processing."""

        def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
            self._store(
                TRANSACTIONS_TOPIC,
                batch_df,
                SETTLED_TRANSACTIONS,
                settled_versions(batch_df, self.clock()),
                txn,
            )

        decoded_df = decode(records_df, TRANSACTIONS_TOPIC)
        return StreamJob(
            SETTLED_TRANSACTIONS.name,
            self.warehouse,
            decoded_df,
            write_batch,
            self._refresh_view,
        )

    def replicate(
        self,
        lines: DataFrame,
        transactions: DataFrame,
        trigger_interval: timedelta | None = None,
    ) -> None:
        """Create both tables if they do not exist, and run both replication streams concurrently."""
        with self.warehouse.transaction() as txn:
            txn.alter(REPORTING_LINES)
            txn.alter(SETTLED_TRANSACTIONS)
        run(
            self.lines_job(lines),
            self.settled_job(transactions),
            every=trigger_interval,
        )

    def publish_view(self, view_name: str = SETTLED_VIEW) -> DataFrame:
        """Register and return a temp view of all settled lines in the current table snapshots.

        Joining on read lets the streams advance independently and puts no limit on how long a hold takes to settle.
        The last column is `created_month` (e.g. 202609); filtering on it prunes partitions.
        """
        lines_df = self.warehouse.read(REPORTING_LINES, with_partition=True)
        # Any version of an id marks it as settled, so no merge is needed. A plain join allows predicate pushdown.
        settled_ids_df = self.warehouse.versions(SETTLED_TRANSACTIONS).selectExpr(
            "id AS transaction_id"
        )
        view_df = to_reporting_view(
            lines_df.join(settled_ids_df, "transaction_id", "semi"), BY_MONTH.name
        )
        view_df.createOrReplaceTempView(view_name)
        return view_df

    def intake(self) -> DataFrame:
        """Return the offsets consumed by the recorded runs."""
        return reduce(
            DataFrame.union,
            [
                self.warehouse.read(processed_offsets_table(topic.table))
                for topic in TOPICS
            ],
        )

    def _refresh_view(self) -> None:
        if self.live_view:
            with _VIEW_LOCK:
                self.publish_view(self.live_view)

    def _store(
        self,
        topic: Topic,
        batch_df: DataFrame,
        table: Table,
        output_df: DataFrame,
        txn: Transaction,
    ) -> None:
        for sink in self.sinks:
            sink(table.name, output_df.drop(*ARRIVAL_COLUMNS))
        txn.upsert(table, output_df)
        txn.upsert(get_quarantine_table(table), get_invalid_records(batch_df))
        if self.run_no is not None:
            txn.upsert(
                processed_offsets_table(topic.table),
                to_processed_offsets(batch_df, self.run_no),
            )


def mirror_job(records_df: DataFrame, warehouse: Warehouse) -> StreamJob:
    """Build a job that keeps each transaction's latest row, of any status, by commit order rather than arrival."""

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        txn.upsert(MIRRORED_TRANSACTIONS, usable(batch_df))
        txn.upsert(
            get_quarantine_table(MIRRORED_TRANSACTIONS), get_invalid_records(batch_df)
        )

    return StreamJob(
        MIRRORED_TRANSACTIONS.name,
        warehouse,
        decode(records_df, TRANSACTIONS_TOPIC, needs_lsn=True),
        write_batch,
    )
