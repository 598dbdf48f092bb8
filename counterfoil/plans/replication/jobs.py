"""Jobs that publish ledger CDC records, replicate them to reporting tables, and validate the replica."""

import dataclasses
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from counterfoil import model
from counterfoil.operators.changes import inspection, publishing
from counterfoil.operators.changes.decoding import decode
from counterfoil.operators.changes.loading import load_topics
from counterfoil.operators.changes.offsets import (
    to_processed_offsets,
    processed_offsets_table,
    filter_unprocessed,
    summarize_processed_offsets,
)
from counterfoil.operators.changes.repair import repair_months
from counterfoil.operators.changes.replica import (
    REPORTING_LINES,
    SETTLED_TRANSACTIONS,
    SETTLED_VERSIONS,
    settled_versions,
)
from counterfoil.operators.changes.topics import (
    ARRIVAL_COLUMNS,
    LINES_TOPIC,
    TRANSACTIONS_TOPIC,
)
from counterfoil.operators.reporting import SETTLED_VIEW, compute_monthly_totals
from counterfoil.sources.connectors import console_sink, kafka_sink
from counterfoil.sources.extract import read_table, read_tables, stream_table
from counterfoil.sources.inbox import Inbox
from counterfoil.sources.layout import BY_MONTH, BY_YEAR, Partitioning, Table
from counterfoil.sources.scratch import materialize
from counterfoil.sources.warehouse import Warehouse
from counterfoil.streaming.replication import MIRRORED_TRANSACTIONS, Replica, mirror_job
from counterfoil.streaming.routing import ROUTED_CHANGES, routing_job
from counterfoil.streaming.runner import run, running

STOPPED_AT = datetime(2026, 9, 15, tzinfo=UTC)
SECOND_CUTOFF = datetime(2026, 10, 15, tzinfo=UTC)

PUBLISHED_RECORDS = Table(
    "published_records",
    {
        "topic": "string",
        "op": "string",
        "lsn": "bigint",
        "id": "string",
        "created_at": "timestamp",
        "status": "string",
        "amount": "string",
        "msg_value": "string",
        "msg_key": "string",
        "partition_no": "int",
    },
    Partitioning("topic_name", "topic", few=True),
)
MERGED_TRANSACTIONS = Table(
    "merged_transactions", model.TRANSACTION | {"last_lsn": "bigint"}, BY_YEAR
)
REPLICA_BREAKS = Table(
    "replica_breaks", {"id": "string", "created_at": "timestamp", "verdict": "string"}
)
VIEW_TOTALS = Table(
    "view_totals",
    {
        "delivery_no": "int",
        "created_month": "int",
        "currency": "string",
        "line_count": "bigint",
        "net_amount": model.TOTAL_TYPE,
        "credit_amount": model.TOTAL_TYPE,
    },
    Partitioning("delivery", "delivery_no", few=True),
)


def replicate_to_reporting_view(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run both replication streams concurrently, then publish the settled lines view over their tables."""
    replica = Replica(Warehouse(spark, work_dir))
    records = stream_table(spark, data_dir, "change_records")
    replica.replicate(lines=records, transactions=records)
    return replica.publish_view().drop(BY_MONTH.name)


def stream_ledger_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate ledger lines to the monthly reporting table, deduplicating them without dropping late data."""
    replica = Replica(Warehouse(spark, work_dir), sinks=[console_sink])
    run(replica.lines_job(stream_table(spark, data_dir, "change_records")))
    return replica.warehouse.read(REPORTING_LINES).drop(*ARRIVAL_COLUMNS)


def stream_settled_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate settled transactions into a reporting table in which the latest version wins."""
    replica = Replica(Warehouse(spark, work_dir), sinks=[console_sink])
    run(replica.settled_job(stream_table(spark, data_dir, "change_records")))
    return replica.warehouse.read(SETTLED_TRANSACTIONS).drop(*ARRIVAL_COLUMNS)


def resume_replication(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    stopped_at: datetime = STOPPED_AT,
) -> DataFrame:
    """Simulate a restart of both streams at `stopped_at` and summarize the offsets processed by each run.

    The second run receives all unprocessed offsets. Later restarts do the same and count as part of the second run.
    """
    warehouse = Warehouse(spark, work_dir)
    records = read_table(spark, data_dir, "change_records").where(
        col("topic").isin(LINES_TOPIC.name, TRANSACTIONS_TOPIC.name)
    )
    inbox = Inbox(spark, warehouse.folder.path("change_inbox"), model.CHANGE_RECORD)
    if len(inbox.deliveries()) <= 1:
        inbox.deliver("before-stop", records.where(col("logged_at") < stopped_at))
        Replica(warehouse, run_no=1).replicate(
            lines=inbox.stream(), transactions=inbox.stream()
        )
    resumed_replica = Replica(warehouse, run_no=2)
    inbox.deliver(
        f"restart-{len(inbox.deliveries())}",
        filter_unprocessed(records, resumed_replica.intake()),
    )
    resumed_replica.replicate(lines=inbox.stream(), transactions=inbox.stream())
    return summarize_processed_offsets(resumed_replica.intake())


def bootstrap_replica(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Bootstrap the replica from a snapshot of an existing ledger, then restart to apply incremental changes."""
    replica = Replica(Warehouse(spark, work_dir))
    inbox = Inbox(
        spark, replica.warehouse.folder.path("change_inbox"), model.CHANGE_RECORD
    )
    snapshot, log_changes = _read_snapshot_and_log(spark, data_dir)
    publishing.deliver(inbox, "snapshot", snapshot)
    replica.replicate(lines=inbox.stream(), transactions=inbox.stream())
    publishing.publish_log(inbox, log_changes)
    replica.replicate(lines=inbox.stream(), transactions=inbox.stream())
    return replica.publish_view().drop(BY_MONTH.name)


def follow_reporting_view(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    first_cut: datetime = STOPPED_AT,
    second_cut: datetime = SECOND_CUTOFF,
) -> DataFrame:
    """Send three input batches to the running streams and record the live view's monthly totals after each.

    The third batch contains all unprocessed records, so a rerun counts any new records toward it.
    """
    replica = Replica(Warehouse(spark, work_dir), live_view=SETTLED_VIEW, run_no=1)
    records = read_table(spark, data_dir, "change_records").where(
        col("topic").isin(LINES_TOPIC.name, TRANSACTIONS_TOPIC.name)
    )
    inbox = Inbox(
        spark, replica.warehouse.folder.path("change_inbox"), model.CHANGE_RECORD
    )
    logged_at = col("logged_at")
    inbox.deliver("first", records.where(logged_at < first_cut))
    replica.publish_view()
    jobs = replica.lines_job(inbox.stream()), replica.settled_job(inbox.stream())
    with running(*jobs, every=timedelta(milliseconds=100)) as queries:

        def write_view_totals(delivery_no: int) -> None:
            for query in queries:
                query.processAllAvailable()
            totals = compute_monthly_totals(spark.table(SETTLED_VIEW)).withColumn(
                "delivery_no", lit(delivery_no)
            )
            with replica.warehouse.transaction() as txn:
                txn.replace(VIEW_TOTALS, totals, [delivery_no])

        if len(inbox.deliveries()) == 1:
            write_view_totals(1)
            inbox.deliver(
                "second",
                records.where((logged_at >= first_cut) & (logged_at < second_cut)),
            )
        if len(inbox.deliveries()) == 2:
            write_view_totals(2)
        inbox.deliver(
            f"rest-{len(inbox.deliveries())}",
            filter_unprocessed(records, replica.intake()),
        )
        write_view_totals(3)
    return replica.warehouse.read(VIEW_TOTALS)


def repair_replica(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replicate, repair the reporting tables from the ledger, and return the settled totals before and after."""
    replica = Replica(Warehouse(spark, work_dir))
    records = stream_table(spark, data_dir, "change_records")
    replica.replicate(lines=records, transactions=records)
    join_keys = ["account_id", "currency", BY_MONTH.name]

    def compute_totals(suffix: str) -> DataFrame:
        monthly_totals = compute_monthly_totals(replica.publish_view(), "account_id")
        return monthly_totals.selectExpr(
            *join_keys, f"line_count AS lines_{suffix}", f"net_amount AS net_{suffix}"
        )

    # Data files are immutable, so this DataFrame still reads the pre-repair snapshot when evaluated later.
    totals_before = compute_totals("before")
    ledger = read_tables(spark, data_dir, "ledger_transactions", "ledger_lines")
    repair_months(replica.warehouse, *ledger, now=replica.clock())
    measures = [
        f"coalesce({name}, 0) AS {name}"
        for name in ("lines_before", "lines_after", "net_before", "net_after")
    ]
    return totals_before.join(compute_totals("after"), join_keys, "full").selectExpr(
        *join_keys, *measures
    )


def stream_transaction_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Mirror every transaction's current state by upserting its change stream into a table."""
    warehouse = Warehouse(spark, work_dir)
    run(mirror_job(stream_table(spark, data_dir, "change_records"), warehouse))
    value_columns = [name for name in model.TRANSACTION if name not in model.ROW_KEY]
    return warehouse.read(MIRRORED_TRANSACTIONS).select(
        *model.ROW_KEY, *value_columns, "lsn"
    )


def route_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    brokers: str | None = None,
) -> DataFrame:
    """Route the WAL stream to the two CDC topics, also publishing to Kafka if `brokers` is set."""
    warehouse = Warehouse(spark, work_dir)
    run(
        routing_job(
            stream_table(spark, data_dir, "wal_changes"),
            warehouse,
            [kafka_sink(brokers)] if brokers else [],
        )
    )
    routed = warehouse.read(ROUTED_CHANGES)
    return routed.select(
        "lsn", "topic", "partition_no", "op", "row_data.id", "row_data.created_at"
    )


def publish_snapshot_then_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    records_dir: str | None = None,
) -> DataFrame:
    """Initialize CDC by publishing existing rows as snapshot read events, followed by the subsequent WAL changes.

    Each topic's directories are listed in that order and the changes are sorted by LSN. This preserves
    per-key ordering without sorting the much larger snapshot.

    If `records_dir` is set, new records are also appended to its `change_records` table for the replication jobs.
    """
    snapshot, log_changes = _read_snapshot_and_log(spark, data_dir)
    if records_dir:
        inbox = Inbox(
            spark, f"{records_dir}/change_records.parquet", model.CHANGE_RECORD
        )
        publishing.deliver(inbox, "snapshot", snapshot)
        publishing.publish_log(inbox, log_changes)
    snapshot_records, log_records = (
        publishing.encode(changes).select("*", "row_data.*")
        for changes in (snapshot, log_changes)
    )
    warehouse = Warehouse(spark, work_dir)
    with warehouse.transaction() as txn:
        txn.replace(PUBLISHED_RECORDS, snapshot_records)
        txn.append(
            dataclasses.replace(PUBLISHED_RECORDS, sort_by=("lsn",)), log_records
        )
    return warehouse.read(PUBLISHED_RECORDS).drop("msg_key", "partition_no")


def merge_log_into_snapshot(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Bring the extracted transactions up to date with the logged inserts, updates and deletes."""
    merged = publishing.merge_change_log(
        *read_tables(spark, data_dir, "ledger_transactions", "wal_changes")
    )
    return Warehouse(spark, work_dir).overwrite(MERGED_TRANSACTIONS, merged)


def quarantine_change_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load both topics into typed tables and return the quarantined records with their rejection reasons."""
    loaded = load_topics(
        read_table(spark, data_dir, "change_records"), Warehouse(spark, work_dir)
    )
    return loaded.quarantine.select("topic", "partition_no", "log_offset", "reason")


def compact_settled_versions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append new settled versions to monthly partitions, then compact each partition to the latest version per id."""
    warehouse = Warehouse(spark, work_dir)
    offsets_table = processed_offsets_table(SETTLED_VERSIONS.name)
    records = read_table(spark, data_dir, "change_records").where(
        col("topic") == TRANSACTIONS_TOPIC.name
    )
    with warehouse.transaction() as txn:
        unprocessed = filter_unprocessed(records, warehouse.read(offsets_table))
        versions = settled_versions(decode(unprocessed, TRANSACTIONS_TOPIC))
        txn.append(SETTLED_VERSIONS, versions.distinct().withColumn("versions", lit(1)))
        txn.upsert(offsets_table, to_processed_offsets(unprocessed, warehouse.version))
    warehouse.compact(SETTLED_VERSIONS)
    return warehouse.read(SETTLED_VERSIONS).select(
        "id", BY_MONTH.value(), "created_at", "updated_at", "versions"
    )


def replica_reconciliation(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count matched, altered, missing and extra replica lines per month, and store the reconciliation breaks."""
    reconciled = inspection.reconcile_with_source(
        *read_tables(spark, data_dir, "change_records", "ledger_lines")
    )
    # Null out the keys of matched rows so the materialized comparison stays small for a healthy replica.
    break_keys = [
        expr(f"if(verdict = 'matched', NULL, {name}) AS {name}")
        for name in model.ROW_KEY
    ]
    comparison = materialize(
        reconciled.select(BY_MONTH.value(), "verdict", *break_keys)
    )
    with Warehouse(spark, work_dir).transaction() as txn:
        txn.replace(REPLICA_BREAKS, comparison.where("verdict != 'matched'"))
    status_counts = [
        expr(f"count_if(verdict = '{status}') AS {status}")
        for status in inspection.RECONCILIATION_STATUSES
    ]
    return comparison.groupBy(BY_MONTH.name).agg(*status_counts)


def lost_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offset gaps that the streams silently skip because `failOnDataLoss` is disabled."""
    return inspection.find_offset_gaps(read_table(spark, data_dir, "change_records"))


def capture_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily CDC lag from database commit to broker against the sub-second target."""
    return inspection.compute_capture_lag(read_table(spark, data_dir, "change_records"))


def status_transition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid status transitions on the topic. Only pending transactions may move to a terminal status."""
    return inspection.find_invalid_transitions(
        read_table(spark, data_dir, "change_records")
    )


def incomplete_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that were temporarily incomplete in the reporting view because one topic lagged the other."""
    return inspection.incomplete_settlements(
        read_table(spark, data_dir, "change_records")
    )


def _read_snapshot_and_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    transactions, lines, wal_changes = read_tables(
        spark, data_dir, "ledger_transactions", "ledger_lines", "wal_changes"
    )
    snapshot = publishing.snapshot(transactions, TRANSACTIONS_TOPIC).union(
        publishing.snapshot(lines, LINES_TOPIC)
    )
    return snapshot, publishing.route_log_to_topics(wal_changes).distinct()
