"""Route the database change log to topics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from counterfoil.model import LOG_CHANGE
from counterfoil.operators.changes.publishing import (
    encode,
    assign_topic_partition,
    route_log_to_topics,
)
from counterfoil.operators.core.versions import drop_copies
from counterfoil.sources.connectors import Sink
from counterfoil.sources.layout import Partitioning, Table
from counterfoil.sources.warehouse import Transaction, Warehouse
from counterfoil.streaming.runner import StreamJob

ROUTED_CHANGES = Table(
    "topics",
    {
        "lsn": "bigint",
        "topic": "string",
        "partition_no": "int",
        "op": "string",
        "row_data": LOG_CHANGE["row_data"],
    },
    Partitioning("topic_partition", "concat(topic, '-', partition_no)"),
    sort_by=("lsn",),
    merge=drop_copies,
)


def routing_job(
    log_df: DataFrame, warehouse: Warehouse, sinks: Sequence[Sink] = ()
) -> StreamJob:
    """Build a job that stores the change events of published tables by topic and partition, in commit order.

    The `sinks` receive the same changes as JSON records, ordered within each message key.
    """

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        for sink in sinks:
            sink(
                ROUTED_CHANGES.name,
                encode(batch_df.distinct())
                .repartition("msg_key")
                .sortWithinPartitions("lsn"),
            )
        txn.upsert(ROUTED_CHANGES, batch_df)

    return StreamJob(
        ROUTED_CHANGES.name,
        warehouse,
        route_log_to_topics(log_df).select("*", assign_topic_partition()),
        write_batch,
    )
