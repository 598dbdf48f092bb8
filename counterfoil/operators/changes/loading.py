"""Load both topics in one batch, parsing each record only once."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from counterfoil.operators.changes.decoding import (
    QUARANTINED_RECORD,
    decode,
    get_invalid_records,
)
from counterfoil.operators.changes.topics import TOPICS, Topic
from counterfoil.sources.layout import Partitioning, Table
from counterfoil.sources.warehouse import Warehouse

_BY_VALIDITY = Partitioning(
    "verdict", "if(reason IS NULL, 'usable', 'quarantine')", few=True
)


class LoadedTopics(NamedTuple):
    """Each topic's valid decoded records and both topics' quarantined records, as written to the warehouse."""

    lines: DataFrame
    transactions: DataFrame
    quarantine: DataFrame


def decoded_table(topic: Topic) -> Table:
    """Define a topic's decoded table, partitioned into `usable` (typed rows) and `quarantine` (raw bytes, reasons)."""
    columns = topic.columns | {"lsn": "bigint"} | QUARANTINED_RECORD
    return Table(f"decoded_{topic.table}", columns, _BY_VALIDITY)


def load_topics(records: DataFrame, warehouse: Warehouse) -> LoadedTopics:
    """Decode the records and overwrite both topics' decoded tables."""
    tables = [decoded_table(topic) for topic in TOPICS]
    with warehouse.transaction() as txn:
        for topic, table in zip(TOPICS, tables, strict=True):
            txn.replace(table, decode(records, topic).distinct())
    lines, transactions = (warehouse.read(table, ["usable"]) for table in tables)
    invalid_lines, invalid_transactions = (
        get_invalid_records(warehouse.read(table, ["quarantine"])) for table in tables
    )
    return LoadedTopics(lines, transactions, invalid_lines.union(invalid_transactions))
