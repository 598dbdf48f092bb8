"""Convert table rows and the database change log into CDC records.

A change event has a `topic`, an `op` (r = snapshot read, c = create, u = update, d = delete), an `lsn` and `row_data`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, to_json, when

from counterfoil import model
from counterfoil.operators.changes.topics import (
    PUBLISHED_SCHEMA,
    TOPICS,
    TOPIC_PARTITIONS,
    TRANSACTIONS_TOPIC,
    Topic,
)
from counterfoil.operators.core.versions import keep_last
from counterfoil.sources.inbox import Inbox

# Schema of `row_data`: the columns of both published tables, in the change log's field order.
_ROW_FIELDS = {
    name: data_type
    for name, data_type in (model.TRANSACTION | model.LINE).items()
    if name != "created_at"
} | {"created_at": "timestamp"}

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def route_log_to_topics(
    change_log: DataFrame, topics: tuple[Topic, ...] = TOPICS
) -> DataFrame:
    """Route changes on published tables to their topics. Yearly partitions map to their parent table's topic."""
    topic_name = coalesce(
        *[
            when(col("table_name").rlike(rf"\A{topic.table}(_\d{{4}})?\z"), topic.name)
            for topic in topics
        ]
    )
    published = change_log.where(col("schema_name") == PUBLISHED_SCHEMA)
    return published.select(topic_name.alias("topic"), "op", "lsn", "row_data").where(
        "topic IS NOT NULL"
    )


def to_change_events(
    df: DataFrame, topic: Topic, op: str, lsn: str = "NULL"
) -> DataFrame:
    """Convert each row of a published table to a change event of type `op`; `lsn` names the ordering column."""
    fields = [
        name if name in topic.columns else f"cast(NULL AS {data_type}) AS {name}"
        for name, data_type in _ROW_FIELDS.items()
    ]
    return df.select(
        lit(topic.name).alias("topic"),
        lit(op).alias("op"),
        expr(f"cast({lsn} AS bigint) AS lsn"),
        expr(f"struct({', '.join(fields)}) AS row_data"),
    )


def snapshot(table: DataFrame, topic: Topic) -> DataFrame:
    """Return a snapshot read event for each distinct row."""
    return to_change_events(table.distinct(), topic, "r")


def assign_topic_partition(num_partitions: int = TOPIC_PARTITIONS) -> Column:
    """Hash the row key to a topic partition, so all changes to a row share a partition and stay in order."""
    return expr(
        f"int(pmod(xxhash64(row_data.id, row_data.created_at), {num_partitions})) AS partition_no"
    )


def encode(changes: DataFrame) -> DataFrame:
    """Add each change's `partition_no` and its JSON `msg_key` and `msg_value`.

    Amounts are serialized as strings so that consumers do not parse them as floating-point numbers.
    """
    value = coalesce(
        *[when(col("topic") == topic.name, _build_envelope(topic)) for topic in TOPICS]
    )
    key = to_json(
        expr("struct(struct(row_data.id, row_data.created_at) AS payload)"),
        _JSON_OPTIONS,
    )
    return changes.select(
        "*", assign_topic_partition(), key.alias("msg_key"), value.alias("msg_value")
    )


def deliver(inbox: Inbox, delivery_name: str, changes: DataFrame) -> None:
    """Idempotently append changes to file-backed topics. New offsets exceed all earlier ones but are not contiguous.

    Partitioning by id alone preserves order even when a replica truncates different timestamps to the same value.
    """
    if delivery_name in inbox.deliveries():
        return
    (first_offset,) = (
        inbox.read().selectExpr("coalesce(max(log_offset) + 1, 0)").first()
    )
    records = encode(changes).selectExpr(
        "topic",
        f"int(pmod(xxhash64(row_data.id), {TOPIC_PARTITIONS})) AS partition_no",
        f"{first_offset} + monotonically_increasing_id() AS log_offset",
        "current_timestamp() AS logged_at",
        "binary(msg_key) AS msg_key",
        "binary(msg_value) AS msg_value",
    )
    inbox.deliver(delivery_name, records)


def publish_log(inbox: Inbox, changes: DataFrame) -> None:
    """Publish the changes after the last published LSN, in LSN order."""
    prefix = "log-until-"
    if published_lsns := [
        int(name.removeprefix(prefix))
        for name in inbox.deliveries()
        if name.startswith(prefix)
    ]:
        changes = changes.where(col("lsn") > max(published_lsns))
    if (max_lsn := changes.agg(F.max("lsn")).first()[0]) is not None:
        deliver(inbox, f"{prefix}{max_lsn}", changes.orderBy("lsn"))


def merge_change_log(transactions: DataFrame, change_log: DataFrame) -> DataFrame:
    """The transactions after the log's inserts, updates and deletes, each with the `last_lsn` that set it.

    A stored row is just a change older than all others, so one aggregation does the whole merge.
    """
    fields = [f"row_data.{name}" for name in model.TRANSACTION]
    changes = route_log_to_topics(change_log, (TRANSACTIONS_TOPIC,)).where(
        "op IN ('c', 'u', 'd')"
    )
    changes = changes.selectExpr(
        *fields, "lsn AS last_lsn", "op = 'd' AS deleted"
    ).dropna(subset=model.ROW_KEY)
    versions = changes.unionByName(
        transactions.select(*model.TRANSACTION), allowMissingColumns=True
    )
    return (
        keep_last(versions, model.ROW_KEY, ["last_lsn"])
        .where("deleted IS NOT TRUE")
        .drop("deleted")
    )


def _build_envelope(topic: Topic) -> Column:
    fields = [
        (
            f"row_data.{name}"
            if data_type == "timestamp"
            else f"string(row_data.{name}) AS {name}"
        )
        for name, data_type in topic.columns.items()
    ]
    payload = f"""struct(
        if(op = 'd', NULL, struct({', '.join(fields)})) AS after,
        op,
        struct('{PUBLISHED_SCHEMA}' AS schema, '{topic.table}' AS table, lsn) AS source)"""
    return to_json(expr(f"struct({payload} AS payload)"), _JSON_OPTIONS)
