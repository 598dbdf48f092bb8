"""Sources and sinks for external systems. Their Spark connectors are not bundled and must be on the classpath."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

# Callback that receives a table name and the rows a micro-batch adds to that table.
Sink = Callable[[str, DataFrame], None]


def build_kafka_options(
    brokers: str, topics: Sequence[str], max_offsets_per_trigger: int = 50_000_000
) -> dict[str, str]:
    """Build Kafka source options that start at the earliest offset, limit batch size and tolerate data loss."""
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": str(max_offsets_per_trigger),
        # Topics have few partitions, so split each across several tasks to increase parallelism.
        "maxRecordsPerPartition": "500000",
    }


def read_kafka(spark: SparkSession, brokers: str, *topics: str) -> DataFrame:
    """Read change records from Kafka as a stream."""
    return from_kafka(
        spark.readStream.format("kafka")
        .options(**build_kafka_options(brokers, topics))
        .load()
    )


def from_kafka(messages: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the change record schema."""
    return messages.selectExpr(
        "topic",
        "partition AS partition_no",
        "offset AS log_offset",
        "timestamp AS logged_at",
        "key AS msg_key",
        "value AS msg_value",
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Map encoded change records to the schema that Spark's Kafka sink expects."""
    return records.selectExpr(
        "topic", "partition_no AS partition", "msg_key AS key", "msg_value AS value"
    )


def console_sink(table: str, rows: DataFrame) -> None:
    """Print the first rows of a batch without truncating values."""
    print(f"Batch for {table}")
    rows.show(truncate=False)


def kafka_sink(brokers: str) -> Sink:
    """Return an at-least-once sink that writes each encoded change record to its topic and partition."""

    def write_batch(_: str, records: DataFrame) -> None:
        to_kafka(records).write.format("kafka").option(
            "kafka.bootstrap.servers", brokers
        ).save()

    return write_batch


def format_sink(format_name: str, options: Mapping[str, str]) -> Sink:
    """Return a sink that appends to any Spark data source, replacing `{table}` in option values with the table name.

    The sink writes outside the warehouse transaction, so it may receive a duplicate batch after a crash.
    """

    def write_batch(table: str, rows: DataFrame) -> None:
        resolved_options = {
            name: value.replace("{table}", table) for name, value in options.items()
        }
        rows.write.format(format_name).options(**resolved_options).mode("append").save()

    return write_batch
