"""Data quality checks on the CDC topics: completeness, latency and correctness."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, map_contains_key, when

from counterfoil import model
from counterfoil.functions.times import utc_date
from counterfoil.operators.changes.decoding import (
    decode,
    parse_envelopes,
    extract_row_fields,
    usable,
)
from counterfoil.operators.changes.replica import (
    first_arrivals,
    to_reporting_lines,
    settled_versions,
)
from counterfoil.operators.changes.topics import (
    ARRIVAL_COLUMNS,
    LINES_TOPIC,
    RECORD_KEY_COLUMNS,
    TOPICS,
    TRANSACTIONS_TOPIC,
)
from counterfoil.operators.core.percentiles import (
    OCCURRENCES_COLUMN,
    count_values,
    compute_percentiles,
)
from counterfoil.operators.core.slices import Slices
from counterfoil.operators.core.versions import keep_first
from counterfoil.sources.scratch import materialize

RECONCILIATION_STATUSES = ("matched", "differing", "missing", "extra")


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return each range of missing offsets between consecutive records in a topic partition."""
    slices = Slices.plan(records, ["topic", "partition_no"], "log_offset")
    return (
        slices.previous(
            records.select(*RECORD_KEY_COLUMNS, "logged_at").distinct(),
            "log_offset",
            "before",
        )
        .where("log_offset > before + 1")
        .selectExpr(
            "topic",
            "partition_no",
            "before + 1 AS first_missing",
            "log_offset - 1 AS last_missing",
            "log_offset - before - 1 AS missing",
            "logged_at AS resumed_at",
        )
    )


def compute_capture_lag(records: DataFrame) -> DataFrame:
    """Summarize the lag from source commit to broker arrival, in milliseconds, per topic and day."""
    delays = (
        parse_envelopes(records, "op string, source struct<ts_ms bigint>")
        .where("envelope.payload.op IN ('c', 'u', 'd')")
        .select(
            *RECORD_KEY_COLUMNS,
            utc_date("logged_at").alias("logged_on"),
            expr(
                "try_subtract(unix_millis(logged_at), envelope.payload.source.ts_ms) AS delay_ms"
            ),
        )
        .where("delay_ms IS NOT NULL")
        .distinct()
    )
    group_keys = ["topic", "logged_on"]
    counts = materialize(count_values(delays, group_keys, "delay_ms"))
    return compute_percentiles(
        counts,
        Slices.plan(counts, group_keys, "delay_ms"),
        {"p50_ms": 0.5, "p99_ms": 0.99},
        f"sum({OCCURRENCES_COLUMN}) AS records",
        f"sum(if(delay_ms < 1000, {OCCURRENCES_COLUMN}, 0)) AS sub_second",
        "max(delay_ms) AS max_ms",
    ).select(*group_keys, "records", "sub_second", "p50_ms", "p99_ms", "max_ms")


def detect_schema_drift(records: DataFrame) -> DataFrame:
    """Report each field observed on the topics, its frequency, and whether it is in the declared schema."""
    record_fields = extract_row_fields(
        records.where(col("topic").isin([topic.name for topic in TOPICS]))
    ).withColumn(
        "fields",
        expr(
            "transform(fields, f -> struct(f.key AS name, f.value IS NULL AS is_null))"
        ),
    )
    is_declared = coalesce(
        *[
            when(col("topic") == topic.name, col("field_name").isin(*topic.declared))
            for topic in TOPICS
        ]
    )
    # Count each record once, on its first field, to avoid a second pass for the topic total.
    return (
        record_fields.distinct()
        .selectExpr("topic", "logged_at", "posexplode_outer(fields) AS (place, field)")
        .groupBy("topic", expr("field.name AS field_name"))
        .agg(
            expr("count(*) AS present"),
            expr("count_if(field.is_null) AS null_values"),
            expr("count_if(coalesce(place, 0) = 0) AS records"),
            expr("min(logged_at) AS first_seen"),
            expr("max(logged_at) AS last_seen"),
        )
        .withColumns(
            {
                "absent": expr("sum(records) OVER (PARTITION BY topic) - present"),
                "declared": is_declared,
            }
        )
        .where("field_name IS NOT NULL")
        .select(
            "topic",
            "field_name",
            "declared",
            "present",
            "null_values",
            "absent",
            "first_seen",
            "last_seen",
        )
    )


def check_transaction_column_presence(records: DataFrame, column: str) -> DataFrame:
    """Return each transaction record's id, status and value for a new column, with a `has_column` presence flag."""
    record_fields = extract_row_fields(
        records.where(col("topic") == TRANSACTIONS_TOPIC.name)
    )
    return (
        record_fields.selectExpr(
            "partition_no", "log_offset", "map_from_entries(fields) AS fields"
        )
        .select(
            "partition_no",
            "log_offset",
            *[col("fields")[name].alias(name) for name in ("id", "status", column)],
            map_contains_key("fields", column).alias("has_column"),
        )
        .distinct()
    )


def find_invalid_transitions(records: DataFrame) -> DataFrame:
    """Return status transitions, evaluated in commit order, other than PENDING to SETTLED or FAILED."""
    version_key = [*model.ROW_KEY, "lsn"]
    valid_records = usable(decode(records, TRANSACTIONS_TOPIC, needs_lsn=True)).select(
        *version_key, "status", *ARRIVAL_COLUMNS
    )
    versions = materialize(
        keep_first(valid_records, version_key, ARRIVAL_COLUMNS).select(
            *version_key, "status"
        )
    )
    return (
        Slices.plan(versions, model.ROW_KEY, "lsn")
        .previous(versions, "status", "from_status")
        .where(
            "from_status != status AND NOT (from_status = 'PENDING' AND status IN ('SETTLED', 'FAILED'))"
        )
        .selectExpr(*version_key, "from_status", "status AS to_status")
    )


def incomplete_settlements(records: DataFrame) -> DataFrame:
    """The transactions that were settled on one topic before all their lines had arrived on the other.

    In between, the reporting view showed only part of such a payment.
    """
    settlements = settled_versions(decode(records, TRANSACTIONS_TOPIC)).groupBy(
        expr("id AS transaction_id")
    )
    lines = first_arrivals(
        to_reporting_lines(decode(records, LINES_TOPIC)).select(
            *model.ROW_KEY, "transaction_id", *ARRIVAL_COLUMNS
        )
    )
    return (
        lines.groupBy("transaction_id")
        .agg(expr("max(logged_at) AS complete_at"))
        .join(settlements.agg(expr("min(logged_at) AS settled_at")), "transaction_id")
        .where("complete_at > settled_at")
        .selectExpr(
            "transaction_id",
            "settled_at",
            "complete_at",
            "unix_millis(complete_at) - unix_millis(settled_at) AS incomplete_ms",
        )
    )


def reconcile_with_source(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Compare ledger lines with their topic, labeling each key on either side with one of `RECONCILIATION_STATUSES`."""
    content_expr = "struct(transaction_id, account_id, amount, currency)"
    replica = usable(decode(records, LINES_TOPIC)).selectExpr(
        *model.ROW_KEY, f"{content_expr} AS replica", *ARRIVAL_COLUMNS
    )
    source = lines.selectExpr(
        *model.ROW_KEY, f"{content_expr} AS source"
    ).dropDuplicates(list(model.ROW_KEY))
    return source.join(first_arrivals(replica), list(model.ROW_KEY), "full").selectExpr(
        *model.ROW_KEY,
        """CASE WHEN replica IS NULL THEN 'missing' WHEN source IS NULL THEN 'extra'
                WHEN source = replica THEN 'matched' ELSE 'differing' END AS verdict""",
    )
