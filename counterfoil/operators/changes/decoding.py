"""Decode raw CDC records into typed rows or rejection reasons. Supports batch and streaming DataFrames.

A record's value is a JSON envelope whose `payload.after` is the new row, with every field encoded as a string.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from counterfoil import model
from counterfoil.functions.json_text import (
    deduplicate_map_entries,
    quote_numbers,
    with_json_object,
    with_column_evaluated_once,
)
from counterfoil.functions.parsing import parse_amount, parse_timestamp
from counterfoil.operators.changes.topics import RECORD_KEY_COLUMNS, Topic

QUARANTINED_RECORD = model.CHANGE_RECORD | {"reason": "string"}

_MESSAGE_TEXT_EXPR = "try_validate_utf8(cast(msg_value AS string))"
_AFTER_IMAGE_PATH = "envelope.payload.after"


def parse_envelopes(
    records: DataFrame, payload_fields: str, json_expr: str = _MESSAGE_TEXT_EXPR
) -> DataFrame:
    """Add an `envelope` column with the given `payload` fields, or null if the value is not a JSON object."""
    return with_json_object(
        records, "envelope", json_expr, f"payload struct<{payload_fields}>"
    )


def decode(records: DataFrame, topic: Topic, needs_lsn: bool = False) -> DataFrame:
    """Decode one topic's records into typed rows with an `lsn` and, for invalid records, a rejection `reason`.

    Only invalid records retain their raw bytes, so the result is about the size of the rows themselves.
    """
    row_ddl = model.to_ddl(dict.fromkeys(topic.columns, "string"))
    parsed = parse_envelopes(
        records.where(col("topic") == topic.name),
        f"after struct<{row_ddl}>, source struct<lsn bigint>",
        quote_numbers(_MESSAGE_TEXT_EXPR, topic.columns),
    )
    typed_fields = ", ".join(
        f"{_cast_field(name, data_type)} AS {name}"
        for name, data_type in topic.columns.items()
    )
    validated = with_column_evaluated_once(
        parsed, "typed", f"struct({typed_fields})"
    ).withColumn("reason", _rejection_reason(topic, needs_lsn))
    return validated.selectExpr(
        *RECORD_KEY_COLUMNS,
        "logged_at",
        "typed.*",
        "envelope.payload.source.lsn",
        "reason",
        "if(reason IS NULL, NULL, msg_key) AS msg_key",
        "if(reason IS NULL, NULL, msg_value) AS msg_value",
    )


def usable(decoded: DataFrame) -> DataFrame:
    """Return the decoded records that passed validation."""
    return decoded.where("reason IS NULL").drop("reason", "msg_key", "msg_value")


def get_invalid_records(decoded: DataFrame) -> DataFrame:
    """Return the invalid records in their raw form, with the rejection reason."""
    return decoded.where("reason IS NOT NULL").select(*QUARANTINED_RECORD)


def extract_row_fields(records: DataFrame) -> DataFrame:
    """Extract all `fields`, including unknown ones, as string key-value entries from records with an after image."""
    parsed = parse_envelopes(records, "after map<string, string>").where(
        f"{_AFTER_IMAGE_PATH} IS NOT NULL"
    )
    return parsed.select(
        *RECORD_KEY_COLUMNS,
        "logged_at",
        deduplicate_map_entries(_AFTER_IMAGE_PATH).alias("fields"),
    )


def _cast_field(name: str, data_type: str) -> str:
    field_path = f"{_AFTER_IMAGE_PATH}.{name}"
    if data_type == "timestamp":
        return parse_timestamp(field_path)
    return parse_amount(field_path) if data_type == model.AMOUNT else field_path


def _rejection_reason(topic: Topic, needs_lsn: bool) -> Column:
    missing_field_expr = " OR ".join(
        f"{_AFTER_IMAGE_PATH}.{name} IS NULL" for name in topic.required
    )
    bad_amount_expr = "typed.amount IS NULL" if "amount" in topic.columns else "false"
    return expr(
        f"""CASE WHEN msg_value IS NULL THEN 'TOMBSTONE'
                 WHEN envelope IS NULL THEN 'BAD_JSON'
                 WHEN {_AFTER_IMAGE_PATH} IS NULL THEN 'NO_ROW'
                 WHEN {missing_field_expr} THEN 'MISSING_FIELD'
                 WHEN {bad_amount_expr} THEN 'BAD_AMOUNT'
                 WHEN typed.created_at IS NULL THEN 'BAD_TIME'
                 WHEN {needs_lsn} AND envelope.payload.source.lsn IS NULL THEN 'NO_LSN' END"""
    )
