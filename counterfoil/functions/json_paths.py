"""Strict schemaless JSON parsing: parse once into `DOCUMENT_COLUMN`, then extract values by path.

This is slower than `json_text`, but distinguishes strings from numbers. The accessors return SQL
expressions and take paths like `.data.code` or `.attempts[0]`.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from counterfoil.functions.deep_json import dump, load
from counterfoil.functions.json_text import (
    SENTINEL_JSON,
    SENTINEL_TOKEN,
    with_column_evaluated_once,
)

DOCUMENT_COLUMN = "document"


def with_parsed_json(df: DataFrame, text: str, max_path_depth: int = 32) -> DataFrame:
    """Parse the text into `DOCUMENT_COLUMN`, which is null unless the text is exactly one JSON value.

    Spark rejects some valid JSON: duplicate keys, deep nesting and very long numbers. Rejected input falls
    back to a Python parser, which normalizes valid JSON down to `max_path_depth`.
    """

    @arrow_udf("string")
    def normalize_json_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _normalize_json(raw_json, max_path_depth + 1)
                for raw_json in texts.to_pylist()
            ],
            pa.string(),
        )

    parsed = with_column_evaluated_once(
        df, "frame", f"try_parse_json(concat('[', {text}, ',{SENTINEL_JSON}]'))"
    )
    has_sentinel = (
        f"try_variant_get(frame, '$[1].end_of_text', 'string') = '{SENTINEL_TOKEN}'"
    )
    parsed = parsed.withColumn(
        "restated", normalize_json_udf(expr(f"if({has_sentinel}, NULL, {text})"))
    )
    return with_column_evaluated_once(
        parsed, DOCUMENT_COLUMN, f"if({has_sentinel}, frame, try_parse_json(restated))"
    ).drop("frame", "restated")


def value_at(path: str, sql_type: str) -> str:
    """Extract the value cast to `sql_type`, or null. Casting a non-string value to string returns its JSON text."""
    return f"try_variant_get({DOCUMENT_COLUMN}, '$[0]{path}', '{sql_type}')"


def string_at(path: str) -> str:
    """Extract the value if it is a JSON string, otherwise null."""
    return f"if({_type_at(path)} = 'STRING', {value_at(path, 'string')}, NULL)"


def integer_at(path: str) -> str:
    """Extract the value if it is a JSON integer that fits in 64 bits, otherwise null."""
    return f"if({_type_at(path)} = 'BIGINT', {value_at(path, 'bigint')}, NULL)"


def number_at(path: str) -> str:
    """Extract the value as a double if it is any JSON number, otherwise null."""
    is_number = (
        f"substring_index({_type_at(path)}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
    )
    return f"if({is_number}, {value_at(path, 'double')}, NULL)"


def _type_at(path: str) -> str:
    return f"schema_of_variant({value_at(path, 'variant')})"


def _normalize_json(text: str | None, depth: int) -> str | None:
    try:
        return None if text is None else f"[{dump(load(text), depth)}]"
    except ValueError:
        return None
