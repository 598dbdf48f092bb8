"""Parse and profile provider responses, which are stored as raw JSON with varying schemas."""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from counterfoil.functions.deep_json import Number, load
from counterfoil.functions.json_paths import (
    DOCUMENT_COLUMN,
    integer_at,
    number_at,
    string_at,
    value_at,
    with_parsed_json,
)
from counterfoil.operators.core.versions import combine

# Candidate JSON paths for each field, in order of precedence.
_CODE_PATHS = (".code", ".data.code", ".error.code")
_PROVIDER_PATHS = (".provider", ".data.provider.name", ".attempts[0].provider")
_LATENCY_PATHS = (".latency_ms", ".attempts[0].latency_ms")

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    Number: "number",
    bool: "boolean",
}
_PROFILE_SCHEMA = pa.schema(
    {
        "json_path": pa.string(),
        "json_type": pa.string(),
        "documents": pa.int64(),
        "occurrences": pa.int64(),
    }
)


def extract_fields(keys: DataFrame) -> DataFrame:
    """Extract typed fields from each stored response, keeping the raw payload."""
    return with_parsed_json(
        keys.where("response_payload IS NOT NULL"), "response_payload"
    ).selectExpr(
        "key_value",
        f"{DOCUMENT_COLUMN} IS NOT NULL AS parsed",
        f"coalesce({', '.join(map(_extract_code_expr, _CODE_PATHS))}) AS code",
        f"coalesce({', '.join(map(string_at, _PROVIDER_PATHS))}) AS provider",
        f"coalesce({', '.join(map(number_at, _LATENCY_PATHS))}) AS latency_ms",
        f"array_size({value_at('.attempts', 'array<struct<>>')}) AS attempt_count",
        "response_payload",
    )


def profile_json_schema(keys: DataFrame) -> DataFrame:
    """Count the documents and total occurrences for each JSON path and type in the valid responses.

    Spark has no built-in function to traverse JSON of arbitrary depth, so each task traverses its own
    documents once and emits only partial counts.
    """
    payloads = keys.select("response_payload").dropna()
    partial_counts = payloads.mapInArrow(
        _profile_batches,
        "json_path string, json_type string, documents bigint, occurrences bigint",
    )
    return combine(partial_counts, documents="sum", occurrences="sum")


def _extract_code_expr(path: str) -> str:
    """Build a SQL expression that reads an integer or digit string at `path` as a 32-bit int, or null if it cannot."""
    digits = rf"regexp_substr({string_at(path)}, r'\A\d+\z')"
    return f"coalesce(try_cast({integer_at(path)} AS int), try_cast({digits} AS int))"


def _profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_counts, occurrences = Counter(), Counter()
        for payload, payload_count in Counter(batch[0].to_pylist()).items():
            try:
                document = load(payload)
            except ValueError:
                continue
            for path_and_type, count in Counter(_iter_path_types(document)).items():
                doc_counts[path_and_type] += payload_count
                occurrences[path_and_type] += payload_count * count
        # A field name may contain an escaped lone surrogate, which cannot be encoded as UTF-8.
        paths = [path.encode(errors="replace").decode() for path, _ in doc_counts]
        json_types = [json_type for _, json_type in doc_counts]
        yield pa.record_batch(
            [paths, json_types, list(doc_counts.values()), list(occurrences.values())],
            schema=_PROFILE_SCHEMA,
        )


def _iter_path_types(document: object) -> Iterator[tuple[str, str]]:
    """Yield the JSON path and type of every value in a document."""
    stack = [("$", document)]
    while stack:
        path, value = stack.pop()
        yield path, _JSON_TYPES.get(type(value), "null")
        if isinstance(value, dict):
            stack.extend((f"{path}.{name}", member) for name, member in value.items())
        elif isinstance(value, list):
            stack.extend((f"{path}[]", element) for element in value)
