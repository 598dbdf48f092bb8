"""Strict parsing of JSON objects with a known schema.

Spark's parsers are lenient: by default they accept single quotes and NaN, and they always ignore
trailing content after the first value. To detect trailing content, the input is wrapped in a
two-element array with a sentinel as the second element. The parser reaches the sentinel only if the
input is exactly one complete value.
"""

from collections.abc import Iterable
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Randomly generated per process so that input data cannot spoof the sentinel.
SENTINEL_TOKEN = token_hex(8)
SENTINEL_JSON = f'{{"end_of_text":"{SENTINEL_TOKEN}"}}'

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'fault')"""


def with_column_evaluated_once(df: DataFrame, name: str, expr: str) -> DataFrame:
    """Add a column that is evaluated once instead of being inlined into every filter that references it."""
    return df.selectExpr("*", f"explode(array({expr})) AS {name}")


def with_json_object(df: DataFrame, name: str, text: str, fields: str) -> DataFrame:
    """Parse the given `fields` into a struct column, which is null unless the text is exactly one JSON object.

    A field with the wrong type becomes null without affecting the others. Spark reports type mismatches and
    syntax errors the same way, so only rows with an error are parsed a second time to distinguish the two.
    """
    parsed = with_column_evaluated_once(
        df, "frame", _parse_with_sentinel(text, f"struct<{fields}, end_of_text string>")
    )
    is_error_free = f"frame.fault IS NULL AND size(frame.items) = 2 AND get(frame.items, 1).end_of_text = '{SENTINEL_TOKEN}'"
    is_well_formed = f"slice({_parse_with_sentinel(text, 'string')}.items, 2, 2) = array('{SENTINEL_JSON}')"
    is_valid = (
        f"CASE WHEN {is_error_free} THEN true WHEN {is_well_formed} THEN true END"
    )
    return with_column_evaluated_once(
        parsed, name, f"if({is_valid}, get(frame.items, 0), NULL)"
    ).drop("frame")


def quote_numbers(text: str, field_names: Iterable[str]) -> str:
    """Rewrite JSON text so that numeric values of the given fields become strings.

    Spark converts numbers to strings via a double, which turns 1.50 into 1.5 and loses precision on amounts.
    """
    key_pattern = rf'("(?:{"|".join(field_names)})"\s*+:\s*+)'
    number_pattern = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,}])"
    return f"""regexp_replace({text}, r'{key_pattern}{number_pattern}', '$1"$2"')"""


def deduplicate_map_entries(map_expr: str) -> Column:
    """Return the entries of a JSON object parsed as a map, keeping the last value for each duplicate key."""
    keys = f"map_keys({map_expr})"
    is_last = f"NOT array_contains(slice({keys}, i + 2, size({keys})), entry.key)"
    return F.expr(
        f"""if(size(array_distinct({keys})) = size({keys}), map_entries({map_expr}),
               filter(map_entries({map_expr}), (entry, i) -> {is_last}))"""
    )


def _parse_with_sentinel(text: str, item_type: str) -> str:
    wrapped = f"""concat('{{"items":[', {text}, ',{SENTINEL_JSON}]}}')"""
    return f"from_json({wrapped}, 'items array<{item_type}>, fault string', {_STRICT_JSON_OPTIONS})"
