"""UUID validation and generation."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

_UUID_PATTERN = r"\A\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def is_uuid(text: str) -> Column:
    """Check whether the text matches the 8-4-4-4-12 hexadecimal UUID format, ignoring case."""
    return expr(f"{text} RLIKE r'{_UUID_PATTERN}'")


def deterministic_uuid(*parts: str) -> Column:
    """Generate a name-based (version 3) UUID, so that row ids are stable across task retries and reruns."""
    digest = expr(
        f"md5(concat_ws(':', {', '.join(f'cast({part} AS string)' for part in parts)}))"
    )
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
