"""SQL expressions that parse timestamps and amounts, returning null for invalid or ambiguous input."""

from counterfoil.model import AMOUNT

# An ISO-8601 timestamp with a UTC offset. Seconds and offset minutes are optional.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
# The equivalent in ISO-8601 basic format, without dash or colon separators.
_ISO_BASIC_TIMESTAMP_PATTERN = (
    r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:[.,]\d+)?)?(Z|[+-]\d\d(?:\d\d)?)\z"
)

# A decimal number without padding or thousands separators.
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?\z"


def parse_timestamp(text: str) -> str:
    """Parse an ISO-8601 timestamp with a UTC offset, returning null for other formats or invalid values.

    A plain cast would also accept dates, years and local times, and interpret them in the session time zone.
    """
    extended = f"if(substr({text}, 17, 1) = ':', {text}, overlay({text} PLACING ':00' FROM 17 FOR 0))"
    basic = f"regexp_replace({text}, r'{_ISO_BASIC_TIMESTAMP_PATTERN}', '$1-$2-$3T$4:$5:$6$7')"
    with_seconds = rf"""CASE WHEN {text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' THEN {extended}
        WHEN {text} RLIKE r'{_ISO_BASIC_TIMESTAMP_PATTERN}' THEN regexp_replace({basic}, r':(?!\d)', ':00') END"""
    return f"try_cast(replace({with_seconds}, ',', '.') AS timestamp)"


def parse_amount(text: str) -> str:
    """Parse a decimal string as a ledger line amount, rounding half away from zero; null on overflow."""
    return f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN try_cast({text} AS {AMOUNT}) END"
