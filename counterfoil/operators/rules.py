"""Validation rules for the ledger tables' text columns, and the conditions that detect violations."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnull, length, when

from counterfoil.functions.identifiers import is_uuid
from counterfoil.model import IDEMPOTENCY_STATUS_BY_TRANSACTION_STATUS


@dataclass(frozen=True)
class TextRule:
    """Constraints on a text column. Lengths are measured in Unicode code points."""

    required: bool = True
    uuid: bool = False
    max_length: int | None = None
    known_values: tuple[str, ...] = ()


_ID_RULE = TextRule(uuid=True)
_CURRENCY_RULE = TextRule(max_length=3)

# Constraints of the accounts table. It accepts any text as a type, but only these four are meaningful.
ACCOUNT_RULES = {
    "id": _ID_RULE,
    "name": TextRule(max_length=255),
    "type": TextRule(max_length=50),
    "currency": _CURRENCY_RULE,
}
ACCOUNT_TYPES = ("USER_WALLET", "SUSPENSE", "SYSTEM_FEES", "SYSTEM_GATEWAY")

# Data quality rules for stored rows. Reports silently ignore unknown types and statuses.
STORED_TABLE_RULES = {
    "accounts": ACCOUNT_RULES | {"type": TextRule(known_values=ACCOUNT_TYPES)},
    "idempotency_keys": {
        "key_value": TextRule(max_length=255),
        "status": TextRule(
            known_values=tuple(IDEMPOTENCY_STATUS_BY_TRANSACTION_STATUS.values())
        ),
    },
    "ledger_transactions": {
        "id": _ID_RULE,
        "idempotency_key": TextRule(required=False, max_length=255),
        "status": TextRule(
            known_values=tuple(IDEMPOTENCY_STATUS_BY_TRANSACTION_STATUS)
        ),
        "settlement_batch_id": TextRule(required=False, uuid=True),
    },
    "ledger_lines": {
        "id": _ID_RULE,
        "transaction_id": _ID_RULE,
        "account_id": _ID_RULE,
        "currency": _CURRENCY_RULE,
    },
}


def build_violation_conditions(rules: Mapping[str, TextRule]) -> dict[str, Column]:
    """Map each possible violation's name to the condition that detects it, in column order."""
    conditions = {}
    for column, rule in rules.items():
        if rule.required:
            conditions[f"{column}_null"] = isnull(column)
        if rule.uuid:
            conditions[f"{column}_form"] = ~is_uuid(column)
        if rule.max_length is not None:
            conditions[f"{column}_length"] = length(column) > rule.max_length
        if rule.known_values:
            conditions[f"{column}_unknown"] = ~col(column).isin(*rule.known_values)
    return conditions


def format_violation_reasons(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of a row's violations, or an empty string if it has none."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
