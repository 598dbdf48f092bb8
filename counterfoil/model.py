"""The ledger data model: system accounts, statuses and the schema of every input table."""

from collections.abc import Mapping
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

# Column names and their Spark SQL types, in table order.
Columns = Mapping[str, str]

# The currency of all command amounts.
LEDGER_CURRENCY = "VND"

# Deposits enter through the gateway, so it is the only account allowed a negative balance.
GATEWAY_ACCOUNT = "99999999-9999-9999-9999-999999999999"
FEE_ACCOUNT = "fee00000-0000-4000-8000-000000000001"

# Maps a transaction's status to the status of its idempotency key.
IDEMPOTENCY_STATUS_BY_TRANSACTION_STATUS = {
    "PENDING": "PROCESSING",
    "SETTLED": "COMPLETED",
    "FAILED": "FAILED",
}
IDEMPOTENCY_KEY_TTL = timedelta(hours=1)

# Maps each command kind to the resulting transaction status.
STATUS_BY_COMMAND = {
    "transfer": "SETTLED",
    "hold": "PENDING",
    "settle": "SETTLED",
    "fail": "FAILED",
}

# Monetary values use exact decimals: one type for line amounts and a wider one for their sums.
AMOUNT = "decimal(19,4)"
TOTAL_TYPE = "decimal(38,4)"

ACCOUNT = {
    "id": "string",
    "name": "string",
    "type": "string",
    "currency": "string",
    "created_at": "timestamp",
}

FEED_ACCOUNT = {"feed_no": "bigint"} | dict.fromkeys(ACCOUNT, "string")

IDEMPOTENCY_KEY = {
    "key_value": "string",
    "status": "string",
    "response_payload": "string",
    "created_at": "timestamp",
    "expires_at": "timestamp",
}

# The transaction schema before settlement batches were introduced.
ORIGINAL_TRANSACTION = {
    "id": "string",
    "idempotency_key": "string",
    "description": "string",
    "status": "string",
    "created_at": "timestamp",
}

TRANSACTION = ORIGINAL_TRANSACTION | {"settlement_batch_id": "string"}

LINE = {
    "id": "string",
    "transaction_id": "string",
    "account_id": "string",
    "amount": AMOUNT,
    "currency": "string",
    "created_at": "timestamp",
}

# Composite primary key of both transactions and lines.
ROW_KEY = ("id", "created_at")

COMMAND = {
    "seq": "bigint",
    "ts": "timestamp",
    "kind": "string",
    "tx_id": "string",
    "idempotency_key": "string",
    "amount": AMOUNT,
    "fee": AMOUNT,
    "source_id": "string",
    "dest_id": "string",
    "suspense_id": "string",
    "description": "string",
}

CHANGE_RECORD = {
    "topic": "string",
    "partition_no": "int",
    "log_offset": "bigint",
    "logged_at": "timestamp",
    "msg_key": "binary",
    "msg_value": "binary",
}

LOG_CHANGE = {
    "lsn": "bigint",
    "committed_at": "timestamp",
    "schema_name": "string",
    "table_name": "string",
    "op": "string",
    "row_data": (
        "struct<id string, idempotency_key string, description string, status string, "
        "settlement_batch_id string, transaction_id string, account_id string, "
        f"amount {AMOUNT}, currency string, created_at timestamp>"
    ),
}

USER = {
    "user_id": "bigint",
    "email": "string",
    "is_fraud": "boolean",
    "account_id": "string",
}

USER_LINK = {
    "user_id": "bigint",
    "rel": "string",
    "entity_type": "string",
    "entity_id": "string",
    "to_user_id": "bigint",
    "ts": "timestamp",
}

DATABASE_CALL = {
    "query_id": "bigint",
    "ts": "timestamp",
    "server_name": "string",
    "kind": "string",
    "duration_ms": "double",
    "committed": "boolean",
}

SERVER_SAMPLE = {
    "server_name": "string",
    "ts": "timestamp",
    "server_role": "string",
    "disk_used_pct": "double",
    "connections_active": "int",
    "connections_max": "int",
    "txid_age": "bigint",
    "applied_at": "timestamp",
    "primary_bytes": "bigint",
    "replica_bytes": "bigint",
    "sessions": "array<struct<state string, wait_event_type string, relation string, wait_ms double>>",
}


class Ledger(NamedTuple):
    """The three tables read and updated during posting."""

    keys: DataFrame
    transactions: DataFrame
    lines: DataFrame


def to_ddl(columns: Columns) -> str:
    """Format columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
