"""Builders for small test tables. All IDs, names, addresses and messages are synthetic."""

import json
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from counterfoil.model import Columns, to_ddl
from counterfoil.operators.changes.topics import LINES_TOPIC, TRANSACTIONS_TOPIC, Topic
from counterfoil.sources.extract import TABLE_SCHEMAS

NOON = datetime(2026, 10, 28, 12, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)

_line_id_counter = count()


def after_noon(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `NOON`, which precedes the default extract time."""
    return NOON + timedelta(seconds=seconds)


def utc_datetime(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def make_arrow_table(columns: Columns, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples in column order, or from dicts whose missing columns default to null."""
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(to_ddl(columns)))
    )


def frame(
    spark: SparkSession, columns: Columns, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(columns, rows))


def add_file(data_dir: str | Path, table: str, rows: Iterable[dict | tuple]) -> Path:
    """Append rows to an extract table as a new Parquet file and return its path."""
    path = Path(data_dir, f"{table}.parquet", f"{uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(TABLE_SCHEMAS[table], rows), path)
    return path


def write_extract(folder: Path, tables: Mapping[str, Iterable]) -> str:
    assert set(tables) <= set(TABLE_SCHEMAS)
    for table in TABLE_SCHEMAS:
        add_file(folder, table, tables.get(table, []))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def account(
    account_id: str, account_type: str = "USER_WALLET", currency: str = "VND"
) -> dict:
    return {
        "id": account_id,
        "name": account_id,
        "type": account_type,
        "currency": currency,
        "created_at": NOON,
    }


def key(value: str, status: str = "COMPLETED", payload: str | None = None) -> dict:
    timestamps = {"created_at": NOON, "expires_at": after_noon(3600)}
    return {
        "key_value": value,
        "status": status,
        "response_payload": payload,
    } | timestamps


def transaction(
    tx_id: str, status: str, created_at: datetime = NOON, **overrides: str | None
) -> dict:
    return {"id": tx_id, "status": status, "created_at": created_at} | overrides


def make_ledger_line(
    tx_id: str,
    account_id: str,
    amount: int | str,
    created_at: datetime = NOON,
    currency: str = "VND",
) -> dict:
    return {
        "id": f"line-{next(_line_id_counter):06d}",
        "transaction_id": tx_id,
        "account_id": account_id,
        "amount": Decimal(amount),
        "currency": currency,
        "created_at": created_at,
    }


def make_payment_lines(
    tx_id: str, source: str, target: str, amount: int, *time_and_currency: object
) -> list[dict]:
    """Build the debit and credit ledger lines for one payment."""
    return [
        make_ledger_line(tx_id, source, -amount, *time_and_currency),
        make_ledger_line(tx_id, target, amount, *time_and_currency),
    ]


def transfer(
    tx_id: str, source: str, dest: str, amount: int | str | None, **overrides: object
) -> dict:
    request = {
        "kind": "transfer",
        "tx_id": tx_id,
        "idempotency_key": f"key-{tx_id}",
        "source_id": source,
    }
    return (
        request
        | {"dest_id": dest, "amount": None if amount is None else Decimal(amount)}
        | overrides
    )


def hold(tx_id: str, source: str, amount: int, **overrides: object) -> dict:
    return (
        transfer(tx_id, source, None, amount)
        | {"kind": "hold", "suspense_id": "suspense"}
        | overrides
    )


def settle(tx_id: str, dest: str | None, **overrides: object) -> dict:
    return {"kind": "settle", "tx_id": tx_id, "dest_id": dest} | overrides


def fail(tx_id: str, **overrides: object) -> dict:
    return {"kind": "fail", "tx_id": tx_id} | overrides


def sequence_commands(commands: Iterable[dict]) -> list[dict]:
    """Assign sequence numbers from 1 and timestamps one minute apart, and fill missing columns with null."""
    null_row = dict.fromkeys(TABLE_SCHEMAS["payment_commands"])
    return [
        null_row | {"seq": seq, "ts": after_noon(60 * seq)} | command
        for seq, command in enumerate(commands, start=1)
    ]


def make_change_record(
    topic: Topic, offset: int, value: str | bytes | None, **overrides: object
) -> dict:
    """Build a CDC record logged `offset` seconds after `NOON`."""
    metadata = {
        "topic": topic.name,
        "partition_no": 0,
        "log_offset": offset,
        "logged_at": after_noon(offset),
    }
    return (
        metadata
        | {"msg_value": value.encode() if isinstance(value, str) else value}
        | overrides
    )


def envelope(after: object, op: str = "c", lsn: object = 1, ts_ms: object = 0) -> str:
    return json.dumps(
        {"payload": {"after": after, "op": op, "source": {"lsn": lsn, "ts_ms": ts_ms}}}
    )


def make_line_fields(**overrides: object) -> dict:
    fields = {
        "id": "l",
        "transaction_id": "t",
        "account_id": "a",
        "amount": "1.0000",
        "currency": "VND",
    }
    return fields | {"created_at": NOON.isoformat()} | overrides


def make_line_record(offset: int, **overrides: object) -> dict:
    return make_change_record(
        LINES_TOPIC, offset, envelope(make_line_fields(**overrides))
    )


def make_status_record(
    offset: int, tx_id: str, status: str, lsn: object = 1, **overrides: object
) -> dict:
    fields = {"id": tx_id, "status": status, "created_at": NOON.isoformat()} | overrides
    return make_change_record(TRANSACTIONS_TOPIC, offset, envelope(fields, lsn=lsn))


def user(user_id: int, is_fraud: bool | None) -> dict:
    return {
        "user_id": user_id,
        "email": f"user{user_id}@mail.example",
        "is_fraud": is_fraud,
    }


def make_usage_edge(
    user_id: int,
    entity_id: str | None,
    entity_type: str = "Device",
    ts: datetime | None = NOON,
) -> dict:
    rel = "USED_CARD" if entity_type == "Card" else "LOGGED_IN_FROM"
    return {
        "user_id": user_id,
        "rel": rel,
        "entity_type": entity_type,
        "entity_id": entity_id,
        "ts": ts,
    }


def make_transfer_edge(
    sender: int, receiver: int | None, ts: datetime | None = NOON
) -> dict:
    return {
        "user_id": sender,
        "rel": "TRANSFERRED_TO",
        "entity_type": "User",
        "to_user_id": receiver,
        "ts": ts,
    }


def sample(seconds: float, server: str = "db", **metrics: object) -> dict:
    return {
        "server_name": server,
        "ts": after_noon(seconds),
        "server_role": "replica",
    } | metrics


def lock_waiters(number: int) -> list[dict]:
    return [
        {
            "state": "active",
            "wait_event_type": "Lock",
            "relation": "accounts",
            "wait_ms": 1.0,
        }
    ] * number
