"""The sequential replay step of admission, for commands whose outcomes depend on one another."""

from collections import Counter
from collections.abc import Iterator
from decimal import localcontext

import pyarrow as pa
from pyspark.sql import DataFrame

from counterfoil.model import LEDGER_CURRENCY

_OUTPUT_COLUMNS = ("debit_id", "credit_id", "amount", "currency", "outcome")
_STATE_COLUMNS = ("balance", "key_used", "tx_state", "broken")
_INPUT_COLUMNS = (
    "group",
    "kind",
    "tx_id",
    "idempotency_key",
    "fee",
    "fee_id",
    *_STATE_COLUMNS,
)


def replay_in_order(waiting: DataFrame) -> DataFrame:
    """Replay each `group` in `seq` order to add an `outcome`. Entries must include the admission state columns."""
    ordered = waiting.repartition("group").sortWithinPartitions("group", "seq")
    ordered = ordered.selectExpr("*", "cast(NULL AS string) AS outcome")
    return ordered.mapInArrow(_replay_partition, ordered.schema).drop("group")


class _ReplayState:
    """Changes accumulated while replaying one group, applied on top of each entry's initial state columns."""

    def __init__(self, group: int):
        self.group = group
        self.moved = Counter()
        self.keys = set()
        self.tx_states = {}
        self.holds = {}

    def judge(self, entry: dict) -> str:
        tx_state = self.tx_states.get(entry["tx_id"], entry["tx_state"])
        if entry["kind"] in ("transfer", "hold"):
            needs_balance_check = entry["balance"] is not None
            if (
                needs_balance_check
                and entry["balance"] + self.moved[entry["debit_id"]]
                < entry["amount"] + entry["fee"]
            ):
                return "INSUFFICIENT_BALANCE"
            if entry["key_used"] or entry["idempotency_key"] in self.keys:
                return "DUPLICATE_KEY"
            return "DUPLICATE_TX_ID" if tx_state else "ACCEPTED"
        if tx_state != "PENDING":
            return "NOT_PENDING" if tx_state else "UNKNOWN_TRANSACTION"
        return "BROKEN_HOLD" if entry["broken"] else "ACCEPTED"

    def accept(self, entry: dict) -> None:
        self.keys.add(entry["idempotency_key"])
        self.tx_states[entry["tx_id"]] = (
            "PENDING" if entry["kind"] == "hold" else "CLOSED"
        )
        if entry["kind"] == "hold":
            self.holds[entry["tx_id"]] = entry
        elif hold := self.holds.pop(entry["tx_id"], None):
            entry.update(
                debit_id=hold["credit_id"],
                amount=hold["amount"],
                currency=hold["currency"],
            )
            if entry["kind"] == "fail":
                entry["credit_id"] = hold["debit_id"]
        if entry["currency"] == LEDGER_CURRENCY:
            self.moved[entry["debit_id"]] -= entry["amount"] + entry["fee"]
            self.moved[entry["credit_id"]] += entry["amount"]
            self.moved[entry["fee_id"]] += entry["fee"]


def _replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    state = None
    for batch in batches:
        entries = batch.select([*_INPUT_COLUMNS, *_OUTPUT_COLUMNS]).to_pylist()
        with localcontext(prec=40):
            for entry in entries:
                if state is None or state.group != entry["group"]:
                    state = _ReplayState(entry["group"])
                entry["outcome"] = state.judge(entry)
                if entry["outcome"] == "ACCEPTED":
                    state.accept(entry)
        columns = {name: batch[name] for name in batch.schema.names}
        columns |= {
            name: [entry[name] for entry in entries] for name in _OUTPUT_COLUMNS
        }
        yield pa.record_batch(columns, schema=batch.schema)
