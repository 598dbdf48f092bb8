"""Sequential reference implementation of the posting rules, used to verify the batch jobs."""

from collections import Counter, defaultdict
from datetime import timedelta

from counterfoil.model import FEE_ACCOUNT, GATEWAY_ACCOUNT
from tests.building import read_rows

REQUIRED_FIELDS = {
    "transfer": ("tx_id", "idempotency_key", "amount", "source_id", "dest_id"),
    "hold": ("tx_id", "idempotency_key", "amount", "source_id", "suspense_id"),
    "settle": ("tx_id", "dest_id"),
    "fail": ("tx_id",),
}


def is_valid(command: dict) -> bool:
    required_fields = REQUIRED_FIELDS.get(command["kind"])
    if required_fields is None or any(
        command[field] is None for field in required_fields
    ):
        return False
    return "amount" not in required_fields or command["amount"] > 0


class SerialLedger:
    """In-memory ledger that loads an extract and applies its commands one at a time."""

    def __init__(self, data_dir: str, charge_fees: bool = False):
        self.charge_fees = charge_fees
        self.commands = sorted(
            read_rows(data_dir, "payment_commands"), key=lambda command: command["seq"]
        )
        self.keys = {
            row["key_value"]: row for row in read_rows(data_dir, "idempotency_keys")
        }
        unique_transactions = {
            (row["created_at"], row["id"]): row
            for row in read_rows(data_dir, "ledger_transactions")
        }
        self.transactions = [
            unique_transactions[sort_key] for sort_key in sorted(unique_transactions)
        ]
        self.latest = {row["id"]: row for row in self.transactions}
        self.lines = defaultdict(list)
        self.balances = Counter()
        self.line_counts = Counter()
        for row in {
            (row["id"], row["created_at"]): row
            for row in read_rows(data_dir, "ledger_lines")
        }.values():
            self._add_line(
                row["transaction_id"],
                row["account_id"],
                row["amount"],
                row["currency"],
                row["created_at"],
            )

    def run_all(self) -> list[tuple[int, str]]:
        return [(command["seq"], self.run(command)) for command in self.commands]

    def run(self, command: dict) -> str:
        if not is_valid(command):
            return "INVALID_ARGUMENT"
        return (
            self._open(command)
            if command["kind"] in ("transfer", "hold")
            else self._close(command)
        )

    def all_lines(self) -> list[tuple]:
        return [(tx_id, *line) for tx_id, lines in self.lines.items() for line in lines]

    def _open(self, command: dict) -> str:
        tx_id, idempotency_key, source_id, timestamp = (
            command[field] for field in ("tx_id", "idempotency_key", "source_id", "ts")
        )
        fee = (
            command["fee"] or 0
            if self.charge_fees and command["kind"] == "transfer"
            else 0
        )
        if fee < 0:
            return "INVALID_ARGUMENT"
        if (
            source_id != GATEWAY_ACCOUNT
            and self.balances[source_id] < command["amount"] + fee
        ):
            return "INSUFFICIENT_BALANCE"
        if idempotency_key in self.keys:
            return "DUPLICATE_KEY"
        if tx_id in self.latest:
            return "DUPLICATE_TX_ID"
        is_hold = command["kind"] == "hold"
        self.keys[idempotency_key] = {
            "key_value": idempotency_key,
            "status": "PROCESSING" if is_hold else "COMPLETED",
            "response_payload": None,
            "created_at": timestamp,
            "expires_at": timestamp + timedelta(hours=1),
        }
        self.latest[tx_id] = {
            "id": tx_id,
            "idempotency_key": idempotency_key,
            "description": command["description"],
            "status": "PENDING" if is_hold else "SETTLED",
            "created_at": timestamp,
            "settlement_batch_id": None,
        }
        self.transactions.append(self.latest[tx_id])
        self._add_line(tx_id, source_id, -command["amount"] - fee, "VND", timestamp)
        if fee:
            self._add_line(tx_id, FEE_ACCOUNT, fee, "VND", timestamp)
        self._add_line(
            tx_id,
            command["suspense_id" if is_hold else "dest_id"],
            command["amount"],
            "VND",
            timestamp,
        )
        return "ACCEPTED"

    def _close(self, command: dict) -> str:
        tx_id = command["tx_id"]
        is_settlement = command["kind"] == "settle"
        if tx_id not in self.latest:
            return "UNKNOWN_TRANSACTION"
        if self.latest[tx_id]["status"] != "PENDING":
            return "NOT_PENDING"
        credits = [line for line in self.lines[tx_id] if line[1] > 0]
        debits = [line for line in self.lines[tx_id] if line[1] < 0]
        if len(credits) != 1 or len(debits) != 1:
            return "BROKEN_HOLD"
        suspense_id, amount, currency, _ = credits[0]
        self._add_line(tx_id, suspense_id, -amount, currency, command["ts"])
        self._add_line(
            tx_id,
            command["dest_id"] if is_settlement else debits[0][0],
            amount,
            currency,
            command["ts"],
        )
        self.latest[tx_id]["status"] = "SETTLED" if is_settlement else "FAILED"
        if key_record := self.keys.get(self.latest[tx_id]["idempotency_key"]):
            key_record["status"] = "COMPLETED" if is_settlement else "FAILED"
        return "ACCEPTED"

    def _add_line(self, tx_id, account_id, amount, currency, created_at) -> None:
        self.lines[tx_id].append((account_id, amount, currency, created_at))
        if currency == "VND":
            self.balances[account_id] += amount
            self.line_counts[account_id] += 1
