"""CDC topic definitions for the published tables."""

from dataclasses import dataclass

from counterfoil import model

# A topic is named <prefix>.<schema>.<table> and has three partitions.
TOPIC_PREFIX = "pgstream"
PUBLISHED_SCHEMA = "operation"
TOPIC_PARTITIONS = 3

# Columns that uniquely identify a record, and columns that define arrival order.
RECORD_KEY_COLUMNS = ("topic", "partition_no", "log_offset")
ARRIVAL_COLUMNS = {
    "logged_at": "timestamp",
    "partition_no": "int",
    "log_offset": "bigint",
}


@dataclass(frozen=True)
class Topic:
    """A table's CDC topic: its `columns`, the `required` (non-null) ones, and those `declared` to consumers."""

    table: str
    columns: model.Columns
    required: tuple[str, ...]
    declared: tuple[str, ...]

    @property
    def name(self) -> str:
        """The topic's name on the broker."""
        return f"{TOPIC_PREFIX}.{PUBLISHED_SCHEMA}.{self.table}"


LINES_TOPIC = Topic(
    "ledger_lines", model.LINE, required=tuple(model.LINE), declared=tuple(model.LINE)
)
TRANSACTIONS_TOPIC = Topic(
    "transactions",
    model.TRANSACTION,
    required=("id", "status", "created_at"),
    declared=tuple(model.ORIGINAL_TRANSACTION),
)
TOPICS = (LINES_TOPIC, TRANSACTIONS_TOPIC)
