"""Extract graph edges from link events and seed vertices from investigators' fraud flags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

ALL_ENTITY_TYPES = ("Device", "Card", "IPAddress")
# Unrelated users often share IP addresses, so these are excluded when looking for close connections.
PERSONAL_ENTITY_TYPES = ("Device", "Card")

# Extract the type and ID from an `entity` value formatted as `<type>:<id>`.
ENTITY_TYPE_EXPR = "substring_index(entity, ':', 1)"
ENTITY_ID_EXPR = "substr(entity, instr(entity, ':') + 1)"


def uses(links: DataFrame, entity_types: Sequence[str] = ALL_ENTITY_TYPES) -> DataFrame:
    """Return distinct (`user_id`, `entity`) edges for logins and card use, with entities like `Card:tok-1`."""
    return (
        links.where("rel IN ('LOGGED_IN_FROM', 'USED_CARD') AND entity_id IS NOT NULL")
        .where(col("entity_type").isin(*entity_types))
        .selectExpr("user_id", "concat(entity_type, ':', entity_id) AS entity")
        .distinct()
    )


def get_logins(links: DataFrame, entity_type: str) -> DataFrame:
    """Return logins from the given entity type that have a non-null entity ID and timestamp."""
    valid_logins = links.where(
        "rel = 'LOGGED_IN_FROM' AND entity_id IS NOT NULL AND ts IS NOT NULL"
    )
    return valid_logins.where(col("entity_type") == entity_type).select(
        "entity_id", "user_id", "ts"
    )


def get_transfers(links: DataFrame) -> DataFrame:
    """Return the `sender`, `receiver` and timestamp of each transfer, excluding self-transfers."""
    transfers = links.where("rel = 'TRANSFERRED_TO' AND to_user_id != user_id")
    return transfers.selectExpr("user_id AS sender", "to_user_id AS receiver", "ts")


def get_flagged_users(users: DataFrame) -> DataFrame:
    """Return the `user_id` of every user flagged as fraudulent by an investigator."""
    return users.where("is_fraud").select("user_id")
