"""Normalize commands of every kind into entries, each a single movement from a debit to a credit account."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from counterfoil.functions.codes import map_codes
from counterfoil.functions.identifiers import deterministic_uuid
from counterfoil.functions.money import total
from counterfoil.joins import semi_join
from counterfoil.model import (
    AMOUNT,
    IDEMPOTENCY_KEY_TTL,
    IDEMPOTENCY_STATUS_BY_TRANSACTION_STATUS,
    LEDGER_CURRENCY,
    STATUS_BY_COMMAND,
)
from counterfoil.operators.core.versions import keep_first

IS_OPENING = "kind IN ('transfer', 'hold')"
IS_CLOSING = "kind IN ('settle', 'fail')"

# True if a command has a known kind and all the fields required for that kind. Never null.
IS_WELL_FORMED = """coalesce(tx_id IS NOT NULL AND CASE kind
    WHEN 'transfer' THEN amount > 0 AND concat(idempotency_key, source_id, dest_id) IS NOT NULL
    WHEN 'hold' THEN amount > 0 AND concat(idempotency_key, source_id, suspense_id) IS NOT NULL
    WHEN 'settle' THEN dest_id IS NOT NULL
    WHEN 'fail' THEN true
END, false)"""

# Only transfers incur a fee. It must be non-negative, and amount + fee must not overflow the amount type.
_FEE_EXPR = "if(kind = 'transfer', coalesce(fee, 0), 0)"
IS_FEE_VALID = f"({_FEE_EXPR} = 0 OR {_FEE_EXPR} > 0 AND try_cast(amount + fee AS {AMOUNT}) IS NOT NULL)"

_KEY_STATUS_AFTER = {
    kind: IDEMPOTENCY_STATUS_BY_TRANSACTION_STATUS[status]
    for kind, status in STATUS_BY_COMMAND.items()
}


def commands_to_entries(commands: DataFrame, charge_fees: bool = False) -> DataFrame:
    """Convert commands to entries. Fields that a settle or fail takes from its hold are null until `fill_from_hold`."""
    return commands.selectExpr(
        "seq",
        "ts",
        "kind",
        "tx_id",
        f"if({IS_OPENING}, idempotency_key, NULL) AS idempotency_key",
        f"if({IS_OPENING}, description, NULL) AS description",
        f"if({IS_OPENING}, source_id, NULL) AS debit_id",
        "CASE kind WHEN 'hold' THEN suspense_id WHEN 'fail' THEN NULL ELSE dest_id END AS credit_id",
        f"if({IS_OPENING}, amount, NULL) AS amount",
        f"cast({_FEE_EXPR if charge_fees else 0} AS {AMOUNT}) AS fee",
        f"if({IS_OPENING}, '{LEDGER_CURRENCY}', NULL) AS currency",
    )


def fill_from_hold(entries: DataFrame) -> DataFrame:
    """Populate closing entries from the nullable `hold` struct, which contains the original hold's movement.

    The full held amount is debited from suspense and credited to the destination (settle) or the source (fail).
    """
    return entries.withColumns(
        {
            "debit_id": expr("coalesce(debit_id, hold.credit_id)"),
            "credit_id": expr("coalesce(credit_id, hold.debit_id)"),
            "amount": expr("coalesce(amount, hold.amount)"),
            "currency": expr("coalesce(currency, hold.currency)"),
        }
    ).drop("hold")


def build_opening_entries(
    commands: DataFrame, kind: str, keys: DataFrame, charge_fees: bool = False
) -> DataFrame:
    """Build an entry from the first well-formed command of `kind` for each idempotency key not already in `keys`.

    Balances are not checked. With `charge_fees`, the fee must be non-negative and must not overflow the debit amount.
    """
    entries = commands_to_entries(
        commands.where(col("kind") == kind).where(IS_WELL_FORMED), charge_fees
    )
    entries = entries.where(IS_FEE_VALID)
    used_keys = semi_join(
        keys.selectExpr("key_value AS idempotency_key"),
        entries.select("idempotency_key"),
    )
    return keep_first(entries, ["idempotency_key"], ["seq"]).join(
        used_keys, "idempotency_key", "anti"
    )


def lines_of(entries: DataFrame, fee_account: str) -> DataFrame:
    """Explode each entry into a debit line, a credit line and an optional fee line paid by the debited account."""

    def build_leg(name: str, account: Column, amount_expr: str) -> Column:
        return struct(
            lit(name).alias("leg"),
            account.alias("account_id"),
            expr(f"{amount_expr} AS amount"),
        )

    legs = array(
        build_leg("debit", col("debit_id"), f"cast(-(amount + fee) AS {AMOUNT})"),
        build_leg("credit", col("credit_id"), "amount"),
        build_leg("fee", lit(fee_account), "fee"),
    )
    status = map_codes("kind", STATUS_BY_COMMAND).alias("status")
    return (
        entries.select("seq", "kind", "tx_id", "currency", "ts", status, inline(legs))
        .where("leg != 'fee' OR amount > 0")
        .withColumn("id", deterministic_uuid("seq", "leg", "tx_id"))
        .withColumnsRenamed({"tx_id": "transaction_id", "ts": "created_at"})
    )


def find_unbalanced_commands(lines: DataFrame) -> DataFrame:
    """Return the commands whose new lines do not sum to zero."""
    return (
        lines.groupBy("seq", "currency")
        .agg(total().alias("net_amount"))
        .where("net_amount != 0")
    )


def build_transactions(
    opening: DataFrame, settlement_batch_id: str | None = None
) -> DataFrame:
    """Build a transaction row for each opening entry, keeping the entry's `seq` and `kind`."""
    return opening.select(
        expr("tx_id AS id"),
        "idempotency_key",
        "description",
        map_codes("kind", STATUS_BY_COMMAND).alias("status"),
        expr("ts AS created_at"),
        lit(settlement_batch_id).cast("string").alias("settlement_batch_id"),
        "seq",
        "kind",
    )


def build_idempotency_keys(opening: DataFrame) -> DataFrame:
    """Build an idempotency key row for each opening entry or command, keeping its `seq`."""
    return opening.select(
        expr("idempotency_key AS key_value"),
        key_status_after().alias("status"),
        expr("cast(NULL AS string) AS response_payload"),
        expr("ts AS created_at"),
        (col("ts") + IDEMPOTENCY_KEY_TTL).alias("expires_at"),
        "seq",
    )


def key_status_after() -> Column:
    """Map a command's `kind` to the resulting status of its transaction's idempotency key."""
    return map_codes("kind", _KEY_STATUS_AFTER)
