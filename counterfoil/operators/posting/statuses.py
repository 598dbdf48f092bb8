"""Status changes of transactions and keys, for pipelines that post the lines elsewhere."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, min_by

from counterfoil.functions.codes import map_codes
from counterfoil.joins import optimizer_barrier, lookup, semi_join
from counterfoil.model import IDEMPOTENCY_KEY, ROW_KEY, STATUS_BY_COMMAND
from counterfoil.operators.core.slices import Slices
from counterfoil.operators.core.versions import keep_first
from counterfoil.operators.ledger import get_latest_statuses
from counterfoil.operators.posting.entries import (
    IS_CLOSING,
    IS_WELL_FORMED,
    key_status_after,
    build_idempotency_keys,
)
from counterfoil.operators.posting.holds import get_first_resolutions
from counterfoil.operators.posting.requests import get_keyed_requests

_MIN_SEQ = -(2**63)


def resolve_statuses(transactions: DataFrame, commands: DataFrame) -> DataFrame:
    """Compute the `final_status` of each stored transaction referenced by a settle or fail command.

    Only pending transactions change. The first well-formed request applies, and its `seq` becomes `accepted_seq`.
    """
    latest_statuses = get_latest_statuses(
        semi_join(transactions, commands.where(IS_CLOSING).selectExpr("tx_id AS id"))
    )
    join_condition = expr("tx_id = transaction_id AND status = 'PENDING'")
    return latest_statuses.join(
        get_first_resolutions(commands), join_condition, "left"
    ).select(
        "transaction_id",
        "opened_at",
        expr("seq AS accepted_seq"),
        coalesce(map_codes("kind", STATUS_BY_COMMAND), "status").alias("final_status"),
    )


def get_resolution_outcomes(
    commands: DataFrame, resolved_statuses: DataFrame
) -> DataFrame:
    """Return the outcome of every settle and fail command, given the output of `resolve_statuses`."""
    outcome_expr = f"""CASE WHEN NOT {IS_WELL_FORMED} THEN 'INVALID_ARGUMENT'
                       WHEN final_status IS NULL THEN 'UNKNOWN_TRANSACTION'
                       WHEN seq = accepted_seq THEN 'ACCEPTED'
                       ELSE 'NOT_PENDING' END AS outcome"""
    requests = commands.where(IS_CLOSING).join(
        resolved_statuses, expr("tx_id = transaction_id"), "left"
    )
    return requests.selectExpr("seq", "tx_id", outcome_expr, "final_status")


def with_resolved_statuses(
    transactions: DataFrame, resolved_statuses: DataFrame
) -> DataFrame:
    """The transactions table after `resolve_statuses`. Earlier rows of a reused id keep their status."""
    status_updates = resolved_statuses.where("accepted_seq IS NOT NULL")
    status_updates = status_updates.selectExpr(
        "transaction_id AS id", "opened_at AS created_at", "final_status"
    )
    return (
        transactions.dropDuplicates(list(ROW_KEY))
        .join(status_updates, list(ROW_KEY), "left")
        .withColumn("status", coalesce("final_status", "status"))
        .select(*transactions.columns)
    )


def upsert_idempotency_keys(
    keys: DataFrame, transactions: DataFrame, commands: DataFrame
) -> DataFrame:
    """Return the key table after applying admitted commands, which insert new keys and resolve PROCESSING ones."""
    requests = get_keyed_requests(commands).select(
        "idempotency_key", "seq", "ts", "kind", "tx_id"
    )
    new_key_requests = optimizer_barrier(
        keep_first(requests, ["idempotency_key"], ["seq"]).join(
            keys.selectExpr("key_value AS idempotency_key"), "idempotency_key", "anti"
        )
    )
    processing_keys = keys.where("status = 'PROCESSING'").selectExpr(
        "key_value AS idempotency_key"
    )
    stored_pending_keys = lookup(
        transactions, processing_keys, "idempotency_key", "left_semi"
    ).selectExpr("idempotency_key", "id AS tx_id", f"{_MIN_SEQ}L AS seq")
    new_pending_keys = new_key_requests.where(
        "kind = 'hold' AND tx_id IS NOT NULL"
    ).select(*stored_pending_keys.columns)
    resolved_statuses = (
        _find_next_resolutions(
            stored_pending_keys.distinct().union(new_pending_keys), commands
        )
        .groupBy(expr("idempotency_key AS key_value"))
        .agg(min_by(key_status_after(), "seq").alias("resolved_status"))
    )
    return (
        keys.unionByName(build_idempotency_keys(new_key_requests).drop("seq"))
        .join(resolved_statuses, "key_value", "left")
        .withColumn("status", coalesce("resolved_status", "status"))
        .select(*IDEMPOTENCY_KEY)
    )


def _find_next_resolutions(pending_keys: DataFrame, commands: DataFrame) -> DataFrame:
    """Find the `seq` and `kind` of the next settle or fail command for each pending key's transaction.

    A key preceded by n resolutions is equi-joined to resolution n + 1, which avoids a many-to-many join.
    """
    tx_commands = commands.where("tx_id IS NOT NULL")
    timeline = pending_keys.unionByName(
        tx_commands.where(IS_CLOSING).select("tx_id", "seq", "kind"),
        allowMissingColumns=True,
    )
    numbered = optimizer_barrier(
        Slices.plan(tx_commands, ["tx_id"], "seq").running_sums(
            timeline, seen="int(kind IS NOT NULL)"
        )
    )
    numbered_keys = numbered.where("kind IS NULL").selectExpr(
        "idempotency_key", "tx_id", "seen + 1 AS seen"
    )
    return numbered_keys.join(
        numbered.where("kind IS NOT NULL").drop("idempotency_key"), ["tx_id", "seen"]
    )
