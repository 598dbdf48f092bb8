"""Request idempotency: each key is posted once, and retries get the original response. Keys never expire."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from counterfoil.joins import lookup, semi_join
from counterfoil.operators.core.versions import keep_first
from counterfoil.operators.posting.entries import IS_OPENING


def get_keyed_requests(commands: DataFrame) -> DataFrame:
    """Return the transfers and holds that have an idempotency key."""
    return commands.where(f"{IS_OPENING} AND idempotency_key IS NOT NULL")


def get_first_transaction_per_key(transactions: DataFrame) -> DataFrame:
    """Return each `key_value` with the `transaction_id` and `transaction_status` of its earliest transaction."""
    keyed_txs = transactions.where("idempotency_key IS NOT NULL").selectExpr(
        "idempotency_key AS key_value",
        "id AS transaction_id",
        "status AS transaction_status",
        "created_at",
    )
    return keep_first(keyed_txs, ["key_value"], ["created_at", "transaction_id"]).drop(
        "created_at"
    )


def classify_requests(commands: DataFrame, keys: DataFrame) -> DataFrame:
    """Classify each request as STORED if its key already exists, otherwise as the key's FIRST use or a REPEAT."""
    requests = get_keyed_requests(commands).select("seq", "idempotency_key")
    stored_keys = semi_join(
        keys.selectExpr("key_value AS idempotency_key", "true AS stored"),
        requests.drop("seq"),
    )
    first_seqs = requests.groupBy("idempotency_key").agg(expr("min(seq) AS first_seq"))
    return lookup(
        requests,
        first_seqs.join(stored_keys, "idempotency_key", "left"),
        "idempotency_key",
    ).selectExpr(
        "seq",
        "idempotency_key",
        "CASE WHEN stored THEN 'STORED' WHEN seq = first_seq THEN 'FIRST' ELSE 'REPEAT' END AS verdict",
        "first_seq",
    )


def get_duplicate_responses(
    commands: DataFrame, keys: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the original transaction and cached response for each request whose key is already stored."""
    requests = get_keyed_requests(commands).selectExpr(
        "seq", "idempotency_key AS key_value"
    )
    original_txs = get_first_transaction_per_key(
        semi_join(transactions, requests.selectExpr("key_value AS idempotency_key"))
    )
    cached_responses = semi_join(
        keys.select("key_value", "status", "response_payload"), requests.drop("seq")
    )
    return lookup(
        requests, cached_responses.join(original_txs, "key_value", "left"), "key_value"
    ).selectExpr(
        "seq",
        "key_value AS idempotency_key",
        "status AS key_status",
        "transaction_id AS original_tx_id",
        "transaction_status AS original_status",
        "response_payload",
    )
