WITH creators AS (
    SELECT * FROM payment_commands ANTI JOIN idempotency_keys ON key_value = idempotency_key
    WHERE kind IN ('transfer', 'hold') AND idempotency_key IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY idempotency_key)
),
all_keys AS (
    SELECT key_value, status, created_at, expires_at FROM idempotency_keys
    UNION ALL
    SELECT idempotency_key, if(kind = 'hold', 'PROCESSING', 'COMPLETED'), ts, ts + INTERVAL 1 HOUR FROM creators
),
owners AS (
    SELECT idempotency_key AS key_value, id AS tx_id, NULL::BIGINT AS since
    FROM ledger_transactions WHERE idempotency_key IN (SELECT k.key_value FROM idempotency_keys k)
    UNION ALL
    SELECT idempotency_key, tx_id, seq FROM creators
),
endings AS (
    SELECT key_value, arg_min(if(kind = 'settle', 'COMPLETED', 'FAILED'), seq) AS ending
    FROM owners JOIN payment_commands USING (tx_id)
    WHERE kind IN ('settle', 'fail') AND (since IS NULL OR seq > since)
    GROUP BY key_value
)
SELECT key_value, if(status = 'PROCESSING', coalesce(ending, status), status) AS status, created_at, expires_at
FROM all_keys LEFT JOIN endings USING (key_value)
