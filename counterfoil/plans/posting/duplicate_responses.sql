SELECT seq, c.idempotency_key, k.status AS key_status, t.id AS original_tx_id, t.status AS original_status,
       response_payload
FROM payment_commands c
JOIN idempotency_keys k ON key_value = c.idempotency_key
LEFT JOIN ledger_transactions t ON t.idempotency_key = key_value
WHERE kind IN ('transfer', 'hold')
QUALIFY row_number() OVER (PARTITION BY seq ORDER BY t.created_at, t.id) = 1
