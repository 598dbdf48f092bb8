WITH entries AS (
    SELECT seq, ts, tx_id, source_id AS debit_id, dest_id AS credit_id, amount, 0 AS fee,
           'VND' AS currency, 'SETTLED' AS status
    FROM payment_commands ANTI JOIN idempotency_keys ON key_value = idempotency_key
    WHERE kind = 'transfer' AND amount > 0 AND tx_id || idempotency_key || source_id || dest_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY idempotency_key)
),
${posted_lines}
SELECT * FROM posted
