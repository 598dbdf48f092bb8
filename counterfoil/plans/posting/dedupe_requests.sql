SELECT seq, idempotency_key,
       CASE WHEN key_value IS NOT NULL THEN 'STORED'
            WHEN seq = min(seq) OVER same_key THEN 'FIRST' ELSE 'REPEAT' END AS verdict,
       min(seq) OVER same_key AS first_seq
FROM payment_commands LEFT JOIN idempotency_keys ON key_value = idempotency_key
WHERE kind IN ('transfer', 'hold') AND idempotency_key IS NOT NULL
WINDOW same_key AS (PARTITION BY idempotency_key)
