WITH owners AS (
    SELECT * FROM ledger_transactions
    QUALIFY row_number() OVER (PARTITION BY idempotency_key ORDER BY created_at, id) = 1
)
SELECT key_value, CASE WHEN t.id IS NULL THEN 'NO_TRANSACTION' ELSE 'STATUS_MISMATCH' END AS problem,
       k.status AS key_status, t.id AS transaction_id, t.status AS transaction_status,
       expires_at <= TIMESTAMPTZ '2026-11-01 00:00:00+00' AS expired
FROM idempotency_keys k LEFT JOIN owners t ON idempotency_key = key_value
WHERE t.id IS NULL
   OR NOT (t.status = 'PENDING' AND k.status = 'PROCESSING'
           OR t.status = 'SETTLED' AND k.status = 'COMPLETED'
           OR t.status = 'FAILED' AND k.status = 'FAILED')
