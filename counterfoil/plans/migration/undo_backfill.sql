SELECT DISTINCT id, idempotency_key, description, status, created_at,
       nullif(settlement_batch_id, '00000000-0000-0000-0000-000000000000') AS settlement_batch_id
FROM ledger_transactions
