SELECT DISTINCT id, idempotency_key, description, status, created_at FROM ledger_transactions
