SELECT DISTINCT id, idempotency_key, description, status, created_at
FROM ledger_transactions
WHERE status = 'SETTLED'
  AND created_at >= TIMESTAMPTZ '2025-10-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-04-01 00:00:00+00'
