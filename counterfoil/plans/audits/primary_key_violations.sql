SELECT table_name, key_text, key_time, count(*) AS copies
FROM (
    SELECT 'accounts' AS table_name, id AS key_text, NULL::TIMESTAMPTZ AS key_time FROM accounts
    UNION ALL SELECT 'idempotency_keys', key_value, NULL FROM idempotency_keys
    UNION ALL SELECT 'ledger_transactions', id, created_at FROM ledger_transactions
    UNION ALL SELECT 'ledger_lines', id, created_at FROM ledger_lines
)
GROUP BY ALL
HAVING count(*) > 1
