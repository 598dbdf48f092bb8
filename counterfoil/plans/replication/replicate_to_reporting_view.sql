WITH ${decoded_records}
SELECT transaction_id, account_id, amount, currency, created_at AS ledger_created_at, 'SETTLED' AS status
FROM replica_lines
WHERE transaction_id IN (SELECT id FROM versions WHERE status = 'SETTLED')
