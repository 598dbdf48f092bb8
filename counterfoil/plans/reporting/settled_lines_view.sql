WITH ${books}
SELECT transaction_id, account_id, amount, currency,
       date_trunc('millisecond', created_at) AS ledger_created_at, 'SETTLED' AS status
FROM settled_lines
