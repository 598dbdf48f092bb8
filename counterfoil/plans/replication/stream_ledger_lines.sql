WITH ${decoded_records}
SELECT id, transaction_id, account_id, amount, currency, created_at FROM replica_lines
