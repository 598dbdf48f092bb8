WITH ${decoded_records}
SELECT account_id, currency, created_month, sum(amount) AS net_amount, count(*) AS line_count
FROM replica_lines
WHERE transaction_id IN (SELECT id FROM versions WHERE status = 'SETTLED')
GROUP BY ALL
