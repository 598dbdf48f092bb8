WITH ${decoded_records}
SELECT account_id, currency, sum(amount) AS net_amount, count(*) AS line_count
FROM replica_lines
WHERE transaction_id IN (SELECT id FROM versions WHERE status = 'SETTLED' AND created_month // 100 = 2026)
GROUP BY ALL
