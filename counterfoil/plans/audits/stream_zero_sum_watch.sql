WITH ${decoded_records}
SELECT transaction_id, currency, sum(amount) AS net_amount, count(*) AS line_count,
       max(created_at) AS last_line_at
FROM replica_lines
GROUP BY ALL
HAVING sum(amount) <> 0
