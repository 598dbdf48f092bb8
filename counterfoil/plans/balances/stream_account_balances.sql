WITH ${books}
SELECT account_id, currency, sum(amount) AS balance, count(*) AS line_count, max(created_at) AS last_line_at
FROM lines
GROUP BY ALL
