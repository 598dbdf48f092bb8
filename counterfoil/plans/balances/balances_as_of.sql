WITH ${books}
SELECT account_id, currency, sum(amount) AS balance, count(*) AS line_count, max(created_at) AS last_line_at
FROM lines
WHERE created_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY ALL
