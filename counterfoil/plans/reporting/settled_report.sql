WITH ${books}
SELECT account_id, currency, sum(amount) AS net_amount, count(*) AS line_count
FROM lines
WHERE transaction_id IN (
    SELECT id FROM transactions WHERE status = 'SETTLED' AND year(created_at AT TIME ZONE 'UTC') = 2025
)
GROUP BY ALL
