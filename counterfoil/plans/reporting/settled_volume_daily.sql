WITH ${books}
SELECT (l.created_at AT TIME ZONE 'UTC')::DATE AS posted_on, l.currency,
       count(DISTINCT transaction_id) FILTER (type IS DISTINCT FROM 'SYSTEM_FEES') AS payments,
       coalesce(sum(amount) FILTER (type IS DISTINCT FROM 'SYSTEM_FEES'), 0) AS volume,
       coalesce(sum(amount) FILTER (type = 'SYSTEM_FEES'), 0) AS fee_income
FROM settled_lines l LEFT JOIN accounts a ON a.id = account_id
WHERE amount > 0 AND type IS DISTINCT FROM 'SUSPENSE'
GROUP BY ALL
