WITH ${books},
classified AS (
    SELECT l.currency, false AS is_total, coalesce(type, 'UNKNOWN') AS account_type, account_id, amount
    FROM lines l LEFT JOIN accounts a ON a.id = account_id
    UNION ALL
    SELECT currency, true, 'ALL', account_id, amount FROM lines
)
SELECT currency, is_total, account_type,
       coalesce(-sum(amount) FILTER (amount < 0), 0) AS debits,
       coalesce(sum(amount) FILTER (amount > 0), 0) AS credits,
       sum(amount) AS net, count(*) AS line_count, count(DISTINCT account_id) AS account_count
FROM classified
GROUP BY ALL
