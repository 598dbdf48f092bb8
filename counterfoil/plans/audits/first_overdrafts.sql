WITH ${books},
running AS (
    SELECT *, sum(amount) OVER (PARTITION BY account_id, currency ORDER BY created_at) AS after_line
    FROM lines
)
SELECT account_id, currency, min(created_at) AS overdrawn_at,
       first(after_line ORDER BY created_at) AS balance, min(after_line) AS lowest_balance
FROM running
WHERE after_line < 0 AND account_id <> '99999999-9999-9999-9999-999999999999'
GROUP BY ALL
