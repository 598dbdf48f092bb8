WITH ${books}
SELECT id AS line_id, created_at, account_id, currency, amount,
       sum(amount) OVER (PARTITION BY account_id, currency ORDER BY created_at) AS balance_after
FROM lines
