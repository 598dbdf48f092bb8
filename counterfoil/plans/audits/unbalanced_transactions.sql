WITH ${books}
SELECT transaction_id, currency, sum(amount) AS net_amount, count(*) AS line_count,
       count(DISTINCT account_id) AS account_count,
       CASE WHEN sum(amount) <> 0 THEN 'NOT_ZERO' ELSE 'ONE_ACCOUNT' END AS reason,
       sum(amount) <> 0 AS blocking
FROM lines
GROUP BY transaction_id, currency
HAVING net_amount <> 0 OR account_count < 2
