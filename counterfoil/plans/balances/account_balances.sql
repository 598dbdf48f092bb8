WITH ${books},
held AS (SELECT id AS account_id, currency FROM accounts UNION SELECT account_id, currency FROM lines)
SELECT h.account_id, h.currency, a.type AS account_type,
       coalesce(sum(amount), 0) AS balance, count(amount) AS line_count
FROM held h LEFT JOIN lines USING (account_id, currency) JOIN accounts a ON a.id = h.account_id
GROUP BY ALL
