WITH ${books}
SELECT t.id AS transaction_id,
       first(account_id ORDER BY l.created_at, l.id) FILTER (l.amount < 0) AS source_id,
       first(account_id ORDER BY l.created_at, l.id) FILTER (l.amount > 0) AS suspense_id,
       first(l.amount ORDER BY l.created_at, l.id) FILTER (l.amount > 0) AS amount,
       first(l.currency ORDER BY l.created_at, l.id) FILTER (l.amount > 0) AS currency,
       count(l.id) AS line_count
FROM latest t LEFT JOIN lines l ON l.transaction_id = t.id
WHERE status = 'PENDING'
GROUP BY t.id
