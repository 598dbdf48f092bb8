WITH ${books}
SELECT account_id AS suspense_id, currency,
       CASE WHEN t.created_at > TIMESTAMPTZ '2026-10-31 23:55:00+00' THEN 'on_target'
            WHEN t.created_at >= TIMESTAMPTZ '2026-10-31 23:45:00+00' THEN 'late'
            ELSE 'stuck' END AS age_band,
       count(DISTINCT t.id) AS holds, sum(amount) AS held_amount, min(t.created_at) AS oldest_at
FROM latest t JOIN lines ON transaction_id = t.id
WHERE status = 'PENDING' AND account_id IN (SELECT id FROM suspense)
GROUP BY ALL
