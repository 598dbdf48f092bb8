WITH ${books},
card_uses AS (SELECT DISTINCT user_id, ts FROM user_links WHERE rel = 'USED_CARD' AND ts IS NOT NULL)
SELECT user_id, ts, a.id AS account_id, a.currency, coalesce(sum(amount), 0) AS balance
FROM card_uses
JOIN app_users u USING (user_id)
JOIN accounts a ON a.id = u.account_id
LEFT JOIN lines l ON l.account_id = a.id AND l.currency = a.currency AND l.created_at <= ts
GROUP BY ALL
