WITH RECURSIVE ${user_graph},
reach(user_id, hops, nearest_flagged_id) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM flagged
    UNION ALL
    SELECT other_id, min(hops) + 1, min(nearest_flagged_id)
    FROM reach JOIN shares USING (user_id)
    WHERE other_id NOT IN (SELECT user_id FROM recurring.reach)
    GROUP BY other_id
),
wallets AS (SELECT account_id, min(hops) AS hops FROM reach JOIN app_users USING (user_id) GROUP BY ALL),
held AS (SELECT account_id, currency, sum(amount) AS money FROM (SELECT DISTINCT * FROM ledger_lines) GROUP BY ALL)
SELECT hops, currency, count(*) AS wallets, sum(money) AS balance
FROM wallets JOIN held USING (account_id)
WHERE money > 0
GROUP BY hops, currency
