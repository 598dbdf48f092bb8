WITH RECURSIVE ${user_graph},
transfers AS (
    SELECT user_id AS sender, to_user_id AS receiver, ts
    FROM user_links
    WHERE rel = 'TRANSFERRED_TO' AND ts IS NOT NULL AND to_user_id <> user_id
),
tainted AS (
    SELECT * FROM transfers WHERE sender IN (SELECT user_id FROM flagged)
    UNION
    SELECT later.* FROM tainted JOIN transfers later ON later.sender = tainted.receiver AND later.ts > tainted.ts
)
SELECT receiver AS user_id, min(ts) AS reached_at, first(sender ORDER BY ts, sender) AS sender_id
FROM tainted
WHERE receiver NOT IN (SELECT user_id FROM flagged)
GROUP BY receiver
