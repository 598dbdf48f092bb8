WITH ${user_graph},
pays AS (
    SELECT DISTINCT user_id AS sender, to_user_id AS receiver,
           (user_id IN (SELECT user_id FROM flagged))::INT AS by_flagged
    FROM user_links
    WHERE rel = 'TRANSFERRED_TO' AND to_user_id <> user_id
)
SELECT a.sender AS user_a, b.sender AS user_b, c.sender AS user_c,
       a.by_flagged + b.by_flagged + c.by_flagged AS flagged
FROM pays a JOIN pays b ON b.sender = a.receiver JOIN pays c ON c.sender = b.receiver AND c.receiver = a.sender
WHERE a.sender < b.sender AND a.sender < c.sender
