WITH RECURSIVE ${user_graph},
reach AS (
    SELECT user_id AS seed, user_id FROM flagged
    UNION
    SELECT seed, other_id FROM reach JOIN shares USING (user_id)
),
members AS (
    SELECT DISTINCT user_id, min(user_id) OVER ring AS ring_id, count(*) OVER ring AS ring_users,
           count(*) OVER (PARTITION BY user_id) AS ring_flagged
    FROM reach
    WINDOW ring AS (PARTITION BY seed)
)
SELECT 'User' AS node_type, user_id::VARCHAR AS node_id, ring_id, ring_users, ring_flagged FROM members
UNION
SELECT entity_type, entity_id, ring_id, ring_users, ring_flagged FROM members JOIN uses USING (user_id)
