WITH RECURSIVE ${user_graph},
reach(user_id, hops, nearest_flagged_id) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM flagged
    UNION ALL
    SELECT other_id, min(hops) + 1, min(nearest_flagged_id)
    FROM reach JOIN shares USING (user_id)
    WHERE other_id NOT IN (SELECT user_id FROM recurring.reach)
    GROUP BY other_id
)
SELECT * FROM reach
