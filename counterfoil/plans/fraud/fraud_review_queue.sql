WITH ${user_graph},
candidates AS (
    SELECT user_id, email, count(DISTINCT other_id) AS flagged_neighbours,
           count(DISTINCT (entity_type, entity_id)) AS shared_entities
    FROM shares JOIN app_users USING (user_id)
    WHERE NOT is_fraud AND entity_type <> 'IPAddress' AND other_id IN (SELECT user_id FROM flagged)
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY flagged_neighbours DESC, shared_entities DESC, user_id))::INT AS place, *
FROM candidates
QUALIFY place <= 50
