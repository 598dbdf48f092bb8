WITH ${user_graph},
personal AS (SELECT * FROM shares WHERE entity_type <> 'IPAddress'),
to_flagged AS (SELECT * FROM personal WHERE other_id IN (SELECT user_id FROM flagged)),
meetings AS (
    SELECT user_id, entity_type AS via_type, entity_id AS via_id FROM to_flagged
    UNION
    SELECT near.user_id, 'User', near.other_id::VARCHAR
    FROM personal near JOIN to_flagged far ON far.user_id = near.other_id
    WHERE (near.entity_type, near.entity_id) <> (far.entity_type, far.entity_id)
)
SELECT user_id AS suspect_id, email, via_type, via_id
FROM meetings JOIN app_users USING (user_id)
WHERE NOT is_fraud
