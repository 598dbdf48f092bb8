SELECT entity_id AS device_id, count(*) AS user_count, string_agg(user_id, ',' ORDER BY user_id) AS user_ids
FROM (
    SELECT DISTINCT entity_id, user_id
    FROM user_links
    WHERE rel = 'LOGGED_IN_FROM' AND entity_type = 'Device' AND entity_id IS NOT NULL
      AND ts >= TIMESTAMPTZ '2026-10-26 00:00:00+00'
)
GROUP BY entity_id
HAVING count(*) > 3
ORDER BY user_count DESC, device_id
