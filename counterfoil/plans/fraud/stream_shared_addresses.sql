SELECT week_start, address, count(*) AS user_count, list(first_at ORDER BY first_at)[4] AS crossed_at
FROM (
    SELECT date_trunc('week', ts AT TIME ZONE 'UTC')::DATE AS week_start, entity_id AS address, user_id,
           min(ts) AS first_at
    FROM user_links
    WHERE rel = 'LOGGED_IN_FROM' AND entity_type = 'IPAddress' AND entity_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
GROUP BY week_start, address
HAVING count(*) > 3
