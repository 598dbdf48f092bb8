WITH ${books},
spells AS (
    SELECT t.created_at + INTERVAL 15 MINUTE AS stuck_after,
           if(status = 'PENDING', 'infinity'::TIMESTAMPTZ, coalesce(max(l.created_at), t.created_at)) AS ended_at
    FROM latest t LEFT JOIN lines l ON l.transaction_id = t.id
    GROUP BY t.id, t.created_at, status
    HAVING ended_at > stuck_after
)
SELECT as_of, count(stuck_after) AS stuck_count, count(stuck_after) > 50 AS warning
FROM generate_series(
    TIMESTAMPTZ '2024-01-01 00:00:00+00', TIMESTAMPTZ '2026-11-01 00:00:00+00', INTERVAL 1 HOUR
) AS calendar(as_of)
LEFT JOIN spells ON stuck_after < as_of AND as_of < ended_at
GROUP BY as_of
