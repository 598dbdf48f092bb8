WITH ${call_minutes},
judged AS (
    SELECT minute_start, commits + rollbacks AS finished,
           CASE WHEN count(*) OVER earlier = 10 THEN avg(commits + rollbacks) OVER earlier END AS baseline,
           coalesce(finished < baseline / 2, false) AS dropped
    FROM outcomes
    WINDOW earlier AS (ORDER BY minute_start ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT *, count(*) FILTER (dropped) OVER (ORDER BY minute_start ROWS 2 PRECEDING) = 3 AS critical FROM judged
