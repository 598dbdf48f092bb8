-- Distinct calls, those with a usable duration, and the outcomes in every minute of the log.
calls AS (SELECT DISTINCT *, date_trunc('minute', ts) AS minute_start FROM query_log),
timed AS (SELECT * FROM calls WHERE kind IN ('read', 'write') AND isfinite(duration_ms) AND duration_ms >= 0),
calendar AS (
    SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start
    FROM calls
),
outcomes AS (
    SELECT minute_start,
           count(*) FILTER (committed) AS commits,
           count(*) FILTER (NOT committed) AS rollbacks,
           count(query_id) - count(committed) AS unknown_outcomes
    FROM calendar LEFT JOIN calls USING (minute_start)
    GROUP BY minute_start
)
