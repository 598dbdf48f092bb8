WITH readings AS (
    SELECT DISTINCT server_name, ts,
           len([1 FOR s IN sessions IF s.state = 'active' AND s.wait_event_type = 'Lock']) AS waiters
    FROM server_samples
    WHERE sessions IS NOT NULL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY server_name ORDER BY ts)
              - row_number() OVER (PARTITION BY server_name, waiters > 10 ORDER BY ts) AS run
    FROM readings
)
SELECT server_name, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS samples,
       max(waiters) AS peak_waiters
FROM runs
WHERE waiters > 10
GROUP BY server_name, run
HAVING ended_at > started_at + INTERVAL 2 SECOND
