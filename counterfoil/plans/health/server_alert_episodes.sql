WITH scrapes AS (SELECT DISTINCT * EXCLUDE (sessions) FROM server_samples),
readings AS (
    SELECT server_name, ts, 'replica_lag_warning' AS alert, epoch_us(ts) - epoch_us(applied_at) > 5e5 AS breach
    FROM scrapes WHERE server_role = 'replica'
    UNION ALL
    SELECT server_name, ts, 'replica_lag_critical', epoch_us(ts) - epoch_us(applied_at) > 5e6
    FROM scrapes WHERE server_role = 'replica'
    UNION ALL
    SELECT server_name, ts, 'connections_critical', connections_active > 0.9 * connections_max
    FROM scrapes WHERE connections_max > 0
    UNION ALL
    SELECT server_name, ts, 'txid_age_warning', txid_age > 1200000000 FROM scrapes
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY server_name, alert ORDER BY ts)
              - row_number() OVER (PARTITION BY server_name, alert, breach ORDER BY ts) AS run
    FROM readings
    WHERE breach IS NOT NULL
)
SELECT server_name, alert, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS samples
FROM runs
WHERE breach
GROUP BY server_name, alert, run
HAVING CASE alert WHEN 'replica_lag_warning' THEN ended_at >= started_at + INTERVAL 180 SECOND
                  WHEN 'replica_lag_critical' THEN ended_at >= started_at + INTERVAL 60 SECOND
                  WHEN 'connections_critical' THEN ended_at > started_at + INTERVAL 120 SECOND
                  ELSE true END
