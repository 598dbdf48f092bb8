WITH ${call_minutes},
scrapes AS (SELECT DISTINCT * FROM server_samples),
observations AS (
    SELECT ts, kind || '_latency' AS objective, duration_ms < if(kind = 'read', 10, 50) AS passed FROM timed
    UNION ALL
    SELECT ts, 'commit_rate', committed FROM calls WHERE committed IS NOT NULL
    UNION ALL
    SELECT ts, 'replica_lag', epoch_us(ts) - epoch_us(applied_at) < 50000
    FROM scrapes WHERE server_role = 'replica' AND applied_at IS NOT NULL
    UNION ALL
    SELECT ts, 'lock_waits',
           len([1 FOR s IN sessions IF s.wait_event_type = 'Lock' AND s.relation IN ('accounts', 'transactions')
                                       AND isfinite(s.wait_ms) AND s.wait_ms > 500]) = 0
    FROM scrapes WHERE sessions IS NOT NULL
    UNION ALL
    SELECT ts, 'capacity',
           (isfinite(disk_used_pct) AND disk_used_pct >= 75 OR txid_age >= 1000000000
            OR connections_max > 0 AND connections_active >= 0.8 * connections_max) IS NOT TRUE
    FROM scrapes
)
SELECT (ts AT TIME ZONE 'UTC')::DATE AS measured_on, objective, count(*) AS observed,
       count(*) FILTER (passed) AS good,
       CASE WHEN objective = 'commit_rate' THEN good > 0.999 * observed
            WHEN objective IN ('lock_waits', 'capacity') THEN good = observed
            ELSE good >= 0.99 * observed END AS met
FROM observations
GROUP BY measured_on, objective
