WITH scrapes AS (SELECT DISTINCT * EXCLUDE (sessions) FROM server_samples),
measurements AS (
    SELECT server_name, ts, 'disk' AS metric, disk_used_pct AS used, 75 AS threshold
    FROM scrapes WHERE isfinite(disk_used_pct)
    UNION ALL
    SELECT server_name, ts, 'connections', 100::DOUBLE * connections_active / connections_max, 80
    FROM scrapes WHERE connections_active IS NOT NULL AND connections_max > 0
    UNION ALL
    SELECT server_name, ts, 'txid_age', txid_age, 1000000000 FROM scrapes WHERE txid_age IS NOT NULL
)
SELECT server_name, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, metric, count(*) AS samples,
       max(used) AS peak, count(*) FILTER (used >= threshold) AS breaches, breaches = 0 AS met
FROM measurements
GROUP BY server_name, hour_start, metric
