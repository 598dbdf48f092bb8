WITH lags AS (
    SELECT DISTINCT server_name, ts, greatest((epoch_us(ts) - epoch_us(applied_at)) / 1000, 0) AS lag_ms,
           primary_bytes - replica_bytes AS gap
    FROM server_samples
    WHERE server_role = 'replica' AND applied_at IS NOT NULL
)
SELECT server_name, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, count(*) AS samples,
       quantile_cont(lag_ms, 0.99) AS p99_lag_ms, max(lag_ms) AS max_lag_ms,
       max(greatest(gap, 0)) FILTER (gap IS NOT NULL) AS max_byte_gap, p99_lag_ms < 50 AS met
FROM lags
GROUP BY server_name, hour_start
