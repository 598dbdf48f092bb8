WITH ${call_minutes}
SELECT minute_start, kind, count(*) AS calls, quantile_cont(duration_ms, 0.5) AS p50_ms,
       quantile_cont(duration_ms, 0.95) AS p95_ms, quantile_cont(duration_ms, 0.99) AS p99_ms,
       p99_ms < if(kind = 'read', 10, 50) AS met
FROM timed
GROUP BY minute_start, kind
