WITH ${call_minutes},
writes AS (
    SELECT minute_start, quantile_cont(duration_ms, 0.99) AS p99 FROM timed WHERE kind = 'write' GROUP BY ALL
),
slow AS (
    SELECT *, epoch(minute_start) / 60 - row_number() OVER (PARTITION BY severity ORDER BY minute_start) AS run
    FROM writes
    JOIN (VALUES ('WARNING', 100, 5), ('CRITICAL', 250, 3)) AS rules(severity, threshold, needed)
      ON p99 > threshold
)
SELECT severity, min(minute_start) AS started_at, max(minute_start) + INTERVAL 1 MINUTE AS ended_at,
       count(*) AS minute_count, max(p99) AS peak_p99_ms
FROM slow
GROUP BY severity, needed, run
HAVING count(*) >= needed
