WITH ${decoded_records},
delays AS (
    SELECT topic, (logged_at AT TIME ZONE 'UTC')::DATE AS logged_on,
           epoch_ms(date_trunc('millisecond', logged_at))
               - try_cast(regexp_extract(json_extract(doc, '$.payload.source.ts_ms'), '^-?\d+$') AS BIGINT) AS ms
    FROM records
    WHERE (doc ->> '$.payload.op') IN ('c', 'u', 'd')
)
SELECT topic, logged_on, count(*) AS records, count(*) FILTER (ms < 1000) AS sub_second,
       quantile_cont(ms, 0.5) AS p50_ms, quantile_cont(ms, 0.99) AS p99_ms, max(ms) AS max_ms
FROM delays
WHERE ms IS NOT NULL
GROUP BY ALL
