WITH steps AS (
    SELECT *, lag(log_offset) OVER (PARTITION BY topic, partition_no ORDER BY log_offset) AS last_seen
    FROM change_records
)
SELECT topic, partition_no, last_seen + 1 AS first_missing, log_offset - 1 AS last_missing,
       log_offset - last_seen - 1 AS missing, logged_at AS resumed_at
FROM steps
WHERE log_offset - last_seen > 1
