WITH ${decoded_records}
SELECT id, created_month, created_at, date_trunc('millisecond', logged_at) AS updated_at,
       count(*) OVER (PARTITION BY id, created_month) AS versions
FROM versions
WHERE status = 'SETTLED'
QUALIFY row_number() OVER (
    PARTITION BY id, created_month ORDER BY updated_at DESC, partition_no DESC, log_offset DESC
) = 1
