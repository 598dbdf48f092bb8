WITH ${decoded_records},
committed_versions AS (
    SELECT * FROM versions
    WHERE lsn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, exact_at, lsn ORDER BY logged_at, partition_no, log_offset) = 1
)
SELECT id, exact_at AS created_at, lsn,
       lag(status) OVER (PARTITION BY id, exact_at ORDER BY lsn) AS from_status, status AS to_status
FROM committed_versions
QUALIFY from_status <> to_status AND NOT (from_status = 'PENDING' AND to_status IN ('SETTLED', 'FAILED'))
