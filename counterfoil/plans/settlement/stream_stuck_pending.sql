WITH ${decoded_records},
pending AS (
    SELECT id, exact_at FROM versions WHERE status = 'PENDING'
    EXCEPT
    SELECT id, exact_at FROM versions WHERE status IN ('SETTLED', 'FAILED')
)
SELECT count(*) AS pending_count,
       count(*) FILTER (exact_at < TIMESTAMPTZ '2026-10-31 23:45:00+00') AS stuck_count,
       min(exact_at) AS oldest_at, stuck_count > 50 AS warning
FROM pending
