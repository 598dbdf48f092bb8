WITH ${books}
SELECT count(*) AS stuck_count, count(*) > 50 AS warning
FROM transactions
WHERE status = 'PENDING' AND created_at < TIMESTAMPTZ '2026-10-31 23:45:00+00'
