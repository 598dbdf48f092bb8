WITH ${books}
SELECT table_name, if(year(created_at AT TIME ZONE 'UTC') < 2025, 'archive', 'live') AS tier,
       count(DISTINCT year(created_at AT TIME ZONE 'UTC')) AS partition_count,
       count(*) AS row_count, min(created_at) AS first_at, max(created_at) AS last_at
FROM (
    SELECT 'ledger_transactions' AS table_name, created_at FROM transactions
    UNION ALL SELECT 'ledger_lines', created_at FROM lines
)
GROUP BY ALL
