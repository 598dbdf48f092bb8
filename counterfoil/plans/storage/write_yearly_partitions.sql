WITH ${books}
SELECT table_name, year(created_at AT TIME ZONE 'UTC')::INT AS created_year,
       year(created_at AT TIME ZONE 'UTC') BETWEEN 2024 AND 2026 AS stored,
       count(*) AS row_count, min(created_at) AS first_at, max(created_at) AS last_at
FROM (
    SELECT 'ledger_transactions' AS table_name, created_at FROM transactions
    UNION ALL SELECT 'ledger_lines', created_at FROM lines
)
GROUP BY ALL
