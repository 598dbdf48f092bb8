WITH ${books},
yearly AS (
    SELECT year(created_at AT TIME ZONE 'UTC')::INT AS created_year, count(*) AS row_count,
           count(*) FILTER (settlement_batch_id IS NULL) AS null_rows
    FROM transactions
    GROUP BY ALL
)
SELECT *, null_rows = 0 AS year_valid, max(null_rows) OVER () = 0 AS promoted FROM yearly
