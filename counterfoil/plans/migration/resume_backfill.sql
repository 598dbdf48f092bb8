WITH ${books},
yearly AS (
    SELECT year(created_at AT TIME ZONE 'UTC')::INT AS created_year, count(*) AS row_count,
           count(*) FILTER (settlement_batch_id IS NULL) AS filled,
           count(*) FILTER (coalesce(settlement_batch_id = '00000000-0000-0000-0000-000000000000', true))
               AS zero_rows
    FROM transactions
    GROUP BY ALL
)
SELECT *,
       CASE WHEN created_year = min(created_year) FILTER (filled > 0) OVER () THEN 1
            WHEN filled > 0 THEN 2 END AS run_no
FROM yearly
