WITH ${books}
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS created_on, count(*) AS row_count,
       count(nullif(settlement_batch_id, '00000000-0000-0000-0000-000000000000')) AS filled_rows,
       filled_rows / row_count AS share, filled_rows = row_count AS complete
FROM transactions
GROUP BY created_on
