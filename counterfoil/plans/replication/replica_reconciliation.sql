WITH ${decoded_records},
replica AS (
    SELECT id, exact_at AS created_at, (transaction_id, account_id, amount, currency) AS delivered
    FROM line_records
    QUALIFY row_number() OVER (PARTITION BY id, exact_at ORDER BY logged_at, partition_no, log_offset) = 1
),
source AS (
    SELECT DISTINCT id, created_at, (transaction_id, account_id, amount, currency) AS kept FROM ledger_lines
)
SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y%m')::INT AS created_month,
       count(*) FILTER (kept = delivered) AS matched, count(*) FILTER (kept <> delivered) AS differing,
       count(*) FILTER (delivered IS NULL) AS missing, count(*) FILTER (kept IS NULL) AS extra
FROM source FULL JOIN replica USING (id, created_at)
GROUP BY ALL
