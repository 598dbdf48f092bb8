WITH ${books},
dated AS (
    SELECT *, date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month_start
    FROM lines
    WHERE created_at < TIMESTAMPTZ '2026-11-01 00:00:00+00'
),
calendar AS (
    SELECT account_id, currency,
           unnest(generate_series(min(month_start), DATE '2026-10-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM dated
    GROUP BY account_id, currency
),
turnover AS (
    SELECT account_id, currency, month_start,
           coalesce(sum(amount) FILTER (amount > 0), 0) AS credits,
           coalesce(-sum(amount) FILTER (amount < 0), 0) AS debits,
           count(amount) AS line_count
    FROM calendar LEFT JOIN dated USING (account_id, currency, month_start)
    GROUP BY ALL
)
SELECT account_id, currency, month_start,
       sum(credits - debits) OVER history - credits + debits AS opening, credits, debits,
       sum(credits - debits) OVER history AS closing, line_count
FROM turnover
WINDOW history AS (PARTITION BY account_id, currency ORDER BY month_start)
