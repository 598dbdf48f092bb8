SELECT strftime(created_at AT TIME ZONE 'UTC', '%Y%m')::INT AS created_month, currency,
       count(*) AS line_count, sum(copies - 1)::BIGINT AS repeats_removed, sum(amount) AS net_amount,
       date_trunc('millisecond', min(created_at)) AS first_at,
       date_trunc('millisecond', max(created_at)) AS last_at
FROM (SELECT *, count(*) AS copies FROM ledger_lines GROUP BY ALL)
GROUP BY created_month, currency
