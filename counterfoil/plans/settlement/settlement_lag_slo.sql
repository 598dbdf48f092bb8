WITH ${books},
lags AS (
    SELECT strftime(t.created_at AT TIME ZONE 'UTC', '%Y%m')::INT AS created_month,
           if(count(s.id) > 0, 'external', 'internal') AS route,
           (epoch_us(max(l.created_at)) - epoch_us(t.created_at)) / 1e6 AS lag_seconds
    FROM latest t JOIN lines l ON transaction_id = t.id LEFT JOIN suspense s ON s.id = account_id
    WHERE status = 'SETTLED'
    GROUP BY t.id, t.created_at
)
SELECT created_month, route, count(*) AS settled,
       count(*) FILTER (lag_seconds < if(route = 'internal', 1, 300)) AS on_time,
       on_time / settled AS share, quantile_cont(lag_seconds, 0.99) AS p99_seconds,
       100 * on_time >= 99 * settled AS met
FROM lags
GROUP BY created_month, route
