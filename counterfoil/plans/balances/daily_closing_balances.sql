WITH ${books},
daily AS (
    SELECT account_id, currency, (created_at AT TIME ZONE 'UTC')::DATE AS posted_on, sum(amount) AS net_change
    FROM lines
    GROUP BY ALL
)
SELECT *, sum(net_change) OVER history AS closing, lead(posted_on) OVER history AS next_posted_on
FROM daily
WINDOW history AS (PARTITION BY account_id, currency ORDER BY posted_on)
