WITH ${books},
dated AS (SELECT created_at, created_at AT TIME ZONE 'UTC' AS utc FROM lines)
SELECT if(year(utc) = 2026, strftime(utc, '%Y-%m'), strftime(utc, '%Y')) AS partition_name,
       if(year(utc) = 2026, 'monthly', 'yearly') AS tier,
       count(*) AS line_count, min(created_at) AS first_at, max(created_at) AS last_at
FROM dated
GROUP BY ALL
