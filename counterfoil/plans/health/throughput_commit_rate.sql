WITH ${call_minutes}
SELECT *, (commits + rollbacks) / 60 AS tps, commits / nullif(commits + rollbacks, 0) AS commit_rate,
       commit_rate > 0.999 AS met
FROM outcomes
