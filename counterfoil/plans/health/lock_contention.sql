SELECT DISTINCT server_name, ts,
       len([1 FOR s IN sessions IF s.wait_event_type = 'Lock' AND s.relation IN ('accounts', 'transactions')
                                   AND isfinite(s.wait_ms) AND s.wait_ms > 500]) AS slow_waits,
       len([1 FOR s IN sessions IF s.state = 'active' AND s.wait_event_type = 'Lock']) AS lock_waiters,
       slow_waits = 0 AS met, lock_waiters > 10 AS overloaded
FROM server_samples
WHERE sessions IS NOT NULL
