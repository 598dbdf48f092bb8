WITH ${decoded_records}
SELECT l.transaction_id, min(v.logged_at) AS settled_at, max(l.logged_at) AS complete_at,
       date_diff('millisecond', settled_at, complete_at) AS incomplete_ms
FROM replica_lines l JOIN versions v ON v.id = l.transaction_id
WHERE v.status = 'SETTLED'
GROUP BY l.transaction_id
HAVING complete_at > settled_at
