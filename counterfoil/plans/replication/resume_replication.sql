SELECT if(logged_at < TIMESTAMPTZ '2026-09-15 00:00:00+00', 1, 2) AS run_no, topic, partition_no,
       count(DISTINCT log_offset) AS records, min(log_offset) AS first_offset, max(log_offset) AS last_offset
FROM change_records
WHERE topic IN ('pgstream.operation.ledger_lines', 'pgstream.operation.transactions')
GROUP BY ALL
