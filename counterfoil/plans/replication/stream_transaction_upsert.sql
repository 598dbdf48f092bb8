WITH ${decoded_records}
SELECT id, exact_at AS created_at,
       doc ->> '$.payload.after.idempotency_key' AS idempotency_key,
       doc ->> '$.payload.after.description' AS description, status,
       doc ->> '$.payload.after.settlement_batch_id' AS settlement_batch_id, lsn
FROM versions
WHERE lsn IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, exact_at ORDER BY lsn DESC, logged_at DESC, partition_no DESC, log_offset DESC
) = 1
