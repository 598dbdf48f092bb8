WITH ${decoded_records}
SELECT partition_no, log_offset, id, status,
       json_exists(doc, '$.payload.after.settlement_batch_id') AS has_column,
       doc ->> '$.payload.after.settlement_batch_id' AS settlement_batch_id
FROM records
WHERE is_transaction AND has_row
