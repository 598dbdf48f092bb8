WITH ${decoded_records},
judged AS (
    SELECT topic, partition_no, log_offset,
           CASE WHEN msg_value IS NULL THEN 'TOMBSTONE'
                WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'BAD_JSON'
                WHEN NOT has_row THEN 'NO_ROW'
                WHEN id || time_text IS NULL THEN 'MISSING_FIELD'
                WHEN if(is_line, transaction_id || account_id || amount_text || currency, status) IS NULL
                THEN 'MISSING_FIELD'
                WHEN is_line AND amount IS NULL THEN 'BAD_AMOUNT'
                WHEN created_at IS NULL THEN 'BAD_TIME' END AS reason
    FROM records
    WHERE is_line OR is_transaction
)
SELECT * FROM judged WHERE reason IS NOT NULL
