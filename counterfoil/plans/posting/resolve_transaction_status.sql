WITH ${books},
requests AS (
    SELECT seq, kind, tx_id, status, tx_id IS NOT NULL AND (kind = 'fail' OR dest_id IS NOT NULL) AS complete
    FROM payment_commands LEFT JOIN latest ON id = tx_id
    WHERE kind IN ('settle', 'fail')
),
judged AS (
    SELECT *,
           CASE WHEN NOT complete THEN 'INVALID_ARGUMENT'
                WHEN status IS NULL THEN 'UNKNOWN_TRANSACTION'
                WHEN status <> 'PENDING' OR seq > min(seq) OVER (PARTITION BY tx_id, complete) THEN 'NOT_PENDING'
                ELSE 'ACCEPTED' END AS outcome
    FROM requests
)
SELECT seq, tx_id, outcome,
       CASE max(kind) FILTER (outcome = 'ACCEPTED') OVER (PARTITION BY tx_id)
            WHEN 'settle' THEN 'SETTLED' WHEN 'fail' THEN 'FAILED' ELSE status END AS final_status
FROM judged
