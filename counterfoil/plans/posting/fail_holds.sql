WITH ${books},
${resolved_holds},
entries AS (
    SELECT *, payer_id AS credit_id, 0 AS fee, 'FAILED' AS status FROM resolved WHERE kind = 'fail'
),
${posted_lines}
SELECT * FROM posted
