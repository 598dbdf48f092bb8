WITH ${books},
${resolved_holds},
entries AS (
    SELECT *, dest_id AS credit_id, 0 AS fee, 'SETTLED' AS status FROM resolved WHERE kind = 'settle'
),
${posted_lines}
SELECT * FROM posted
