WITH RECURSIVE ${books},
debits AS (
    SELECT seq, source_id, amount, row_number() OVER (PARTITION BY source_id ORDER BY seq) AS turn,
           source_id = '99999999-9999-9999-9999-999999999999' AS unlimited
    FROM payment_commands
    WHERE kind IN ('transfer', 'hold') AND source_id IS NOT NULL AND amount > 0
),
walk AS (
    SELECT source_id, 0::BIGINT AS turn, false AS admitted, coalesce(sum(l.amount), 0) AS balance
    FROM debits LEFT JOIN lines l ON account_id = source_id AND currency = 'VND'
    WHERE turn = 1
    GROUP BY source_id
    UNION ALL
    SELECT d.source_id, d.turn, unlimited OR balance >= amount,
           CASE WHEN unlimited OR balance >= amount THEN balance - amount ELSE balance END
    FROM walk w JOIN debits d ON d.source_id = w.source_id AND d.turn = w.turn + 1
)
SELECT seq, source_id, amount, admitted, balance AS balance_after
FROM debits JOIN walk USING (source_id, turn)
