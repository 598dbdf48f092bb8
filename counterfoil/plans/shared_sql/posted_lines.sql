-- The lines of the relation `entries`, with ids derived from the command, the leg and the transaction.
legs AS (
    SELECT *, 'debit' AS leg, debit_id AS account_id, -(amount + fee) AS moved FROM entries
    UNION ALL SELECT *, 'credit', credit_id, amount FROM entries
    UNION ALL SELECT *, 'fee', 'fee00000-0000-4000-8000-000000000001', fee FROM entries WHERE fee > 0
),
posted AS (
    SELECT seq, leg,
           regexp_replace(md5(concat_ws(':', seq, leg, tx_id)), '(.{8})(.{4}).(.{3}).(.{3})(.{12})',
                          '\1-\2-3\3-8\4-\5') AS line_id,
           tx_id AS transaction_id, account_id, moved::DECIMAL(19, 4) AS amount, currency,
           ts AS created_at, status
    FROM legs
)
