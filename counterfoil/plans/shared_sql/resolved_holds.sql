-- Each pending hold with one line on either side, and the first command that would close it.
holds AS (
    SELECT transaction_id AS tx_id, max(account_id) FILTER (amount < 0) AS payer_id,
           arg_max(account_id, amount) AS debit_id, max(amount) AS amount, arg_max(currency, amount) AS currency
    FROM lines
    WHERE transaction_id IN (SELECT id FROM latest WHERE status = 'PENDING')
    GROUP BY transaction_id
    HAVING count(*) FILTER (lines.amount > 0) = 1 AND count(*) FILTER (lines.amount < 0) = 1
),
resolved AS (
    SELECT holds.*, seq, ts, kind, dest_id
    FROM holds JOIN payment_commands USING (tx_id)
    WHERE kind = 'fail' OR kind = 'settle' AND dest_id IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY tx_id)
)
