-- The ledger without copies, and the latest row of each transaction id.
lines AS (SELECT DISTINCT * FROM ledger_lines),
transactions AS (SELECT DISTINCT * FROM ledger_transactions),
latest AS (
    SELECT * FROM transactions QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
),
settled_lines AS (
    SELECT * FROM lines WHERE transaction_id IN (SELECT id FROM transactions WHERE status = 'SETTLED')
),
suspense AS (SELECT id FROM accounts WHERE type = 'SUSPENSE')
