WITH ${books}
SELECT violation, subject, count(*) AS row_count
FROM (
    SELECT 'LINE_WITHOUT_TRANSACTION' AS violation, transaction_id AS subject
    FROM lines WHERE transaction_id NOT IN (SELECT id FROM transactions)
    UNION ALL
    SELECT 'LINE_WITHOUT_ACCOUNT', account_id FROM lines WHERE account_id NOT IN (SELECT id FROM accounts)
    UNION ALL
    SELECT 'TRANSACTION_WITHOUT_LINES', id FROM transactions WHERE id NOT IN (SELECT transaction_id FROM lines)
    UNION ALL
    SELECT 'TRANSACTION_WITHOUT_KEY', id
    FROM transactions ANTI JOIN idempotency_keys ON idempotency_key = key_value
    UNION ALL
    SELECT 'KEY_WITH_SEVERAL_TRANSACTIONS', idempotency_key
    FROM transactions WHERE idempotency_key IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY idempotency_key) > 1
)
GROUP BY ALL
