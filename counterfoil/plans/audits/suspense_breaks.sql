WITH ${books},
sums AS (
    SELECT transaction_id, currency, status,
           coalesce(sum(amount) FILTER (s.id IS NOT NULL), 0) AS in_suspense,
           coalesce(-sum(amount) FILTER (s.id IS NULL AND amount < 0 AND status = 'PENDING'), 0) AS expected
    FROM lines LEFT JOIN suspense s ON s.id = account_id LEFT JOIN latest t ON t.id = transaction_id
    GROUP BY transaction_id, currency, status
)
SELECT *, in_suspense - expected AS difference FROM sums WHERE in_suspense <> expected
