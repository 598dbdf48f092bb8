WITH ${books},
sums AS (
    SELECT currency,
           coalesce(sum(amount) FILTER (s.id IS NOT NULL), 0) AS suspense_balance,
           coalesce(-sum(amount) FILTER (s.id IS NULL AND amount < 0 AND status = 'PENDING'), 0) AS pending_total
    FROM lines LEFT JOIN suspense s ON s.id = account_id LEFT JOIN latest t ON t.id = transaction_id
    GROUP BY currency
)
SELECT *, suspense_balance - pending_total AS difference, suspense_balance <> pending_total AS critical
FROM sums
