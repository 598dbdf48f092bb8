WITH ${books},
nets AS (
    SELECT transaction_id, currency, account_id, sum(amount) AS net, max(created_at) AS paid_at
    FROM settled_lines
    GROUP BY ALL
),
payers AS (SELECT * FROM nets WHERE net < 0 QUALIFY count(*) OVER (PARTITION BY transaction_id, currency) = 1)
SELECT payers.account_id AS payer_id, payees.account_id AS payee_id, currency,
       count(*) AS payments, sum(payees.net) AS amount, max(payees.paid_at) AS last_paid_at
FROM payers JOIN nets payees USING (transaction_id, currency)
WHERE payees.net > 0
GROUP BY ALL
