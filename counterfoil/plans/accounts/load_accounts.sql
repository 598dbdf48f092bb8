WITH ${checked_feed}
SELECT *, false AS inserted FROM accounts
UNION ALL
SELECT lower(id), name, type, currency, given_at, true
FROM checked
WHERE reasons = '' AND lower(id) NOT IN (SELECT lower(id) FROM accounts)
QUALIFY row_number() OVER (PARTITION BY lower(id) ORDER BY feed_no) = 1
