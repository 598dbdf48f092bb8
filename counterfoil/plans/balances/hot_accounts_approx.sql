SELECT account_id, count(*) AS estimated_lines, (sum(count(*)) OVER ())::BIGINT AS total_lines
FROM ledger_lines
GROUP BY account_id
QUALIFY 100 * estimated_lines >= total_lines
