WITH ${decoded_records},
considered AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS topic_records
    FROM records
    WHERE has_row AND (is_line OR is_transaction)
),
members AS (SELECT *, unnest(list_distinct(json_keys(doc, '$.payload.after'))) AS field_name FROM considered)
SELECT topic, field_name,
       field_name IN ('id', 'created_at')
           OR is_line AND field_name IN ('transaction_id', 'account_id', 'amount', 'currency')
           OR is_transaction AND field_name IN ('idempotency_key', 'description', 'status') AS declared,
       count(*) AS present,
       count(*) FILTER (json_type(doc, '/payload/after/' || field_name) = 'NULL') AS null_values,
       max(topic_records) - count(*) AS absent, min(logged_at) AS first_seen, max(logged_at) AS last_seen
FROM members
GROUP BY topic, field_name, declared
