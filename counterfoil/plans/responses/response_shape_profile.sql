WITH RECURSIVE nodes AS (
    SELECT key_value, '$' AS json_path, response_payload::JSON AS node
    FROM idempotency_keys
    WHERE json_valid(response_payload)
    UNION ALL
    SELECT key_value, json_path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key),
           coalesce(child.value, 'null')
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('ARRAY', 'OBJECT')
)
SELECT json_path,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string' ELSE lower(json_type(node)) END AS json_type,
       count(DISTINCT key_value) AS documents, count(*) AS occurrences
FROM nodes
GROUP BY ALL
