WITH documents AS (
    SELECT *, CASE WHEN json_valid(response_payload) THEN response_payload END AS doc
    FROM idempotency_keys
    WHERE response_payload IS NOT NULL
)
SELECT key_value, doc IS NOT NULL AS parsed,
       list_any_value([try_cast(v ->> '$' AS INT)
                       FOR v IN json_extract(doc, ['$.code', '$.data.code', '$.error.code'])
                       IF regexp_full_match(v, '-?\d+|"\d+"')]) AS code,
       [v ->> '$' FOR v IN json_extract(doc, ['$.provider', '$.data.provider.name', '$.attempts[0].provider'])
                  IF json_type(v) = 'VARCHAR'][1] AS provider,
       [v::DOUBLE FOR v IN json_extract(doc, ['$.latency_ms', '$.attempts[0].latency_ms'])
                  IF json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE')][1] AS latency_ms,
       CASE WHEN json_type(doc, '$.attempts') = 'ARRAY' THEN json_array_length(doc, '$.attempts')::INT END
           AS attempt_count,
       response_payload
FROM documents
