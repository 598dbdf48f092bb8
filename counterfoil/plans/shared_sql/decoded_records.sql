-- Each distinct change record with its row, and the lines and transaction versions that are usable.
texts AS (
    SELECT DISTINCT topic, partition_no, log_offset, logged_at, msg_value, try(decode(msg_value)) AS text
    FROM change_records
),
documents AS (SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM texts),
fields AS (
    SELECT *,
           topic = 'pgstream.operation.ledger_lines' AS is_line,
           topic = 'pgstream.operation.transactions' AS is_transaction,
           coalesce(json_type(doc, '$.payload.after') = 'OBJECT', false) AS has_row,
           doc ->> '$.payload.after.id' AS id,
           doc ->> '$.payload.after.transaction_id' AS transaction_id,
           doc ->> '$.payload.after.account_id' AS account_id,
           doc ->> '$.payload.after.amount' AS amount_text,
           doc ->> '$.payload.after.currency' AS currency,
           doc ->> '$.payload.after.status' AS status,
           doc ->> '$.payload.after.created_at' AS time_text,
           try_cast(regexp_extract(json_extract(doc, '$.payload.source.lsn'), '^-?\d+$') AS BIGINT) AS lsn
    FROM documents
),
records AS (
    SELECT *,
           CASE WHEN regexp_full_match(amount_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(amount_text AS DECIMAL(19, 4)) END AS amount,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-]\d\d(:?\d\d)?)')
                THEN try_cast(time_text AS TIMESTAMPTZ) END AS exact_at,
           date_trunc('millisecond', exact_at) AS created_at,
           strftime(exact_at AT TIME ZONE 'UTC', '%Y%m')::INT AS created_month
    FROM fields
),
line_records AS (
    SELECT * FROM records
    WHERE is_line AND id || transaction_id || account_id || currency IS NOT NULL
      AND amount IS NOT NULL AND created_at IS NOT NULL
),
replica_lines AS (
    SELECT * FROM line_records
    QUALIFY row_number() OVER (PARTITION BY id, created_at ORDER BY logged_at, partition_no, log_offset) = 1
),
versions AS (SELECT * FROM records WHERE is_transaction AND id || status IS NOT NULL AND created_at IS NOT NULL)
