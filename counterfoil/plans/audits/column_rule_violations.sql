WITH judged AS (
    SELECT 'accounts' AS table_name, id AS key_text, NULL::TIMESTAMPTZ AS key_time,
           concat_ws(',',
               CASE WHEN lower(id) IS DISTINCT FROM try_cast(id AS UUID)::TEXT THEN 'id_form' END,
               CASE WHEN length(name) > 255 THEN 'name_length' END,
               CASE WHEN type NOT IN ('USER_WALLET', 'SUSPENSE', 'SYSTEM_FEES', 'SYSTEM_GATEWAY')
                    THEN 'type_unknown' END,
               CASE WHEN length(currency) > 3 THEN 'currency_length' END) AS reasons
    FROM accounts
    UNION
    SELECT 'idempotency_keys', key_value, NULL,
           concat_ws(',',
               CASE WHEN length(key_value) > 255 THEN 'key_value_length' END,
               CASE WHEN status NOT IN ('PROCESSING', 'COMPLETED', 'FAILED') THEN 'status_unknown' END)
    FROM idempotency_keys
    UNION
    SELECT 'ledger_transactions', id, created_at,
           concat_ws(',',
               CASE WHEN lower(id) IS DISTINCT FROM try_cast(id AS UUID)::TEXT THEN 'id_form' END,
               CASE WHEN length(idempotency_key) > 255 THEN 'idempotency_key_length' END,
               CASE WHEN status NOT IN ('PENDING', 'SETTLED', 'FAILED') THEN 'status_unknown' END,
               CASE WHEN lower(settlement_batch_id) IS DISTINCT FROM try_cast(settlement_batch_id AS UUID)::TEXT
                    THEN 'settlement_batch_id_form' END)
    FROM ledger_transactions
    UNION
    SELECT 'ledger_lines', id, created_at,
           concat_ws(',',
               CASE WHEN lower(id) IS DISTINCT FROM try_cast(id AS UUID)::TEXT THEN 'id_form' END,
               CASE WHEN lower(transaction_id) IS DISTINCT FROM try_cast(transaction_id AS UUID)::TEXT
                    THEN 'transaction_id_form' END,
               CASE WHEN lower(account_id) IS DISTINCT FROM try_cast(account_id AS UUID)::TEXT
                    THEN 'account_id_form' END,
               CASE WHEN length(currency) > 3 THEN 'currency_length' END)
    FROM ledger_lines
)
SELECT * FROM judged WHERE reasons <> ''
