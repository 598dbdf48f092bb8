WITH deciding AS (
    SELECT row_data.*, op, lsn
    FROM wal_changes
    WHERE schema_name = 'operation' AND regexp_full_match(table_name, 'transactions(_\d{4})?')
      AND op IN ('c', 'u', 'd') AND row_data.id IS NOT NULL AND row_data.created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_data.id, row_data.created_at ORDER BY lsn DESC) = 1
)
SELECT id, idempotency_key, description, status, created_at, settlement_batch_id, lsn AS last_lsn
FROM deciding WHERE op <> 'd'
UNION ALL
SELECT DISTINCT *, NULL FROM ledger_transactions ANTI JOIN deciding USING (id, created_at)
