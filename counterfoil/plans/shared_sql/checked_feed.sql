-- The account feed with every reason against each row.
timed_feed AS (
    SELECT *,
           CASE WHEN created_at IS NULL THEN TIMESTAMPTZ '2026-11-03 00:00:00+00'
                WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-]\d\d(:?\d\d)?)')
                THEN try_cast(created_at AS TIMESTAMPTZ) END AS given_at,
           regexp_full_match(id, '(?i)[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}') AS is_uuid
    FROM account_feed
),
checked AS (
    SELECT *,
           concat_ws(',',
               CASE WHEN id IS NULL THEN 'id_null' WHEN NOT is_uuid THEN 'id_form' END,
               CASE WHEN name IS NULL THEN 'name_null' WHEN length(name) > 255 THEN 'name_length' END,
               CASE WHEN type IS NULL THEN 'type_null' WHEN length(type) > 50 THEN 'type_length' END,
               CASE WHEN currency IS NULL THEN 'currency_null'
                    WHEN length(currency) > 3 THEN 'currency_length' END,
               CASE WHEN given_at IS NULL THEN 'created_at_form' END) AS reasons
    FROM timed_feed
)
