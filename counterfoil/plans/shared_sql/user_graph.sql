-- Who used which device, card or address, and who is flagged.
uses AS (
    SELECT DISTINCT user_id, entity_type, entity_id
    FROM user_links
    WHERE rel IN ('LOGGED_IN_FROM', 'USED_CARD')
      AND entity_type IN ('Device', 'Card', 'IPAddress') AND entity_id IS NOT NULL
),
shares AS (
    SELECT a.user_id, b.user_id AS other_id, entity_type, entity_id
    FROM uses a JOIN uses b USING (entity_type, entity_id)
    WHERE a.user_id <> b.user_id
),
flagged AS (SELECT user_id FROM app_users WHERE is_fraud)
