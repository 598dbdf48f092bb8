WITH ${checked_feed}
SELECT feed_no, CASE WHEN is_uuid THEN lower(id) END AS id, given_at AS created_at,
       reasons = '' AS valid, reasons
FROM checked
