-- The verdicts of the default rules, for pages that declare no alias.
WITH rules(domain, prefix, action) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
),
placed AS (
    SELECT page_id, url,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
fitting AS (
    SELECT host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
        arg_max(action, length(domain || prefix)) AS action
    FROM placed JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    GROUP BY host, path
)
SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict, NULL::VARCHAR AS inherited_rule
FROM placed LEFT JOIN fitting USING (host, path)
