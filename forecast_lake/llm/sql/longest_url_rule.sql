-- Each page's host and path, and the longest rule that fits them.
WITH rules(name, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'),
        ('com', '/de/')
), parsed AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(name || prefix, length(name || prefix)) AS rule
FROM parsed
LEFT JOIN rules ON ends_with('.' || host, '.' || name) AND starts_with(path, prefix)
GROUP BY ALL
