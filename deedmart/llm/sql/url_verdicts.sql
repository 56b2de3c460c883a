WITH located AS (
    SELECT page_id,
        translate(
            coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
),
site_rules (verdict, site, beginning) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
generic_rules (part) AS (
    VALUES ('/ads/'), ('/cart/'), ('/cgi-bin/'), ('/checkout/'), ('/login/'), ('/wp-admin/'), ('/wp-login.php')
)
SELECT page_id, host, path, arg_max(site || beginning, length(site || beginning)) AS rule,
    coalesce(arg_max(verdict, length(site || beginning)), if(count(part) > 0, 'block', 'allow')) AS verdict,
    if(rule IS NULL, '*' || first(part ORDER BY length(part) DESC, part DESC), NULL) AS generic_rule
FROM located
    LEFT JOIN site_rules ON ends_with('.' || host, '.' || site) AND starts_with(path, beginning)
    LEFT JOIN generic_rules ON contains(path, part)
GROUP BY page_id, host, path
