WITH landing AS (
    SELECT object_key[14:] AS object_path, * FROM objects WHERE starts_with(object_key, 'Landing_Zone/')
),
working AS (
    SELECT object_key[14:] AS object_path, * FROM objects WHERE starts_with(object_key, 'Working_Zone/')
)
SELECT object_path,
    CASE
        WHEN landing.record_count IS NOT NULL THEN if(landing.body = working.body, 'ok', 'restored')
        WHEN working.record_count IS NOT NULL THEN 'unarchived'
        ELSE 'lost'
    END AS outcome,
    coalesce(landing.record_count, working.record_count) AS record_count,
    CASE outcome WHEN 'lost' THEN NULL WHEN 'unarchived' THEN length(working.body) ELSE length(landing.body) END
        AS body_chars
FROM landing FULL JOIN working USING (object_path)
