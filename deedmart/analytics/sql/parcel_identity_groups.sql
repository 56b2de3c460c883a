WITH RECURSIVE links AS (
    SELECT property_key, real_estate_property_code FROM sales WHERE property_key IS NOT NULL
    UNION
    SELECT property_key, real_estate_property_code FROM properties WHERE property_key IS NOT NULL
),
steps (origin, target) AS (
    SELECT 'key ' || property_key, 'code ' || real_estate_property_code FROM links
    UNION ALL
    SELECT 'code ' || real_estate_property_code, 'key ' || property_key FROM links
),
-- Only a key that shares no code with a lower one can be the lowest of its group.
starts AS (
    SELECT property_key
    FROM (SELECT property_key, min(property_key) OVER (PARTITION BY real_estate_property_code) AS lowest FROM links)
    GROUP BY property_key
    HAVING min(lowest) = property_key
),
reachable (start_key, node) AS (
    SELECT property_key, 'key ' || property_key FROM starts
    UNION
    SELECT start_key, target FROM reachable JOIN steps ON origin = node
),
grouped AS (
    SELECT links.*, min(start_key) AS group_key FROM links JOIN reachable ON node = 'key ' || property_key GROUP BY ALL
),
sizes AS (
    SELECT group_key, count(DISTINCT property_key) AS key_count, count(DISTINCT real_estate_property_code) AS code_count
    FROM grouped
    GROUP BY ALL
)
SELECT DISTINCT property_key, group_key, key_count, code_count FROM grouped JOIN sizes USING (group_key)
