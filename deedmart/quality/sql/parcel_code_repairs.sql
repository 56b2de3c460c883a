WITH refused AS (
    SELECT feed_pos, sales_history_key, property_key, real_estate_property_code AS raw_code,
        translate(regexp_replace(real_estate_property_code, '\.0+ *$', ''), ' -', '') AS digits,
        try_cast(regexp_extract(digits, '^[0-9]{1,18}$') AS BIGINT) AS reformatted
    FROM fates
    WHERE dataset = 'sales' AND reason = 'bad_code'
)
SELECT refused.feed_pos, sales_history_key, property_key, raw_code,
    coalesce(reformatted, real_estate_property_code) AS proposed_code,
    CASE
        WHEN reformatted = real_estate_property_code THEN 'confirmed'
        WHEN reformatted IS NOT NULL THEN 'reformatted'
        WHEN real_estate_property_code IS NOT NULL THEN 'property'
        ELSE 'none'
    END AS basis
FROM refused LEFT JOIN properties USING (property_key)
