FROM (
    SELECT 'property_city_name' AS column_name, property_city_name AS spelling,
        first_value(property_city_name) OVER (
            PARTITION BY lower(trim(property_city_name, ' ')) ORDER BY count(*) DESC, property_city_name
        ) AS standard,
        count(*) AS property_count
    FROM properties
    WHERE property_key IS NOT NULL
    GROUP BY property_city_name
    UNION ALL
    SELECT 'property_zip_code', property_zip_code, lpad(split_part(trim(property_zip_code, ' '), '-', 1), 5, '0'),
        count(*)
    FROM properties
    WHERE property_key IS NOT NULL AND regexp_full_match(property_zip_code, ' *[0-9]{3,5}(-[0-9]{4})? *')
    GROUP BY property_zip_code
)
WHERE spelling != standard
