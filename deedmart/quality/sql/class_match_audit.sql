WITH carried AS (
    SELECT property_class_type_code, property_class_type_dsc, count(*) AS property_count FROM properties GROUP BY ALL
)
SELECT carried.*, count(property_class_type_key) AS class_matches,
    CASE
        WHEN count(property_class_type_key) = 0 THEN 'unmatched'
        WHEN count(property_class_type_key) > 1 THEN 'ambiguous'
        WHEN bool_or(class.property_class_type_code = carried.property_class_type_code) THEN 'ok'
        ELSE 'code_differs'
    END AS status
FROM carried LEFT JOIN property_classes AS class ON class.property_class_type_dsc = carried.property_class_type_dsc
GROUP BY ALL
