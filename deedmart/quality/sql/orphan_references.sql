WITH children AS (
    SELECT 'sale_property' AS relationship, property_key::VARCHAR AS link,
        property_key IN (SELECT property_key FROM properties) AS found
    FROM sales
    UNION ALL
    SELECT 'sale_interior', real_estate_property_code::VARCHAR,
        real_estate_property_code IN (SELECT real_estate_property_code FROM interiors)
    FROM sales
    UNION ALL
    SELECT 'interior_property', real_estate_property_code::VARCHAR,
        real_estate_property_code IN (SELECT real_estate_property_code FROM properties)
    FROM interiors
    UNION ALL
    SELECT 'property_class', property_class_type_dsc,
        property_class_type_dsc IN (SELECT property_class_type_dsc FROM property_classes)
    FROM properties
)
SELECT links.relationship, count(children.relationship) AS child_rows,
    count(children.relationship) - count(link) AS null_refs, count(link) FILTER (found IS NOT TRUE) AS orphan_rows,
    count(DISTINCT link) FILTER (found IS NOT TRUE) AS orphan_values
FROM (VALUES ('sale_property'), ('sale_interior'), ('interior_property'), ('property_class')) AS links (relationship)
    LEFT JOIN children ON links.relationship = children.relationship
GROUP BY ALL
