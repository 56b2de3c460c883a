WITH declared_rows AS (
    SELECT table_name, key, coalesce(list_max(text_lengths), 0) > 255 AS is_long
    FROM star_rows
    WHERE table_name != 'dim_property'
    UNION ALL
    SELECT 'dim_property', property_key,
        greatest(
            length(legal_dsc), length(property_street_nbr_name_text), length(property_unit_nbr),
            length(property_city_name), length(property_zip_code)
        ) > 255
    FROM dim_property
)
SELECT table_name,
    count(DISTINCT key) FILTER (NOT is_long) AS loaded_rows,
    count(is_long) FILTER (key IS NULL) AS null_key_rows,
    count(key) FILTER (is_long) AS long_text_rows,
    count(key) FILTER (NOT is_long) - loaded_rows AS repeated_key_rows
FROM star_tables LEFT JOIN declared_rows USING (table_name)
GROUP BY table_name
