WITH sightings AS (
    SELECT *, DATE '2025-01-01' AS effective_date FROM properties
    UNION ALL BY NAME
    SELECT *, fetched_at::DATE AS effective_date
    FROM property_deliveries
    WHERE effective_date > DATE '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY property_key, effective_date ORDER BY fetched_at DESC, update_id DESC) = 1
),
versions AS (
    SELECT property_key, effective_date, feed_pos, update_id,
        struct_pack(
            real_estate_property_code, property_class_type_dsc, legal_dsc, lot_size_qty,
            property_street_nbr_name_text, property_unit_nbr, property_city_name, property_zip_code
        ) AS content
    FROM sightings
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY property_key ORDER BY effective_date)
)
SELECT property_key, unnest(content),
    lead(effective_date - 1, 1, DATE '2200-12-31') OVER (PARTITION BY property_key ORDER BY effective_date)
        AS expiration_date,
    effective_date, row_number() OVER (ORDER BY feed_pos NULLS LAST, update_id) - 1 AS property_sur_key
FROM versions
