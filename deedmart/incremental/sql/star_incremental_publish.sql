WITH loaded AS (
    SELECT sales_history_key,
        struct_pack(property_key, real_estate_property_code, sales_type_code, sales_type_dsc, sale_day, sale_amt)
            AS content
    FROM sales
),
delivered AS (
    SELECT sales_history_key, fetched_at,
        struct_pack(property_key, real_estate_property_code, sales_type_code, sales_type_dsc, sale_day, sale_amt)
            AS content
    FROM latest_sale_deliveries
),
merged AS (
    SELECT sales_history_key, unnest(coalesce(delivered.content, loaded.content)),
        if(fetched_at IS NULL OR delivered.content IS NOT DISTINCT FROM loaded.content, '2025-01-01', fetched_at)::DATE
            AS etl_date
    FROM loaded FULL JOIN delivered USING (sales_history_key)
),
types AS (
    FROM dim_sales_type
    UNION ALL
    SELECT sales_type_code, sales_type_dsc,
        ((SELECT count(*) FROM dim_sales_type) + row_number() OVER (ORDER BY min(update_id)))::INT
    FROM sale_deliveries ANTI JOIN dim_sales_type USING (sales_type_code, sales_type_dsc)
    GROUP BY sales_type_code, sales_type_dsc
),
sightings AS (
    SELECT *, DATE '2025-01-01' AS effective_date FROM properties
    UNION ALL BY NAME
    SELECT *, fetched_at::DATE AS effective_date
    FROM property_deliveries
    WHERE effective_date > DATE '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY property_key, effective_date ORDER BY fetched_at DESC, update_id DESC) = 1
),
versions AS (
    SELECT property_key, effective_date, content.property_zip_code,
        row_number() OVER (ORDER BY feed_pos NULLS LAST, update_id) - 1 AS property_sur_key
    FROM (
        SELECT property_key, effective_date, feed_pos, update_id,
            struct_pack(
                real_estate_property_code, property_class_type_dsc, legal_dsc, lot_size_qty,
                property_street_nbr_name_text, property_unit_nbr, property_city_name, property_zip_code
            ) AS content
        FROM sightings
        QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY property_key ORDER BY effective_date)
    )
),
current_rooms AS (
    SELECT real_estate_property_code, sum(bedroom_cnt)::BIGINT AS bedroom_cnt
    FROM (
        FROM (FROM interiors UNION ALL BY NAME FROM interior_deliveries WHERE fetched_at >= DATE '2025-01-02')
        QUALIFY row_number() OVER (PARTITION BY improvement_interior_key ORDER BY fetched_at DESC, update_id DESC) = 1
    )
    GROUP BY ALL
)
SELECT sales_history_key, property_key, real_estate_property_code, sale_amt, etl_date, sales_type_key, sale_date_key,
    property_sur_key, effective_date AS property_effective_date, property_zip_code, bedroom_cnt
FROM merged
    JOIN types USING (sales_type_code, sales_type_dsc)
    LEFT JOIN day_keys USING (sale_day)
    LEFT JOIN versions USING (property_key)
    LEFT JOIN current_rooms USING (real_estate_property_code)
WHERE sales_history_key IS NOT NULL AND coalesce(sale_amt, 0) >= 0
QUALIFY row_number() OVER (
    PARTITION BY sales_history_key ORDER BY effective_date > sale_day, abs(effective_date - sale_day)
) = 1
