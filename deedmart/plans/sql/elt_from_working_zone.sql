WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY object_key, record_index) - 1 AS sales_history_sur_key
    FROM working_sales
    WHERE process_date = DATE '2024-12-01'
),
types AS (
    SELECT sales_type_code, sales_type_dsc,
        (row_number() OVER (ORDER BY min(sales_history_sur_key)))::INT AS sales_type_key
    FROM numbered
    GROUP BY sales_type_code, sales_type_dsc
),
zips AS (
    SELECT
        try_cast(if(json_type(record, 'propertyKey') LIKE '%BIGINT', record ->> 'propertyKey', NULL) AS BIGINT)
            AS property_key,
        if(json_type(record, 'propertyZipCode') = 'VARCHAR', record ->> 'propertyZipCode', 'Not Applicable')
            AS property_zip_code
    FROM chunks JOIN body_records USING (body)
    WHERE starts_with(object_key, 'Working_Zone/2024-12-01/property/')
    QUALIFY row_number() OVER (PARTITION BY property_key ORDER BY object_key, record_index) = 1
        AND json_type(record, 'realEstatePropertyCode') = 'VARCHAR'
        AND regexp_full_match(record ->> 'realEstatePropertyCode', ' *[0-9]{1,18} *')
)
SELECT process_date AS etl_date, sales_history_sur_key, sales_history_key, parcel AS real_estate_property_code,
    property_key, sales_type_key, sale_date_key, sale_amt, sales_type_dsc, property_zip_code
FROM numbered
    JOIN types USING (sales_type_code, sales_type_dsc)
    LEFT JOIN day_keys USING (sale_day)
    LEFT JOIN zips USING (property_key)
