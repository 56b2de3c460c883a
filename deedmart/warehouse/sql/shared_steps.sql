-- The steps that the jobs' SQL statements build on. They are written for clarity, not for speed.
WITH RECURSIVE

-- Raw rows with their day and parcel number, each null where the text has none.
raw_sales AS (
    SELECT *,
        try_cast(regexp_extract(sale_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS sale_day,
        try_cast(regexp_extract(real_estate_property_code, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS parcel
    FROM sales_history
),
raw_properties AS (
    SELECT *, try_cast(regexp_extract(real_estate_property_code, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS parcel
    FROM property_records
),
raw_interiors AS (
    SELECT *, try_cast(regexp_extract(real_estate_property_code, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS parcel
    FROM dwelling_interiors
),
raw_sale_updates AS (
    SELECT *,
        try_cast(regexp_extract(sale_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS sale_day,
        try_cast(regexp_extract(real_estate_property_code, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS parcel
    FROM sales_updates
),
raw_property_updates AS (
    SELECT *, try_cast(regexp_extract(real_estate_property_code, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS parcel
    FROM property_updates
),
raw_interior_updates AS (
    SELECT *, try_cast(regexp_extract(real_estate_property_code, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS parcel
    FROM interior_updates
),

-- The cleaned pull.
sales AS (
    SELECT feed_pos, sales_history_key, property_key, parcel AS real_estate_property_code,
        coalesce(COLUMNS('^sales_type_'), 'Not Applicable'), sale_amt, sale_day, year(sale_day)::INT AS sale_year
    FROM raw_sales
    WHERE sale_day > DATE '1980-01-01'
    QUALIFY row_number() OVER (PARTITION BY sales_history_key ORDER BY feed_pos) = 1 AND parcel IS NOT NULL
),
properties AS (
    SELECT feed_pos, property_key, parcel AS real_estate_property_code, lot_size_qty,
        coalesce(COLUMNS('^legal_|^property_(class|street|unit|city|zip)_'), 'Not Applicable')
    FROM raw_properties
    QUALIFY row_number() OVER (PARTITION BY property_key ORDER BY feed_pos) = 1 AND parcel IS NOT NULL
),
interiors AS (
    SELECT * EXCLUDE (parcel)
        REPLACE (parcel AS real_estate_property_code, coalesce(floor_nbr, 'Not Applicable') AS floor_nbr)
    FROM raw_interiors
    QUALIFY row_number() OVER (PARTITION BY improvement_interior_key ORDER BY feed_pos) = 1 AND parcel IS NOT NULL
),

-- Every raw row of the three large feeds with the reason why it is left out, or null if it is kept.
fates AS (
    SELECT *,
        CASE
            WHEN date_fault IS NOT NULL THEN date_fault
            WHEN feed_pos > first_pos THEN 'repeat'
            WHEN parcel IS NULL THEN 'bad_code'
        END AS reason
    FROM (
        SELECT *, min(feed_pos) FILTER (date_fault IS NULL) OVER (PARTITION BY dataset, natural_key) AS first_pos
        FROM (
            SELECT 'sales' AS dataset, sales_history_key AS natural_key, *,
                CASE WHEN sale_day IS NULL THEN 'bad_date' WHEN sale_day <= DATE '1980-01-01' THEN 'too_early' END
                    AS date_fault
            FROM raw_sales
            UNION ALL BY NAME
            SELECT 'dwellings_interior' AS dataset, improvement_interior_key AS natural_key, * FROM raw_interiors
            UNION ALL BY NAME
            SELECT 'property' AS dataset, property_key AS natural_key, * FROM raw_properties
        )
    )
),

-- The valid deliveries, each once.
sale_deliveries AS (
    SELECT DISTINCT update_id, fetched_at, sales_history_key, property_key, parcel AS real_estate_property_code,
        coalesce(COLUMNS('^sales_type_'), 'Not Applicable'), sale_amt, sale_day
    FROM raw_sale_updates
    WHERE sales_history_key IS NOT NULL AND sale_day > DATE '1980-01-01' AND parcel IS NOT NULL
),
latest_sale_deliveries AS (
    FROM sale_deliveries
    QUALIFY row_number() OVER (PARTITION BY sales_history_key ORDER BY fetched_at DESC, update_id DESC) = 1
),
property_deliveries AS (
    SELECT DISTINCT update_id, fetched_at, property_key, parcel AS real_estate_property_code, lot_size_qty,
        coalesce(COLUMNS('^legal_|^property_(class|street|unit|city|zip)_'), 'Not Applicable')
    FROM raw_property_updates
    WHERE property_key IS NOT NULL AND parcel IS NOT NULL
),
interior_deliveries AS (
    SELECT DISTINCT * EXCLUDE (parcel)
        REPLACE (parcel AS real_estate_property_code, coalesce(floor_nbr, 'Not Applicable') AS floor_nbr)
    FROM raw_interior_updates
    WHERE improvement_interior_key IS NOT NULL AND parcel IS NOT NULL
),

-- The star schema.
dim_sale_date AS (
    FROM (
        SELECT * REPLACE (
            try_cast(regexp_extract(replace(sale_date_key, ',', ''), '^[0-9]{1,9}$') AS INT) AS sale_date_key,
            try_cast(regexp_extract(sale_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS sale_date
        )
        FROM sale_calendar
    )
    WHERE sale_date_key IS NOT NULL AND sale_date >= DATE '0001-01-01'
),
day_keys AS (
    SELECT sale_date AS sale_day, min(sale_date_key) AS sale_date_key FROM dim_sale_date GROUP BY ALL
),
dim_sales_type AS (
    SELECT sales_type_code, sales_type_dsc, (row_number() OVER (ORDER BY min(feed_pos)))::INT AS sales_type_key
    FROM sales
    GROUP BY sales_type_code, sales_type_dsc
),
dim_dwellings_interior AS (
    SELECT * EXCLUDE (feed_pos), DATE '2200-12-31' AS expiration_date, DATE '2025-01-01' AS effective_date,
        row_number() OVER (ORDER BY feed_pos) - 1 AS dwellings_interior_sur_key
    FROM interiors
),
dim_property_class AS (
    FROM property_classes
),
dim_property AS (
    SELECT property_key, real_estate_property_code, property_class_type_dsc, legal_dsc, lot_size_qty,
        property_street_nbr_name_text, property_unit_nbr, property_city_name, property_zip_code,
        class.property_class_type_key, class.property_class_type_code
    FROM properties LEFT JOIN property_classes AS class USING (property_class_type_dsc)
),
fact_sales AS (
    SELECT DATE '2025-01-01' AS etl_date, row_number() OVER (ORDER BY feed_pos) - 1 AS sales_history_sur_key,
        sales_history_key, real_estate_property_code, property_key, sales_type_key, sale_date_key, sale_amt
    FROM sales JOIN dim_sales_type USING (sales_type_code, sales_type_dsc) LEFT JOIN day_keys USING (sale_day)
),

-- Every row of the six tables with its primary key and as a JSON object, for measures over all columns.
star_tables (table_name, load_order, key_column, column_count) AS (
    VALUES ('dim_sale_date', 1, 'sale_date_key', 7), ('dim_sales_type', 2, 'sales_type_key', 3),
        ('dim_dwellings_interior', 3, 'improvement_interior_key', 14),
        ('dim_property_class', 4, 'property_class_type_key', 3), ('dim_property', 5, 'property_key', 11),
        ('fact_sales', 6, 'sales_history_key', 8)
),
star_rows AS (
    SELECT table_name, (record ->> key_column)::BIGINT AS key, amount,
        len([name FOR name IN json_keys(record) IF json_type(record, name) = 'NULL']) AS nulls,
        [
            length(record ->> name) FOR name IN json_keys(record)
            IF json_type(record, name) = 'VARCHAR' AND NOT ends_with(name, '_date')
        ] AS text_lengths,
        [(record ->> name)::BIGINT FOR name IN json_keys(record) IF json_type(record, name) LIKE '%BIGINT'] AS integers
    FROM (
        SELECT 'dim_sale_date' AS table_name, to_json(t) AS record, NULL::DECIMAL(18, 2) AS amount FROM dim_sale_date t
        UNION ALL SELECT 'dim_sales_type', to_json(t), NULL FROM dim_sales_type t
        UNION ALL SELECT 'dim_dwellings_interior', to_json(t), NULL FROM dim_dwellings_interior t
        UNION ALL SELECT 'dim_property_class', to_json(t), NULL FROM dim_property_class t
        UNION ALL SELECT 'dim_property', to_json(t), NULL FROM dim_property t
        UNION ALL SELECT 'fact_sales', to_json(t), sale_amt FROM fact_sales t
    ) JOIN star_tables USING (table_name)
),

-- Sales with their property, and the sizes of parcels.
located_sales AS (
    SELECT sales.*, properties.* EXCLUDE (feed_pos, property_key, real_estate_property_code),
        properties.feed_pos IS NOT NULL AS has_property
    FROM sales LEFT JOIN properties ON sales.property_key = properties.property_key
),
rooms AS (
    SELECT real_estate_property_code, sum(bedroom_cnt)::BIGINT AS bedroom_cnt,
        sum(
            two_fixture_bathroom_cnt::BIGINT + three_fixture_bathroom_cnt
            + four_fixture_bathroom_cnt + five_fixture_bathroom_cnt
        )::BIGINT AS bathroom_cnt
    FROM interiors
    GROUP BY ALL
),
areas AS (
    SELECT real_estate_property_code, sum(finished_area_square_feet_qty)::BIGINT AS area
    FROM interiors
    WHERE finished_area_square_feet_qty > 0
    GROUP BY ALL
),

-- Each distinct body that is a JSON array of objects, and its records, field by field and as sales.
sound_bodies AS (
    SELECT body, records, len(records) AS record_count
    FROM (
        SELECT body, CASE WHEN json_valid(body) THEN if(json_type(body) = 'ARRAY', body -> '$[*]', NULL) END AS records
        FROM (SELECT body FROM feed_pages UNION SELECT body FROM zone_objects)
    )
    WHERE len([record FOR record IN records IF json_type(record) != 'OBJECT']) = 0
),
body_records AS (
    SELECT body, (generate_subscripts(records, 1) - 1)::INT AS record_index, unnest(records) AS record
    FROM sound_bodies
),
body_sales AS (
    SELECT body, record_index,
        try_cast(if(json_type(record, 'salesHistoryKey') LIKE '%BIGINT', record ->> 'salesHistoryKey', NULL) AS BIGINT)
            AS sales_history_key,
        try_cast(if(json_type(record, 'propertyKey') LIKE '%BIGINT', record ->> 'propertyKey', NULL) AS BIGINT)
            AS property_key,
        if(json_type(record, 'realEstatePropertyCode') = 'VARCHAR', record ->> 'realEstatePropertyCode', NULL)
            AS real_estate_property_code,
        if(json_type(record, 'salesTypeCode') = 'VARCHAR', record ->> 'salesTypeCode', NULL) AS sales_type_code,
        if(json_type(record, 'salesTypeDsc') = 'VARCHAR', record ->> 'salesTypeDsc', NULL) AS sales_type_dsc,
        try_cast(if(json_type(record, 'saleAmt') != 'VARCHAR', record ->> 'saleAmt', NULL) AS DECIMAL(18, 2))
            AS sale_amt,
        if(json_type(record, 'saleDate') = 'VARCHAR', record ->> 'saleDate', NULL) AS sale_date
    FROM body_records
),

-- Captured responses: all of them, the counted ones, and where each scan ends.
responses AS (
    SELECT feed_pages.*, if(http_status = 200, record_count, NULL) AS record_count,
        string_split(string_split(request_url, '?')[1], '/')[-1] AS feed_name
    FROM feed_pages LEFT JOIN sound_bodies ON feed_pages.body = sound_bodies.body
),
counted_pages AS (
    FROM responses
    WHERE record_count IS NOT NULL
    QUALIFY response_id = min(response_id) OVER (PARTITION BY scan_id, page_skip)
),
scan_ends AS (
    SELECT scan_id, min(page_skip) AS end_skip FROM counted_pages WHERE record_count < page_top GROUP BY ALL
),

-- Stored objects with the parts of their keys, and each date's cleaned sales in the working zone.
objects AS (
    SELECT zone_objects.*, record_count, string_split(object_key, '/') AS parts, parts[1] AS zone,
        try_cast(regexp_extract(parts[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE) AS process_date,
        parts[3] AS dataset
    FROM zone_objects LEFT JOIN sound_bodies ON zone_objects.body = sound_bodies.body
),
chunks AS (
    FROM objects WHERE process_date IS NOT NULL AND dataset != '' AND len(parts) >= 4
),
working_sales AS (
    SELECT process_date, object_key, record_index, sales_history_key, property_key, sale_amt,
        try_cast(regexp_extract(real_estate_property_code, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS parcel,
        try_cast(regexp_extract(sale_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS sale_day,
        coalesce(COLUMNS('^sales_type_'), 'Not Applicable')
    FROM chunks JOIN body_sales USING (body)
    WHERE zone = 'Working_Zone' AND dataset = 'sales' AND sale_day > DATE '1980-01-01'
    QUALIFY row_number() OVER (PARTITION BY process_date, sales_history_key ORDER BY object_key, record_index) = 1
        AND parcel IS NOT NULL
)
