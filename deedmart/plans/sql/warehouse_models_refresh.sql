WITH counts AS (
    SELECT 'dim_sale_date' AS model, to_json(t) AS counts
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM dim_sale_date) t
    UNION ALL SELECT 'dim_sales_type', to_json(t)
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM dim_sales_type) t
    UNION ALL SELECT 'dim_dwellings_interior', to_json(t)
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM dim_dwellings_interior) t
    UNION ALL SELECT 'dim_property_class', to_json(t)
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM dim_property_class) t
    UNION ALL SELECT 'dim_property', to_json(t)
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM dim_property) t
    UNION ALL SELECT 'fact_sales', to_json(t)
    FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM fact_sales) t
)
SELECT model, column_name,
    CASE
        WHEN regexp_matches(column_name, '^cal_|_cnt$|_qty$|^sale_date_key$|^sales_type_key$') THEN 'int'
        WHEN regexp_matches(column_name, '_key$|^real_estate_property_code$') THEN 'bigint'
        WHEN ends_with(column_name, '_date') THEN 'date'
        WHEN column_name = 'sale_amt' THEN 'decimal(18,2)'
        ELSE 'string'
    END AS data_type,
    (counts ->> 'total')::BIGINT AS row_count, (counts ->> column_name)::BIGINT AS non_null_count
FROM (SELECT *, unnest(json_keys(counts)[2:]) AS column_name FROM counts)
