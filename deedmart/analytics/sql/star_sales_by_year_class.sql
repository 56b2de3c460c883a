WITH years AS (
    SELECT sale_date_key, min(cal_year) AS cal_year FROM dim_sale_date GROUP BY ALL
),
classes AS (
    SELECT property_key, min(property_class_type_key) AS property_class_type_key FROM dim_property GROUP BY ALL
)
SELECT cal_year, property_class_type_key, property_class_type_dsc, count(*) AS sale_count,
    count(sale_amt) AS amount_count, sum(sale_amt) AS amount_sum,
    sum(sale_amt)::DOUBLE / count(sale_amt) AS amount_mean
FROM fact_sales
    LEFT JOIN years USING (sale_date_key)
    LEFT JOIN classes USING (property_key)
    LEFT JOIN dim_property_class USING (property_class_type_key)
GROUP BY ALL
