SELECT DATE '2025-01-01' AS etl_date,
    row_number() OVER (ORDER BY feed_pos, sales_type_key) - 1 AS sales_history_sur_key,
    sales_history_key, real_estate_property_code, property_key, sales_type_key, sale_date_key, sale_amt
FROM sales JOIN dim_sales_type USING (sales_type_code) LEFT JOIN day_keys USING (sale_day)
