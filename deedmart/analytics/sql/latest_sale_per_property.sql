SELECT property_key, property_zip_code, count(sale_day) OVER (PARTITION BY property_key) AS sale_count,
    min(sale_day) OVER (PARTITION BY property_key) AS first_sale_day, sales_history_key AS last_sale_key,
    sale_day AS last_sale_day, sale_amt AS last_sale_amt, sales_type_dsc AS last_sales_type_dsc
FROM properties LEFT JOIN sales USING (property_key)
WHERE property_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY property_key ORDER BY sale_day DESC, sales.feed_pos DESC) = 1
