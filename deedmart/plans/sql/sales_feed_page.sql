SELECT row_number() OVER (ORDER BY feed_pos) - 1 AS row_offset, feed_pos, sales_history_key, property_key,
    real_estate_property_code, sales_type_code, sales_type_dsc, sale_amt, sale_date
FROM raw_sales
WHERE sale_day > DATE '1980-01-01'
ORDER BY feed_pos
LIMIT 10000 OFFSET 2000
