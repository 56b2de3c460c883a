SELECT property_zip_code, sale_year,
    (row_number() OVER (PARTITION BY property_zip_code, sale_year ORDER BY sale_amt DESC, feed_pos))::INT AS price_rank,
    sales_history_key, property_key, sale_day, sale_amt, property_street_nbr_name_text
FROM located_sales
WHERE sale_amt > 0 AND has_property
QUALIFY price_rank <= 5
