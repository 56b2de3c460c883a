SELECT cal_year, property_zip_code, sales_type_code, count(*) AS sale_count,
    count(DISTINCT property_key) AS property_count, sum(sale_amt) AS amount_sum,
    median(sale_amt::DOUBLE) AS median_amt, avg(bedroom_cnt) AS mean_bedrooms
FROM fact_sales
    LEFT JOIN (SELECT sale_date_key, min(cal_year) AS cal_year FROM dim_sale_date GROUP BY ALL) USING (sale_date_key)
    LEFT JOIN (SELECT property_key, property_zip_code FROM properties) USING (property_key)
    LEFT JOIN dim_sales_type USING (sales_type_key)
    LEFT JOIN rooms USING (real_estate_property_code)
WHERE sales_history_key IS NOT NULL AND coalesce(sale_amt, 0) >= 0
GROUP BY ALL
