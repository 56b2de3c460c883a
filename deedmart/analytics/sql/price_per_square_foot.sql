SELECT property_class_type_dsc, sale_year, count(*) AS sale_count, median(sale_amt::DOUBLE / area) AS median_rate,
    sum(sale_amt)::DOUBLE / sum(area) AS pooled_rate
FROM located_sales JOIN areas USING (real_estate_property_code)
WHERE sale_amt > 0
GROUP BY ALL
